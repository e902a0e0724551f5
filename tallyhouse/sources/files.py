"""Helpers for small text files, listings and renames on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return a ``Folder`` for the child path ``name``."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains ``name``."""
        return self.child(name).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self.child(name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self.child(name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, failing if it already exists."""
        if not self._system.exists(parent := target._path.getParent()):
            self._system.mkdirs(parent)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def take_place_of(self, target: "Folder", keep_at: "Folder") -> None:
        """Rename to ``target``, first moving any existing target to the backup path ``keep_at``."""
        if target.exists():
            target.move_to(keep_at)
        self.move_to(target)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of files without reading their contents."""
    files = spark.read.format("binaryFile").load(path)
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return files.selectExpr(f"concat_ws('-', count(*), hex({hash_expr}))").first()[0]
