"""Output tables that are directly readable from their path and left intact by failed writes.

Spark's overwrite mode deletes the old files before writing the new ones. Here new files are staged
in a sibling directory and swapped in once complete. Nothing is deleted, and writing to a non-empty
directory that is not a ``StoredTable`` raises an error.
"""

import json
import posixpath
import time
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.names import columns
from tallyhouse.operators.columns import align_to_schema
from tallyhouse.sources.csv_files import CSV_OPTIONS
from tallyhouse.sources.files import Folder

FORMAT_OPTIONS = {
    "csv": {**CSV_OPTIONS, "header": "true", "multiLine": "true", "lineSep": "\n"}
}

# Readers skip names that start with an underscore.
_METADATA_FILE = "_table.json"
_NEW_TABLE = "new-table"
_NEW_PARTITIONS = "new-partitions"


class StoredTable:
    """A single-writer table stored at a path or URI as plain files in any Spark-supported format.

    Each write can include custom metadata in ``note``, which is committed with the data. Jobs use
    it to checkpoint their progress, so a restarted job knows exactly what has been written.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        parent, name = posixpath.split(self.path)
        self._folder = Folder(spark, self.path)
        self._beside = Folder(spark, posixpath.join(parent, f"_{name}.versions"))

    def exists(self) -> bool:
        """Finish any pending commit and return whether the table exists. For the writer only."""
        self._put_in_place()
        return self._folder.holds(_METADATA_FILE)

    def note(self) -> dict[str, Any]:
        """Return the custom metadata of the last committed write. For the writer only."""
        return self._record()["note"] if self.exists() else {}

    def row_count(self) -> int:
        """Return the row count, using metadata to avoid a scan after a full overwrite."""
        stored_count = self._record()["rows"]
        return self.read().count() if stored_count is None else stored_count

    def read(self) -> DataFrame:
        """Read the table using the format and schema it was written with."""
        metadata = self._record()
        schema = StructType.fromJson(metadata["schema"])
        options = FORMAT_OPTIONS.get(metadata["format"], {})
        df = self.spark.read.load(self.path, metadata["format"], schema, **options)
        return df.selectExpr(columns(schema.names))

    def overwrite(
        self,
        df: DataFrame,
        *,
        merge_schema: bool = False,
        partition_by: Sequence[str] = (),
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table. The files, sorted by name, preserve the row order of ``df``.

        With ``merge_schema``, existing columns keep their order and are null if missing from
        ``df``, and new columns are appended. Changing an existing column's type is then an error.
        """
        if merge_schema and self.exists():
            df = align_to_schema(df, StructType.fromJson(self._record()["schema"]))
        self._write(df, partition_by, note, _NEW_TABLE)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partition_col: str,
        *,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self._write(
            df, [partition_col], note, _NEW_PARTITIONS if self.exists() else _NEW_TABLE
        )

    def unused_folders(self) -> list[str]:
        """List backup and orphaned staging directories for a retention policy to expire."""
        names = set(self._beside.names()) - {_NEW_TABLE, _NEW_PARTITIONS}
        return [self._beside.child(name).path for name in sorted(names)]

    def _record(self) -> dict[str, Any]:
        if not self._folder.holds(_METADATA_FILE):
            raise FileNotFoundError(f"No complete table at {self.path}")
        return json.loads(self._folder.read_text(_METADATA_FILE))

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        note: Mapping | None,
        commit_type: str,
    ) -> None:
        if not self.exists() and self._folder.names():
            raise FileExistsError(
                f"{self.path} holds files that were not written as a table"
            )
        if partition_by:
            df = df.hint("rebalance", *columns(partition_by))
        staging_dir = self._new_folder("draft")
        observation = Observation()
        options = FORMAT_OPTIONS.get(self.file_format, {})
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.save(
            staging_dir.path,
            self.file_format,
            partitionBy=list(partition_by),
            **options,
        )
        metadata = {
            "format": self.file_format,
            "schema": df.schema.jsonValue(),
            "rows": observation.get["rows"] if commit_type == _NEW_TABLE else None,
            "note": dict(note or {}),
        }
        staging_dir.write_text(_METADATA_FILE, json.dumps(metadata))
        staging_dir.move_to(self._beside.child(commit_type))
        self._put_in_place()

    def _put_in_place(self) -> None:
        """Commit staged files, moving the metadata file last. Resumes an interrupted commit."""
        table = self._beside.child(_NEW_TABLE)
        partitions = self._beside.child(_NEW_PARTITIONS)
        backup = self._new_folder("replaced")
        if table.exists():
            table.take_place_of(self._folder, keep_at=backup)
        if partitions.exists():
            for name in sorted(partitions.names(), key=_METADATA_FILE.__eq__):
                partitions.child(name).take_place_of(
                    self._folder.child(name), backup.child(name)
                )
            partitions.move_to(backup.child(_NEW_PARTITIONS))

    def _new_folder(self, prefix: str) -> Folder:
        return self._beside.child(f"{prefix}-{int(time.time())}-{uuid.uuid4().hex}")


def publish(df: DataFrame, table_path: str, export_path: str) -> None:
    """Overwrite a Parquet table and its CSV export (with header), computing ``df`` only once."""
    table = StoredTable(df.sparkSession, table_path)
    table.overwrite(df)
    StoredTable(df.sparkSession, export_path, "csv").overwrite(table.read())
