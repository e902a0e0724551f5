"""Incremental tables stored as plain Parquet partitioned by ``batch``."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import columns
from tallyhouse.operators.joins import join_on, anti_join
from tallyhouse.operators.rows import append, get_latest_records
from tallyhouse.sources.files import Folder
from tallyhouse.sources.stored import StoredTable

_BATCH_PREFIX = "batch="


class BatchTable:
    """An append-only table of numbered, immutable batches, each committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        batch_dirs = (
            name for name in self._folder.names() if name.startswith(_BATCH_PREFIX)
        )
        return max(
            (int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs), default=-1
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` as the given batch, defaulting to the next batch ID."""
        batch_id = self.last_batch() + 1 if batch is None else batch
        staging_dir = self._folder.child(f"_draft-{uuid.uuid4().hex}")
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(self._folder.child(f"{_BATCH_PREFIX}{batch_id}"))

    def read(self, after: int = -1) -> DataFrame:
        """Read batches with an ID greater than ``after``. The table needs at least one batch."""
        batches = self.spark.read.parquet(self._folder.path)
        return batches.filter(F.col("batch") > after).drop("batch")


class MergeOnReadTable:
    """A base table at ``<path>/base``, merged on read with a change log at ``<path>/changes``.

    Among rows with the same ``keys``, the greatest by ``order_by`` is kept, regardless of write
    order. Upserts therefore write only the changed rows and are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        self.base = StoredTable(spark, f"{path}/base")
        self.changes = BatchTable(spark, f"{path}/changes")
        self.keys, self.order = keys, order_by

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        base = self.base.read()
        last_compacted_batch = self.base.note().get("folded", -1)
        if self.changes.last_batch() <= last_compacted_batch:
            return base
        changes = self.changes.read(after=last_compacted_batch)
        matched_base = join_on(
            base.dropna("all", subset=columns(self.order)),
            changes,
            self.keys,
            "left_semi",
        )
        latest = get_latest_records(
            append(changes, matched_base), self.keys, self.order
        )
        return append(anti_join(base, changes, self.keys), latest)

    def fold(self) -> None:
        """Compact all pending changes into the base table, so later reads skip those batches."""
        self.base.overwrite(self.read(), note={"folded": self.changes.last_batch()})
