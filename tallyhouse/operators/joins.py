"""Equi-joins that handle skewed join keys.

Keys follow ``groupBy`` semantics: matching is null-safe, and an empty key list treats the whole
table as a single group.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import columns, quote_identifier
from tallyhouse.operators.columns import rename
from tallyhouse.operators.snapshots import Snapshot, snapshot
from tallyhouse.session import shuffle_partitions

# Salt a key until its rows per task are at most this fraction of the average task load.
_MAX_TASK_LOAD_FRACTION = 0.25

# Lookups up to this size are replicated to every task, which avoids counting rows per key.
_SMALL_LOOKUP_ROWS = 200


def join_lookup(
    rows: DataFrame,
    values: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to the lookup table ``values``, which has a bounded number of rows per key.

    ``values`` is materialized once to measure its size. If it is within the session's broadcast
    threshold, ``rows`` is not shuffled. Otherwise both sides are shuffled, with hot keys salted.
    """
    if how not in ("left", "inner"):
        raise ValueError(
            f"Values are attached by a left or an inner join, not by {how!r}"
        )
    if not isinstance(values, Snapshot):
        values = snapshot(values)
    if can_broadcast(values):
        return join_on(rows, F.broadcast(values.rows), keys, how)
    return _salted_join(rows, values, keys, how)


def can_broadcast(values: Snapshot) -> bool:
    """Return whether the snapshot's size is within the session's broadcast threshold."""
    return values.byte_count <= _get_broadcast_threshold(values.rows.sparkSession)


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add global aggregates of ``source`` to every row using a single scalar subquery."""
    fields = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    totals = source.agg(F.struct(*fields)).scalar()
    return rows.withColumn("_totals", totals).select("*", "_totals.*").drop("_totals")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join on shared key columns, keeping one copy of each. Spark picks the strategy."""
    return _join(left, right, dict.fromkeys(keys, "<=>"), how)


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys have no match in ``other``."""
    return join_on(rows, other.select(columns(keys)), keys, "left_anti")


def _join(
    left: DataFrame, right: DataFrame, operators: Mapping[str, str], how: str
) -> DataFrame:
    aliases = {key: f"_key_{position}" for position, key in enumerate(operators)}
    predicates = [
        f"{quote_identifier(key)} {operators[key]} {alias}"
        for key, alias in aliases.items()
    ]
    condition = F.expr(" AND ".join(predicates) or "true")
    return left.join(rename(right, aliases), condition, how).drop(*aliases.values())


def _salted_join(
    rows: DataFrame, values: Snapshot, keys: Sequence[str], how: str
) -> DataFrame:
    """Salt each key across as many partitions as it needs, replicate its lookup rows, and join.

    The salt is the ID of the target partition. For a hot key it is derived from the row's input
    partition ID. Unlike a row hash, this can separate duplicate rows, and unlike a random number,
    it is deterministic across task retries.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    dtypes = dict(rows.dtypes)
    typed_keys = (f"try_cast({quote_identifier(key)} AS {dtypes[key]})" for key in keys)
    key_hash = f"xxhash64(struct({', '.join(typed_keys)}))"
    replicate_all = not keys or values.row_count <= _SMALL_LOOKUP_ROWS
    # The keys of a stream are not known in advance.
    hot_keys = (
        None
        if replicate_all or rows.isStreaming
        else _find_hot_keys(rows, key_hash, num_partitions)
    )

    def repartition_by_salt(df: DataFrame, offset_expr: str) -> DataFrame:
        if hot_keys is None:
            df = df.withColumn("_ways", F.lit(num_partitions if replicate_all else 1))
        else:
            df = df.join(hot_keys, F.expr(f"{key_hash} = _digest"), "left").drop(
                "_digest"
            )
        with_salt = df.withColumn("_salt", F.expr(offset_expr)).withColumn(
            "_salt",
            F.expr(
                f"int((pmod({key_hash}, {num_partitions}) + _salt) % {num_partitions})"
            ),
        )
        return with_salt.drop("_ways").repartitionById(num_partitions, "_salt")

    salted_rows = repartition_by_salt(rows, "spark_partition_id() % coalesce(_ways, 1)")
    replicated_lookup = repartition_by_salt(
        values.rows, "explode(sequence(0, coalesce(_ways, 1) - 1))"
    )
    operators = {**dict.fromkeys(keys, "<=>"), "_salt": "="}
    return _join(salted_rows, replicated_lookup.hint("merge"), operators, how).drop(
        "_salt"
    )


def _find_hot_keys(
    rows: DataFrame, key_hash: str, num_partitions: int
) -> DataFrame | None:
    """Return hot key hashes and their salt bucket counts (``_ways``), or ``None`` if no key is hot.

    Each hot key exceeds a fixed fraction of the rows, so there are at most
    ``num_partitions / _MAX_TASK_LOAD_FRACTION`` of them and the result is marked for broadcast.
    """
    grouped = rows.groupBy(F.expr(f"{key_hash} AS _digest"))
    counts = snapshot(grouped.count(), total=F.sum("count"), most=F.max("count"))
    threshold = max(
        (counts.metrics["total"] or 0) / num_partitions * _MAX_TASK_LOAD_FRACTION, 1
    )
    if (counts.metrics["most"] or 0) <= threshold:
        return None
    num_buckets = (
        F.least(F.ceil(F.col("count") / threshold), F.lit(num_partitions))
        .cast("int")
        .alias("_ways")
    )
    return F.broadcast(
        counts.rows.filter(F.col("count") > threshold).select("_digest", num_buckets)
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
