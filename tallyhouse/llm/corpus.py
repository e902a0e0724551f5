"""Row keys and join helpers that apply per-document results to a corpus with minimal shuffling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.operators.snapshots import Snapshot, checkpoint
from tallyhouse.session import get_rows_per_block

BROADCAST_THRESHOLD_KEY = "spark.tallyhouse.llm.broadcastBytes"

# ``variant`` is a hash of the text. It distinguishes rows with duplicate or null ids.
_ROW_KEY_EXPRS = {"doc_id": "bigint(doc_id)", "variant": "xxhash64(string(text))"}
ROW_KEY = list(_ROW_KEY_EXPRS)

# The bitmap is broadcast as 64-bit rows. Too many keys per row saturate it.
_BYTES_PER_BITMAP_ROW = 24
_MAX_KEYS_PER_BITMAP_ROW = 32


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project a corpus to ``doc_id``, ``variant`` and ``text``."""
    key_exprs = [
        f"{expression} AS {name}" for name, expression in _ROW_KEY_EXPRS.items()
    ]
    return docs.selectExpr(*key_exprs, "string(text) AS text")


def with_join_hint(join_side: Snapshot) -> DataFrame:
    """Hint a broadcast join if the snapshot's measured size allows, otherwise a sort-merge join.

    The threshold, 32 MiB unless the session overrides it, is above Spark's default because the
    other side is often the whole corpus. Adaptive execution handles skew in the sort-merge join.
    """
    return join_side.rows.hint(
        "broadcast"
        if join_side.byte_count <= _get_broadcast_threshold(join_side)
        else "merge"
    )


def sifted(
    df: DataFrame, lookup: Snapshot, key_col: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches for ``lookup`` and definite non-matches.

    ``key_col`` must be integer or binary. Only the candidates need to be joined. A lookup too large
    to broadcast is hashed into a bitmap sized to fit the broadcast threshold, and rows whose bit is
    unset skip the shuffle. If the lookup itself can be broadcast, or would saturate the bitmap, all
    rows are candidates.
    """
    threshold = _get_broadcast_threshold(lookup)
    num_slots = threshold // _BYTES_PER_BITMAP_ROW
    if (
        lookup.byte_count <= threshold
        or lookup.row_count > num_slots * _MAX_KEYS_PER_BITMAP_ROW
    ):
        return df, df.limit(0)
    is_binary = dict(df.dtypes).get(key_col) == "binary"
    key_hash = F.xxhash64(F.col(key_col).cast("binary" if is_binary else "bigint"))
    key_slot = F.pmod(F.shiftright(key_hash, 6), num_slots)
    key_mask = F.call_function(
        "shiftleft", F.expr("1L"), key_hash.bitwiseAND(63).cast("int")
    )
    slot_col = get_unique_column_name(df, "slot")
    bits_col = get_unique_column_name(df, "bits")
    bitmap_rows = lookup.rows.groupBy(key_slot.alias(slot_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    bitmap = F.broadcast(checkpoint(bitmap_rows))
    is_set = (F.col(slot_col) == key_slot) & (F.col(bits_col).bitwiseAND(key_mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def coalesce_for_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to the partitions needed for ``row_count`` narrow rows, keeping later passes cheap."""
    return df.coalesce(
        max(math.ceil(row_count / get_rows_per_block(df.sparkSession)), 1)
    )


def only_rows(docs: DataFrame, keys: Snapshot) -> DataFrame:
    """Semi-join the documents with ``keys`` on ``doc_id`` and, if present, ``variant``."""
    candidates, _ = sifted(docs, keys)
    return _filter_rows(candidates, keys, "left_semi")


def without_rows(docs: DataFrame, keys: Snapshot) -> DataFrame:
    """Anti-join the documents with ``keys`` on ``doc_id`` and, if present, ``variant``."""
    candidates, unmatched = sifted(docs, keys)
    return _filter_rows(candidates, keys, "left_anti").union(unmatched)


def left_join_lookup(df: DataFrame, lookup: Snapshot, keys: list[str]) -> DataFrame:
    """Left-join ``lookup`` on ``keys``, prefiltering on the first join key."""
    candidates, unmatched = sifted(df, lookup, keys[0])
    joined = candidates.join(with_join_hint(lookup), keys, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents, as ``doc_id``, ``label`` and ``text``.

    Sampling uses a hash of the id, so it is deterministic. Labels other than 0 and 1 are ignored.
    Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    int_labels = labels.select("doc_id", column(label_col).cast("int").alias("label"))
    sampled_labels = (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = select_keyed_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _get_broadcast_threshold(join_side: Snapshot) -> int:
    return int(
        join_side.rows.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(32 << 20))
    )


def _filter_rows(docs: DataFrame, keys: Snapshot, how: str) -> DataFrame:
    key_cols = [name for name in ROW_KEY if name in keys.rows.columns]
    aliases = [get_unique_column_name(docs, f"listed_{name}") for name in key_cols]
    conditions = [
        f"{_ROW_KEY_EXPRS[name]} <=> {alias}" for name, alias in zip(key_cols, aliases)
    ]
    aliased_keys = with_join_hint(keys).select(key_cols).toDF(*aliases)
    return docs.join(aliased_keys, F.expr(" AND ".join(conditions)), how)
