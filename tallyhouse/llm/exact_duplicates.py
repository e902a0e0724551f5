"""Find exact duplicate texts by assigning deterministic block ids, using only Spark SQL.

Texts are split into fixed-size blocks. Sorting groups equal blocks, and each run takes the rank of
its first row as its id (the ``name`` column). Adjacent ids are paired and assigned ids in the same
way, level by level, until a text has a single id (Karp, Miller and Rosenberg, 1972). Equal texts end
with the same id at the same level. Equality is not decided by hashing, so there are no collisions.

The corpus bytes are shuffled once. A text with an id that occurs nowhere else is already known to be
unique, and is pruned at that level.

Longer texts only need more levels. Empty input gives empty output. Other columns, regardless of
their names, are omitted from the report and preserved by the filter.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    with_join_hint,
    only_rows,
    coalesce_for_row_count,
    without_rows,
)
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.snapshots import Snapshot, next_snapshot, snapshot
from tallyhouse.session import shuffle_partitions

BLOCK_BYTES = 1024
WHITESPACE = " \t\n\v\f\r"

# Hot blocks are detected by sampling. The sample only affects partitioning, never the result.
_SAMPLE_FRACTION = 0.05
_HOT_BLOCK_MIN_COUNT = 16
_HOT_BLOCKS_PER_TASK = 4
_EMPTY_BLOCK_HASH = "xxhash64(X'')"


def exact_duplicate_groups(
    docs: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. Each group keeps the longest original text, with ties broken by the
    smallest id, nulls last. Rows with the same id and text each count towards ``group_size`` and
    get the same result. ``text_sha256`` is the digest of the text with whitespace removed.
    """
    blocks, decisions = _resolve_duplicates(docs, block_bytes)
    doc_digests = blocks.rows.filter("place = 0").select(*ROW_KEY, "text_sha256")
    return join_on(doc_digests, with_join_hint(decisions), ROW_KEY, "left").selectExpr(
        "doc_id",
        "if(kept IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(kept, true) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep exactly one row per ``exact_duplicate_groups`` group, even if that row is duplicated."""
    _, decisions = _resolve_duplicates(docs, block_bytes)
    single_copy_docs = without_rows(
        docs, decisions.projected(decisions.rows.filter("NOT kept OR copies > 1"))
    )
    if not decisions.metrics["repeated"]:
        return single_copy_docs
    multi_copy_docs = only_rows(
        docs, decisions.projected(decisions.rows.filter("kept AND copies > 1"))
    )
    row_structs = multi_copy_docs.select(F.struct("*").alias("row"))
    min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    return single_copy_docs.union(
        row_structs.groupBy("row.doc_id", "row.text").agg(min_row).select("row.*")
    )


def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> tuple[Snapshot, Snapshot]:
    """Return the blocks with their ids, and a keep/drop decision per text not pruned as unique."""
    blocks = _split_into_blocks(docs, block_bytes)
    block_ids = snapshot(
        _assign_value_ids(
            blocks.withColumn(
                "hot", F.expr(_build_hot_block_predicate(docs, block_bytes))
            )
        ),
        hot=F.count_if("hot"),
    )
    content_ids, row_count = _assign_content_ids(block_ids)
    sort_key = (
        "struct(-n_chars AS shortness, doc_id IS NULL AS unnamed, doc_id, variant)"
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.expr(f"min({sort_key}) AS winner"), F.sum("copies").alias("group_size")
    )
    groups = snapshot(coalesce_for_row_count(groups, row_count))
    decisions = content_ids.join(with_join_hint(groups), ["level", "name"]).selectExpr(
        *ROW_KEY,
        "copies",
        "group_size",
        "winner.doc_id AS keep_id",
        "doc_id <=> winner.doc_id AND variant = winner.variant AS kept",
    )
    return block_ids, snapshot(
        decisions, repeated=F.expr("count_if(kept AND copies > 1)")
    )


def _assign_content_ids(block_ids: Snapshot) -> tuple[DataFrame, int]:
    """Reduce each text to one id pairwise, pruning unique texts. Return the rest and their count."""
    resolved_by_level, row_count = [], 0
    for level in count():
        candidates = coalesce_for_row_count(
            _find_duplicate_candidates(block_ids), block_ids.row_count
        )
        texts = next_snapshot(
            block_ids, candidates, open=F.expr("count_if(size(parts) > 1)")
        )
        row_count += texts.row_count - texts.metrics["open"]
        resolved_by_level.append(
            texts.rows.filter("size(parts) = 1").selectExpr(
                *ROW_KEY,
                "n_chars",
                "copies",
                f"{level} AS level",
                "parts[0].name AS name",
            )
        )
        if not texts.metrics["open"]:
            return reduce(DataFrame.union, resolved_by_level), row_count
        pair_ids = _assign_value_ids(_pairs(texts.rows.filter("size(parts) > 1")))
        block_ids = next_snapshot(
            texts,
            coalesce_for_row_count(pair_ids, block_ids.row_count),
            hot=F.count_if("hot"),
        )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Remove whitespace from each text and split its UTF-8 bytes into one or more blocks."""
    content = F.coalesce("text", F.lit(""))
    for character in WHITESPACE:
        content = F.replace(content, F.lit(character), F.lit(""))
    texts = select_keyed_texts(docs).select(
        *ROW_KEY,
        F.expr("coalesce(length(text), 0) AS n_chars"),
        content.cast("binary").alias("content"),
    )
    last_block_index = f"int(greatest(length(content) - 1, 0) div {block_bytes})"
    return texts.withColumn(
        "place", F.expr(f"explode(sequence(0, {last_block_index}))")
    ).selectExpr(
        *ROW_KEY,
        "n_chars",
        "1L AS copies",
        "place",
        f"substring(content, place * {block_bytes} + 1, {block_bytes}) AS value",
        "if(place = 0, sha2(content, 256), NULL) AS text_sha256",
    )


def _build_hot_block_predicate(docs: DataFrame, block_bytes: int) -> str:
    """Build a SQL predicate for the most frequent blocks. The rest are too rare to skew a task."""
    sampled = _split_into_blocks(docs.sample(_SAMPLE_FRACTION, seed=0), block_bytes)
    block_counts = sampled.groupBy(F.xxhash64("value").alias("hash")).count()
    hot_blocks = (
        block_counts.filter(F.col("count") >= _HOT_BLOCK_MIN_COUNT)
        .orderBy(F.desc("count"), "hash")
        .limit(_HOT_BLOCKS_PER_TASK * shuffle_partitions(docs.sparkSession))
    )
    hashes = [f"{row.hash}L" for row in hot_blocks.collect()]
    # Always treat blank texts as hot. With a constant salt, Spark would shuffle twice.
    return f"xxhash64(value) IN ({', '.join([_EMPTY_BLOCK_HASH, *hashes])})"


def _assign_value_ids(df: DataFrame) -> DataFrame:
    """Sort by ``value`` and use the rank of each run's first row as the run's id.

    Hot values are salted across multiple runs, whose first rows retain the value so the runs can be
    merged later. A retried task sorts the same rows, so it assigns the same ids.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    salt = F.expr(
        f"if(hot, pmod(hash(doc_id, place, spark_partition_id()), {num_partitions}), 0)"
    )
    ranked = (
        df.withColumn("salt", salt)
        .repartition("value", "salt")
        .sortWithinPartitions("value", "salt")
        .withColumn("rank", F.monotonically_increasing_id())
    )
    run_window = Window.partitionBy("value", "salt")
    with_ids = ranked.withColumns(
        {
            "name": F.min("rank").over(run_window),
            "shared": F.col("hot") | (F.sum("copies").over(run_window) > 1),
        }
    )
    return with_ids.withColumn(
        "value", F.expr("if(hot AND rank = name, value, NULL)")
    ).drop("salt", "rank")


def _merge_hot_runs(block_ids: Snapshot) -> DataFrame:
    """Map all salted runs of a hot value (at most one per task) to their minimum id."""
    if not block_ids.metrics["hot"]:
        return block_ids.rows
    run_starts = coalesce_for_row_count(block_ids.rows, block_ids.row_count).filter(
        "value IS NOT NULL"
    )
    min_id = F.min("name").over(Window.partitionBy("value")).alias("least_name")
    id_mapping = snapshot(
        coalesce_for_row_count(
            run_starts.select("name", min_id), block_ids.metrics["hot"]
        )
    )
    merged = block_ids.rows.join(with_join_hint(id_mapping), "name", "left")
    return merged.withColumn("name", F.coalesce("least_name", "name"))


def _find_duplicate_candidates(block_ids: Snapshot) -> DataFrame:
    """Collect each text's block ids in order, and drop texts with an id known to be unique."""
    texts = (
        _merge_hot_runs(block_ids)
        .groupBy(ROW_KEY)
        .agg(
            F.max("n_chars").alias("n_chars"),
            F.expr("sum(if(place = 0, copies, 0)) AS copies"),
            F.expr("sort_array(collect_set(struct(place, name, hot))) AS parts"),
            F.bool_and("shared").alias("shared"),
        )
    )
    return texts.filter("shared").drop("shared")


def _pairs(texts: DataFrame) -> DataFrame:
    """Pair adjacent block ids. A pair can only be hot if its blocks are."""
    left = "parts[2 * place]"
    right = "get(parts, 2 * place + 1)"
    pair_indices = F.expr("explode(sequence(0, shiftright(size(parts) - 1, 1)))")
    return texts.withColumn("place", pair_indices).selectExpr(
        *ROW_KEY,
        "n_chars",
        "copies",
        "place",
        f"struct({left}.name AS head, coalesce({right}.name, -1) AS tail) AS value",
        f"{left}.hot AND coalesce({right}.hot, true) AS hot",
    )
