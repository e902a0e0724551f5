"""Group near duplicates using MinHash LSH, pair verification and connected components.

1. A single pass computes a MinHash sketch of every text. Documents with identical shingle sets are
   linked to the one with the smallest id, and only that representative is processed further.
2. Documents with a matching signature band share a bucket. Buckets with the same smallest id (their
   ``leader``) form a *candidate group*, so a text is shuffled once per leader, not once per band.
3. Each task takes a candidate group, compares signatures, verifies pairs on their full shingle sets
   and returns one edge per document. Candidate pairs are never materialised as rows.
4. A *hot group*, one too large for a single task, is split into small tiles with two different
   salts, which connects most near duplicates in linear time. Documents left outside its largest
   component are then compared with the rest block by block, so no candidate pair is missed. Before
   that comparison, large hot groups are subdivided by prefix filtering on their rarest shingles.

Texts are never truncated for sketching or verification, and the similarity threshold is inclusive.
Empty input yields empty output. Other columns, regardless of their names, are omitted by
``near_duplicate_groups`` and preserved by ``drop_near_duplicates``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    with_join_hint,
    only_rows,
    sifted,
    coalesce_for_row_count,
    left_join_lookup,
    without_rows,
)
from tallyhouse.llm.minhash import BYTES_PER_MINHASH, SKETCH_TYPE, MinHash
from tallyhouse.llm.rare_shingles import assign_rare_shingle_buckets
from tallyhouse.operators.snapshots import Snapshot, checkpoint, snapshot

BLOCK_SHINGLES = 400_000

_TILES_PER_BLOCK = 4
# Up to this many blocks, pairwise comparison is cheaper than subdividing the hot group.
_SMALL_BLOCK_COUNT = 4
_SAMPLES_PER_HOT_GROUP = 32


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document
    is kept. Null texts and texts without words are never linked. Neither are rows with a null id,
    which are kept and have no component. Rows that share an id are treated as one document with the
    edges of all its texts, and are kept or dropped together. A task holds at most about twice
    ``block_shingles`` shingles; this setting does not affect the result.
    """
    sketch = apply_text_udf("text", minhash.sketch, SKETCH_TYPE).alias("sketch")
    sketches = checkpoint(
        select_keyed_texts(docs).select(*ROW_KEY, sketch).select(*ROW_KEY, "sketch.*")
    )
    representatives, duplicate_edges = _deduplicate_shingle_sets(sketches)

    members = _build_candidate_groups(
        _assign_lsh_buckets(representatives, minhash), minhash
    )
    texts = checkpoint(
        select_keyed_texts(only_rows(docs, members)).dropDuplicates(ROW_KEY)
    )
    hot_groups = _find_hot_groups(members, block_shingles)
    edges = _verify_candidate_pairs(
        _build_initial_tiles(members, hot_groups), texts, minhash
    )
    components = connected_components(edges.union(duplicate_edges))
    if hot_groups.row_count:
        hot_members = _get_hot_group_members(
            members, hot_groups, texts, components, minhash
        )
        edges = _verify_candidate_pairs(
            _build_remaining_tiles(hot_members, components, block_shingles),
            texts,
            minhash,
        )
        components = connected_components(edges.union(components.rows))

    return _with_component(sketches, components).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each group from ``near_duplicate_groups``."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return without_rows(docs, snapshot(duplicate_ids))


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per distinct shingle set, and edges to it from its duplicates."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    with_leaders = left_join_lookup(
        valid_sketches, _find_representatives(valid_sketches, "digest"), ["digest"]
    )
    return (
        with_leaders.filter("leader IS NULL OR leader = doc_id").drop("leader"),
        with_leaders.filter("leader < doc_id").select("doc_id", "leader"),
    )


def _find_representatives(
    df: DataFrame, key: str, distinct_col: str = "doc_id"
) -> Snapshot:
    """Find the smallest ``doc_id`` for each key with multiple distinct ``distinct_col`` values."""
    is_mixed = F.min(distinct_col) < F.max(distinct_col)
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), is_mixed.alias("is_mixed")
    )
    return snapshot(groups.filter("is_mixed").drop("is_mixed"))


def _assign_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    band_bytes = minhash.band_width * BYTES_PER_MINHASH
    num_bands = minhash.hashes // minhash.band_width
    return sketches.withColumn(
        "band", F.expr(f"explode(sequence(0, {num_bands - 1}))")
    ).selectExpr(
        *ROW_KEY,
        "n_shingles",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )


def _build_candidate_groups(
    entries: DataFrame, minhash: MinHash, distinct_col: str = "doc_id"
) -> Snapshot:
    """Return the members of each leader's candidate group, with their estimated task ``load``."""
    leaders = _find_representatives(entries, "bucket", distinct_col)
    prefiltered, _ = sifted(entries, leaders, "bucket")
    candidates = prefiltered.join(with_join_hint(leaders), "bucket")
    load_expr = f"greatest(n_shingles, {minhash.hashes}) AS load"
    return snapshot(candidates.selectExpr(*ROW_KEY, load_expr, "leader").distinct())


def _find_hot_groups(members: Snapshot, block_shingles: int) -> Snapshot:
    """Find the candidate groups whose load exceeds one block."""
    num_blocks = F.ceil(F.sum("load") / block_shingles).alias("blocks")
    group_sizes = members.rows.groupBy("leader").agg(
        num_blocks, F.count("*").alias("size")
    )
    return snapshot(
        coalesce_for_row_count(group_sizes.filter("blocks > 1"), members.row_count),
        most=F.max("blocks"),
    )


def _build_initial_tiles(members: Snapshot, hot_groups: Snapshot) -> Snapshot:
    """Assign one tile per regular group, and hash-partition hot groups with two different salts."""
    num_tiles = f"coalesce(blocks * {_TILES_PER_BLOCK}, 1)"
    salted_members = members.rows.join(
        with_join_hint(hot_groups), "leader", "left"
    ).withColumn(
        "deal", F.expr("explode(if(blocks IS NULL, array(0L), array(0L, 1L)))")
    )
    tiles = salted_members.selectExpr(
        *ROW_KEY,
        "leader",
        "deal AS tile_row",
        f"pmod(xxhash64(leader, deal, doc_id, variant), {num_tiles}) AS tile_column",
        "doc_id AS component_id",
        "doc_id AS side",
    )
    return snapshot(coalesce_for_row_count(tiles, members.row_count))


def _get_hot_group_members(
    members: Snapshot,
    hot_groups: Snapshot,
    texts: DataFrame,
    components: Snapshot,
    minhash: MinHash,
) -> Snapshot:
    """Return hot group members in candidate groups that cover all their similar, unlinked pairs."""
    hot_members = members.projected(
        members.rows.join(with_join_hint(hot_groups), "leader")
    )
    if hot_groups.metrics["most"] <= _SMALL_BLOCK_COUNT:
        return hot_members
    sample = snapshot(
        hot_members.rows.filter(f"pmod(variant, size) < {_SAMPLES_PER_HOT_GROUP}")
    )
    entries = assign_rare_shingle_buckets(
        only_rows(texts, hot_members), only_rows(texts, sample), minhash
    )
    return _build_candidate_groups(
        _with_component(entries, components), minhash, "component_id"
    )


def _build_remaining_tiles(
    members: Snapshot, components: Snapshot, block_shingles: int
) -> Snapshot:
    """Pair every block of a candidate group with every block outside its largest component."""
    hot_members = _with_component(
        coalesce_for_row_count(members.rows, members.row_count), components
    )
    component_loads = hot_members.groupBy("leader", "component_id").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("leader").agg(
        F.expr("max(struct(load, component_id)).component_id AS core"),
        F.expr(f"ceil(max(load) / {block_shingles}) AS core_blocks"),
        F.expr(f"ceil((sum(load) - max(load)) / {block_shingles}) AS open_blocks"),
    )
    layouts = snapshot(
        coalesce_for_row_count(layouts.filter("open_blocks > 0"), members.row_count)
    )

    row_hash = "xxhash64(doc_id, variant)"
    block_assignments = hot_members.join(with_join_hint(layouts), "leader").selectExpr(
        "*",
        f"if(component_id = core, open_blocks + pmod({row_hash}, core_blocks),"
        f" pmod({row_hash}, open_blocks)) AS block",
        "explode(sequence(0L, open_blocks - 1 + if(component_id = core, 0, core_blocks))) AS other",
    )
    tiles = block_assignments.selectExpr(
        *ROW_KEY,
        "leader",
        "least(block, other) AS tile_row",
        "greatest(block, other) AS tile_column",
        "component_id",
        "if(block = other, doc_id, block) AS side",
    )
    return snapshot(tiles)


def _verify_candidate_pairs(
    tiles: Snapshot, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components that are connected by a similar pair in any tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        old_ids = tile["component_id"].to_numpy()
        new_ids = minhash.merge_similar(tile["text"], old_ids, tile["side"].to_numpy())
        return pa.table(
            {"node": old_ids[new_ids < old_ids], "root": new_ids[new_ids < old_ids]}
        )

    tiled_texts = texts.join(with_join_hint(tiles), ROW_KEY).drop(*ROW_KEY)
    by_tile = tiled_texts.groupBy("leader", "tile_row", "tile_column")
    return by_tile.applyInArrow(find_edges, "node bigint, root bigint")


def _with_component(df: DataFrame, components: Snapshot) -> DataFrame:
    roots = with_join_hint(components).toDF("doc_id", "root")
    return df.join(roots, "doc_id", "left").withColumn(
        "component_id", F.nvl("root", "doc_id")
    )
