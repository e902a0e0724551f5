"""Parent-child hierarchies of any depth, including those with cycles or missing parents.

The input has one row per node, with a nullable parent; the ``by`` columns identify independent
hierarchies. All operators use pointer doubling (Wyllie, 1979): each iteration links a node to its
ancestor's ancestor, so depth d takes about log2(d) iterations. Each iteration materialises its
state and skips nodes that are already resolved.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, columns
from tallyhouse.operators.joins import join_lookup, can_broadcast, join_on
from tallyhouse.operators.rows import append
from tallyhouse.operators.snapshots import Snapshot, next_snapshot, snapshot


def flatten_hierarchy(
    nodes_df: DataFrame, node_col: str, parent_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each node's ``chain_status``, ``root``, ``depth`` and root-to-node ``path``.

    The status is ``rooted`` if the ancestor chain ends at a null parent, ``dangling`` if it
    references a missing parent, and ``loop`` if it reaches a cycle (null root, depth and path).
    """
    chains_df = _build_ancestor_chains(
        nodes_df, node_col, parent_col, by, around_loops=False
    )
    return chains_df.select(
        *columns(by),
        F.col("_node").alias(node_col),
        F.expr("coalesce(_status, 'loop') AS chain_status"),
        F.expr("if(_status != 'loop', element_at(_chain, -1), NULL) AS root"),
        F.expr("if(_status != 'loop', size(_chain) - 1, NULL) AS depth"),
        F.expr("if(_status != 'loop', reverse(_chain), NULL) AS path"),
    )


def get_lineages(
    nodes_df: DataFrame, node_col: str, parent_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each node's ``lineage``: itself and its ancestors, deduplicated even in a cycle."""
    chains_df = _build_ancestor_chains(
        nodes_df, node_col, parent_col, by, around_loops=True
    )
    return chains_df.select(
        *columns(by), F.col("_node").alias(node_col), F.col("_chain").alias("lineage")
    )


def get_subtree(
    nodes_df: DataFrame, node_col: str, parent_col: str, root: Any
) -> DataFrame:
    """Return the node ``root``, if it exists, and all its descendants."""
    detached_df = nodes_df.withColumn(
        parent_col, F.when(column(node_col) != root, column(parent_col))
    )
    roots_df = _build_ancestor_chains(
        detached_df, node_col, parent_col, (), around_loops=False, whole=False
    )
    return roots_df.filter(F.col("_chain")[0] == root).select(
        F.col("_node").alias(node_col)
    )


def roll_up(
    nodes_df: DataFrame,
    node_col: str,
    parent_col: str,
    amount_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count nodes and sum an integer amount over each node's subtree, including the node itself.

    Returns the count as ``covered_nodes`` and the amounts as ``own_total`` and ``covered_total``.
    Nodes in a cycle count each other once. Subtotals are aggregated as they propagate upwards, so
    the cost does not grow with the number of ancestor-descendant pairs.
    """
    own_amount = F.coalesce(column(amount_col), F.lit(0)).cast("decimal(38, 0)")
    state = snapshot(
        nodes_df.select(
            *columns(by),
            column(node_col).alias("_node"),
            column(parent_col).alias("_up"),
            column(node_col).alias("_least"),
            own_amount.alias("_own"),
            own_amount.alias("_total"),
            F.lit(1).cast("decimal(38, 0)").alias("_nodes"),
        )
    )
    # Only nodes in a cycle keep receiving subtotals. Its label converges to its minimum node ID.
    receiver_count, resolved_dfs = state.row_count, []
    while True:
        state = next_snapshot(
            state,
            _propagate_subtotals(state, by),
            receivers=F.count_if("_receives"),
            renamed=F.expr("count_if(_receives AND _renamed)"),
        )
        resolved_dfs.append(state.rows.filter("_up IS NULL AND NOT _receives"))
        state = state.projected(state.rows.filter("_up IS NOT NULL OR _receives"))
        previous_count = receiver_count
        receiver_count = state.metrics["receivers"]
        if receiver_count in (0, previous_count) and not state.metrics["renamed"]:
            break

    cycle_totals_df = (
        state.rows.filter("_up IS NOT NULL")
        .groupBy(*columns(by), "_loop")
        .agg(F.count("*").alias("_loop_nodes"), F.sum("_own").alias("_loop_total"))
    )
    remaining_df = join_lookup(state.rows, cycle_totals_df, [*by, "_loop"])
    return remaining_df.unionByName(
        append(*resolved_dfs), allowMissingColumns=True
    ).select(
        *columns(by),
        F.col("_node").alias(node_col),
        F.expr("bigint(if(_receives, _loop_nodes, _nodes)) AS covered_nodes"),
        F.expr("bigint(_own) AS own_total"),
        F.expr("bigint(if(_receives, _loop_total, _total)) AS covered_total"),
    )


def _build_ancestor_chains(
    nodes_df: DataFrame,
    node_col: str,
    parent_col: str,
    by: Sequence[str],
    around_loops: bool,
    whole: bool = True,
) -> DataFrame:
    """Extend each node's ancestor ``_chain`` until its ``_status`` is resolved.

    While any acyclic chain is unresolved, every iteration resolves at least one. An iteration that
    resolves none therefore leaves only cycles, which are fully traversed only if ``around_loops``
    is set. If ``whole`` is false, only the topmost node of each chain is kept.
    """
    progress_metrics = {
        "open": F.expr("count(_up)"),
        "ended": F.expr("count_if(_status != 'loop')"),
    }
    state = snapshot(
        nodes_df.select(
            *columns(by),
            column(node_col).alias("_node"),
            column(parent_col).alias("_up"),
            F.array(column(node_col)).alias("_chain"),
            F.when(column(parent_col).isNull(), "rooted").alias("_status"),
        ),
        **progress_metrics,
    )
    resolved_dfs, byte_count = [], 0
    while state.metrics["open"]:
        byte_count += state.byte_count
        all_nodes = replace(
            state, rows=append(state.rows, *resolved_dfs), byte_count=byte_count
        )
        resolved_dfs.append(state.rows.filter("_up IS NULL"))
        active = state.projected(state.rows.filter("_up IS NOT NULL"))
        state = next_snapshot(
            state, _extend_chains(active, all_nodes, by, whole), **progress_metrics
        )
        if not state.metrics["ended"] and not around_loops:
            break
    return append(state.rows, *resolved_dfs)


def _join_ancestor(
    active: Snapshot, all_nodes: Snapshot, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Look up each row's ``_up`` ancestor and add its named columns as ``_next<name>``."""
    join_keys = [*by, "_up"]
    ancestors_df = all_nodes.rows.selectExpr(
        *columns(by), "_node AS _up", *(f"{name} AS _next{name}" for name in names)
    )
    if can_broadcast(active) and not can_broadcast(all_nodes):
        keys_df = F.broadcast(active.rows.select(columns(join_keys)))
        return join_lookup(
            active.rows,
            join_on(ancestors_df, keys_df, join_keys, "left_semi"),
            join_keys,
        )
    return join_lookup(active.rows, all_nodes.projected(ancestors_df), join_keys)


def _extend_chains(
    active: Snapshot, all_nodes: Snapshot, by: Sequence[str], whole: bool
) -> DataFrame:
    chain_expr = "array_union(_chain, _next_chain)" if whole else "_next_chain"
    extended_df = _join_ancestor(
        active, all_nodes, by, ["_up", "_chain", "_status"]
    ).selectExpr(
        *columns(by),
        "_node",
        "_next_up",
        f"coalesce({chain_expr}, _chain) AS _chain",
        """CASE WHEN _next_chain IS NULL THEN 'dangling'
                WHEN array_contains(_chain, _next_up) THEN 'loop'
                WHEN array_contains(_next_chain, _next_up) THEN 'loop'
                ELSE _next_status END AS _status""",
    )
    return extended_df.selectExpr(
        *columns(by),
        "_node",
        "if(_status IS NULL, _next_up, NULL) AS _up",
        "_chain",
        "_status",
    )


def _propagate_subtotals(state: Snapshot, by: Sequence[str]) -> DataFrame:
    """Double the number of levels spanned by each subtotal and each ancestor pointer."""
    subtotals_df = (
        state.rows.filter("_up IS NOT NULL")
        .groupBy(*columns(by), F.col("_up").alias("_node"))
        .agg(F.sum("_nodes").alias("_more_nodes"), F.sum("_total").alias("_more_total"))
    )
    joined_df = _join_ancestor(state, state, by, ["_up", "_least"])
    return join_on(joined_df, subtotals_df, [*by, "_node"], "left").selectExpr(
        *columns(by),
        "_node",
        "_next_up AS _up",
        "least(_least, _next_least) AS _least",
        "_own",
        "_total + coalesce(_more_total, 0) AS _total",
        "_nodes + coalesce(_more_nodes, 0) AS _nodes",
        "_more_nodes IS NOT NULL AS _receives",
        "_next_least < _least AS _renamed",
        "_next_least AS _loop",
    )
