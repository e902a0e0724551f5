"""Row-level and column-level security."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.operators.columns import rename
from tallyhouse.operators.hierarchies import get_lineages, get_subtree
from tallyhouse.operators.joins import join_lookup


@dataclass(frozen=True)
class ColumnPolicy:
    """Protected columns and per-role grants. Unlisted roles cannot read any protected column."""

    protected: Sequence[str]
    grants: Mapping[str, Collection[str]]

    def roles_that_see(self, name: str) -> list[str]:
        """Return the roles granted access to a protected column."""
        return [
            role for role, granted_cols in self.grants.items() if name in granted_cols
        ]


def mask_columns(df: DataFrame, policy: ColumnPolicy, role: str | Column) -> DataFrame:
    """Null out the columns that a role cannot access. Every role gets the same rows and schema.

    When ``role`` is a string, masked columns are pruned from the scan.
    """
    return df.withColumns(
        {
            name: F.when(F.lit(role).isin(policy.roles_that_see(name)), column(name))
            for name in policy.protected
        }
    )


def build_role_views(
    df: DataFrame, policy: ColumnPolicy, roles: Sequence[str]
) -> DataFrame:
    """Build each role's masked view of the table in a single scan, labelled by ``role_name``."""
    exploded_df = df.select(F.explode(F.lit(list(roles))).alias("role_name"), "*")
    return mask_columns(exploded_df, policy, F.col("role_name"))


def filter_for_viewer(
    facts_df: DataFrame,
    owner_col: str,
    nodes_df: DataFrame,
    node_col: str,
    parent_col: str,
    viewer: Any,
) -> DataFrame:
    """Keep the fact rows whose ``owner_col`` is the viewer's node or one of its descendants."""
    subtree_df = rename(
        get_subtree(nodes_df, node_col, parent_col, viewer), {node_col: owner_col}
    )
    return join_lookup(facts_df, subtree_df, [owner_col], "inner")


def explode_by_viewer(
    facts_df: DataFrame,
    owner_col: str,
    nodes_df: DataFrame,
    node_col: str,
    parent_col: str,
    name: str = "viewer",
) -> DataFrame:
    """Return one row per fact and authorised viewer: its owner and all the owner's ancestors."""
    viewers_df = rename(
        get_lineages(nodes_df, node_col, parent_col),
        {node_col: owner_col, "lineage": "_viewers"},
    )
    joined_df = join_lookup(facts_df, viewers_df, [owner_col], "inner")
    return joined_df.select(F.explode("_viewers").alias(name), "*").drop("_viewers")
