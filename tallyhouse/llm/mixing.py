"""Sample a corpus to target token shares using iterative proportional fitting in pure Spark SQL.

Tokens are aggregated per *cell*, a combination of source, language, topic or any other column with
targets. Raking (Deming and Stephan, 1940) then scales the cells to each margin in turn until they
converge. A cell cannot supply more tokens than it has, so its sampling probability is capped at 1
and other cells cover the shortfall. Documents are sampled with their cell's probability.

Null is treated as a regular margin value. Texts are never truncated, and duplicate rows are each
counted. Empty input yields empty output. Other columns pass through regardless of their names.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column
from tallyhouse.llm.corpus import with_join_hint, get_unique_column_name
from tallyhouse.operators.joins import join_lookup, with_global_aggregates
from tallyhouse.operators.snapshots import Snapshot, checkpoint, next_snapshot, snapshot
from tallyhouse.session import get_rows_per_block

# Keywords used to infer a text's topic when the corpus has no topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "warranty"),
    "science": ("theorem", "experiment", "hypothesis"),
    "technical": ("software", "server", "password", "token"),
}
GENERAL_TOPIC = "general"

_SWEEPS_PER_JOB = 4
_MAX_SCALE_FACTOR = 1e12


@dataclass(frozen=True)
class TargetMarginal:
    """The target token share for each value of a column.

    Values in ``shares`` get those shares. All others, including null, split the remainder in
    proportion to their token counts raised to ``exponent``: 1 keeps the original distribution and 0
    makes it uniform. Shares are normalised to sum to 1 over the values that have tokens.
    """

    value: ColumnLike
    shares: Mapping[str | None, float] = field(default_factory=dict)
    exponent: float = 1.0


@dataclass(frozen=True)
class DataMixture:
    """Fitted ``cells``, with one ``margin_<i>`` per margin, ``tokens`` and ``probability``."""

    margins: Sequence[TargetMarginal]
    cells: Snapshot

    def draw(
        self,
        docs: DataFrame,
        seed: int = 0,
        *,
        probability: str = "probability",
        selected: str = "selected",
    ) -> DataFrame:
        """Add sampling probability and selection flag columns, overwriting any with those names.

        Selection is based on a hash of the seed, id and text, so it is reproducible after executor
        loss and duplicate rows get the same result. Rows in unfitted cells have probability 0.
        """
        keys = [
            get_unique_column_name(docs, key)
            for key in _get_margin_columns(self.margins)
        ]
        fitted_col = get_unique_column_name(docs, "fitted")
        cells = with_join_hint(self.cells).drop("tokens").toDF(*keys, fitted_col)
        join_condition = [
            column(m.value).eqNullSafe(F.col(key)) for key, m in zip(keys, self.margins)
        ]
        sampling_rate = F.coalesce(fitted_col, F.lit(0.0))
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
        )
        flagged_docs = docs.join(cells, join_condition, "left").withColumns(
            {probability: sampling_rate, selected: uniform_hash < sampling_rate}
        )
        return flagged_docs.drop(*keys, fitted_col)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the documents selected by ``draw``."""
        probability = get_unique_column_name(docs, "probability")
        selected = get_unique_column_name(docs, "selected")
        flagged_docs = self.draw(docs, seed, probability=probability, selected=selected)
        return flagged_docs.filter(selected).drop(probability, selected)


def count_tokens(text: ColumnLike = "text") -> Column:
    """Count the tokens delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(column(text), F.lit(r"\S+")), F.lit(0)).cast(
        "bigint"
    )


def keyword_topic(
    text: ColumnLike = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with the most keyword matches, or ``GENERAL_TOPIC`` if none match."""

    def select_best_topic(lower_text: Column) -> Column:
        match_counts = [
            sum((lower_text.contains(word).cast("int") for word in words), F.lit(0))
            for words in [(), *keywords.values()]
        ]
        ranked_topics = [
            F.struct(
                count.alias("hits"),
                F.lit(-index).alias("rank"),
                F.lit(topic).alias("topic"),
            )
            for index, (topic, count) in enumerate(
                zip([GENERAL_TOPIC, *keywords], match_counts)
            )
        ]
        return F.array_max(F.array(*ranked_topics))["topic"]

    return F.transform(
        F.array(F.lower(F.coalesce(column(text), F.lit("")))), select_best_topic
    )[0]


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[TargetMarginal],
    token_share: float,
    *,
    tokens: ColumnLike | None = None,
    tolerance: float = 1e-4,
    max_sweeps: int = 40,
) -> DataMixture:
    """Fit probabilities that sample ``token_share`` of all tokens and match the target margins.

    ``tokens`` defaults to ``count_tokens``. Raking stops once a sweep changes no probability by
    more than ``tolerance``. A value with too few tokens to meet its share is sampled in full. If
    targets conflict, later margins are matched most closely. Documents without tokens have zero
    weight and are sampled at the same rate as the rest of their cell.
    """
    if not 0 < token_share <= 1:
        raise ValueError(
            f"The token share must be above 0 and at most 1, not {token_share}"
        )
    keys = _get_margin_columns(margins)
    token_count = F.coalesce(
        F.sum(count_tokens() if tokens is None else column(tokens)), F.lit(0)
    )
    group_cols = [column(margin.value).alias(key) for key, margin in zip(keys, margins)]
    cells = snapshot(
        docs.groupBy(group_cols).agg(token_count.alias("tokens")), total=F.sum("tokens")
    )

    table = _CellTable(
        budget=token_share * (cells.metrics["total"] or 0),
        is_small=cells.row_count <= get_rows_per_block(docs.sparkSession),
    )
    scaled_cells = table.arrange(cells.rows).withColumn(
        "factor", F.lit(float(token_share))
    )
    for key, margin in zip(keys, margins):
        scaled_cells = table.with_target(scaled_cells, key, margin)
    sweeps_per_job = _SWEEPS_PER_JOB if table.is_small else 1
    for _ in range(0, max_sweeps, sweeps_per_job):
        for _ in range(sweeps_per_job):
            scaled_cells = table.sweep(scaled_cells, keys)
        cells = next_snapshot(
            cells, scaled_cells, moved=F.expr("max(abs(least(factor, 1) - before))")
        )
        scaled_cells = table.arrange(cells.rows)
        if (cells.metrics["moved"] or 0) <= tolerance:
            break
    fitted_cells = scaled_cells.selectExpr(
        *keys, "tokens", "least(factor, 1) AS probability"
    )
    return DataMixture(margins, cells.projected(fitted_cells))


def _get_margin_columns(margins: Sequence[TargetMarginal]) -> list[str]:
    return [f"margin_{index}" for index in range(len(margins))]


@dataclass(frozen=True)
class _CellTable:
    """Raking steps. Small tables are summed with shuffle-free windows, large ones with joins."""

    budget: float
    is_small: bool

    def arrange(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.is_small else cells

    def with_target(
        self, cells: DataFrame, key: str, margin: TargetMarginal
    ) -> DataFrame:
        """Add the available and target token counts for each cell's value of ``key``."""
        explicit_share = F.lit(None).cast("double")
        for value, share in margin.shares.items():
            explicit_share = F.when(
                F.col(key).eqNullSafe(value), float(share)
            ).otherwise(explicit_share)
        weighted_cells = self._with_sums(cells, key, held="tokens").withColumns(
            {
                "listed": explicit_share,
                "claim": F.when(
                    explicit_share.isNull(), F.pow("held", margin.exponent)
                ),
            }
        )
        # Weight each cell by its fraction of the value's tokens so that every value counts once.
        totals = self._with_sums(
            weighted_cells,
            None,
            all_listed="coalesce(listed * try_divide(tokens, held), 0)",
            all_claims="claim * try_divide(tokens, held)",
        )
        remainder = "if(all_claims > 0, greatest(1 - all_listed, 0), 0)"
        share = f"coalesce(listed, {remainder} * try_divide(claim, all_claims))"
        target = F.expr(f"try_divide({share}, all_listed + {remainder})") * self.budget
        new_columns = {f"{key}_held": F.col("held"), f"{key}_target": target}
        return totals.withColumns(new_columns).select(*cells.columns, *new_columns)

    def sweep(self, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run one raking iteration, scaling the factors to each margin in turn."""
        cells = self._fill_budget(cells, keys).withColumn(
            "before", F.expr("least(factor, 1)")
        )
        for key in keys:
            scaled = f"factor * coalesce(try_divide({key}_target, drawn), 1)"
            cells = self._with_sums(cells, key, drawn="tokens * least(factor, 1)")
            cells = cells.withColumn(
                "factor", F.expr(f"least({scaled}, {_MAX_SCALE_FACTOR}D)")
            )
            cells = cells.drop("drawn")
        return cells

    def _fill_budget(self, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Scale up each margin's targets to cover the shortfall of values with too few tokens."""
        achievable = {
            f"{key}_reach": f"tokens * least(try_divide({key}_target, {key}_held), 1)"
            for key in keys
        }
        new_targets = {
            f"{key}_target": F.expr(
                f"coalesce(try_divide({key}_target, {key}_reach), 0)"
            )
            * self.budget
            for key in keys
        }
        return (
            self._with_sums(cells, None, **achievable)
            .withColumns(new_targets)
            .drop(*achievable)
        )

    def _with_sums(self, cells: DataFrame, key: str | None, **exprs: str) -> DataFrame:
        sums = {name: F.sum(F.expr(expr)) for name, expr in exprs.items()}
        if self.is_small:
            window = Window.partitionBy(key or F.isnull("tokens"))
            return cells.withColumns(
                {name: total.over(window) for name, total in sums.items()}
            )
        cells = checkpoint(cells)
        if key is None:
            return with_global_aggregates(cells, cells, **sums)
        totals = cells.groupBy(key).agg(
            *(total.alias(name) for name, total in sums.items())
        )
        return join_lookup(cells, totals, [key])
