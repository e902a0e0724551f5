"""Find passwords, keys and tokens with a trigram inverted index, in pure Spark SQL.

Each rule's regex is converted to a Boolean trigram query. The index returns the candidate documents
for that query, and the regex runs only on those. A rule with no required trigrams scans every
document. Postings are bitmaps over blocks of 64 ids, so even a trigram that occurs in every
document causes no skew, and intersecting postings is a bitwise AND.

Texts are indexed and searched without truncation, and duplicate rows get the same spans. Empty
input produces empty output. Other columns pass through regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import get_unique_column_name, left_join_lookup
from tallyhouse.llm.spans import make_span, let, matches, spans_when, redact_spans
from tallyhouse.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tallyhouse.operators.snapshots import snapshot


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule. Matches are dropped if ``group`` is shorter than ``least_length``."""

    kind: str
    pattern: str
    least_length: int = 0
    group: int = 0


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("repository_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)

# Rows with duplicate or null ids share a bit. These collisions can only add candidates.
_DOC_ID_EXPR = "coalesce(bigint(doc_id), 0)"
_BLOCK_EXPR = f"shiftright({_DOC_ID_EXPR}, 6)"
_BIT_MASK_EXPR = f"shiftleft(1L, int({_DOC_ID_EXPR} & 63))"


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return a ``postings`` bitmap of documents for each ``trigram`` and ``block`` of ids.

    Persist the index sorted by trigram to rescan a corpus with different rules. If it is used
    directly, Spark pushes the trigram filter below the aggregate and builds only the postings it
    needs.
    """
    normalised = (
        F.lower(F.regexp_replace("text", "[^ -~]+", "\n")).cast("binary").alias("text")
    )
    texts = docs.select(
        F.expr(f"{_BLOCK_EXPR} AS block"),
        F.expr(f"{_BIT_MASK_EXPR} AS bit"),
        normalised,
    )
    positions = texts.selectExpr(
        "*", "explode(sequence(1, greatest(length(text) - 2, 1))) AS place"
    )
    trigram = F.expr("string(substring(text, place, 3)) AS trigram")
    return positions.groupBy(trigram, "block").agg(F.bit_or("bit").alias("postings"))


def find_candidate_bitmaps(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that contains a candidate, with one entry in ``bitmaps`` per query."""

    def build_bitmap(query: Query | str) -> Column:
        if isinstance(query, str):
            return F.bit_or(
                F.when(F.col("trigram") == query, F.col("postings")).otherwise(0)
            )
        combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
        return reduce(combine, map(build_bitmap, query.parts))

    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    bitmaps = F.array(*map(build_bitmap, queries)).cast("array<bigint>")
    blocks = index.filter(F.col("trigram").isin(query_trigrams)).groupBy("block")
    return blocks.agg(bitmaps.alias("bitmaps")).filter(
        "exists(bitmaps, bitmap -> bitmap != 0)"
    )


def find_candidate_documents(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each candidate's ``doc_id`` with the indices of the ``queries`` it matches."""
    set_bits = "filter(sequence(0, 63), at -> exists(bitmaps, bitmap -> getbit(bitmap, at) = 1))"
    bits = find_candidate_bitmaps(index, queries).withColumn(
        "bit", F.explode(F.expr(set_bits))
    )
    return bits.selectExpr(
        "shiftleft(block, 6) | bit AS doc_id",
        "filter(sequence(0, size(bitmaps) - 1), at -> getbit(bitmaps[at], bit) = 1) AS queries",
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    index: DataFrame | None = None,
    output: str = "spans",
) -> DataFrame:
    """Add or replace the ``output`` column with the spans of the secrets in each text.

    Each span covers a full match and has a ``kind``, and a ``start`` and ``end`` in code points.
    A rule's matches are leftmost and non-overlapping. Spans are sorted by start, then by rule
    order. A null or empty text has no spans. Results depend only on a row's text, not on its id.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule, query in queries.items() if query != MATCH_ALL]
    candidates = find_candidate_documents(
        build_trigram_index(docs) if index is None else index,
        [queries[rule] for rule in indexed_rules],
    )
    join_key = get_unique_column_name(docs, f"{output}_id")
    queries_col = get_unique_column_name(docs, f"{output}_queries")

    def find_rule_spans(rank: int, rule: SecretRule) -> Column:
        verified_spans = _verified(rule, rank)
        if rule not in indexed_rules:
            return verified_spans
        return spans_when(
            F.array_contains(queries_col, indexed_rules.index(rule)), verified_spans
        )

    spans = F.sort_array(
        F.concat(*(find_rule_spans(rank, rule) for rank, rule in enumerate(rules)))
    )
    lookup = snapshot(candidates.toDF(join_key, queries_col))
    joined = left_join_lookup(
        docs.withColumn(join_key, F.expr(_DOC_ID_EXPR)), lookup, [join_key]
    )
    return joined.withColumn(output, spans).drop(join_key, queries_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping matches. Nulls stay null."""
    spans_col = get_unique_column_name(docs, "spans")
    scanned = find_secrets(docs, rules, output=spans_col)
    return scanned.withColumn(
        "text", redact_spans(F.col("text"), F.col(spans_col), mask)
    ).drop(spans_col)


def _verified(rule: SecretRule, rank: int) -> Column:
    text = F.col("text")
    spans = F.transform(
        matches(text, rule.pattern),
        lambda span: make_span(span, F.lit(rank), F.lit(rule.kind)),
    )
    if not rule.least_length:
        return spans
    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
        lambda groups: F.filter(
            spans, lambda _, i: F.length(groups[i]) >= rule.least_length
        ),
    )
