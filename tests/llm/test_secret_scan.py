"""Tests for secret scanning. All passwords, keys and tokens are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.secret_scan import (
    CORE_RULES,
    RULES,
    SecretRule,
    find_candidate_bitmaps,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from tallyhouse.llm.spans import format_spans
from tallyhouse.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus

REFERENCE_RULES = {
    "assign": (CORE_RULES[0].pattern, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
OTHER_PATTERNS = [
    "ab(cd|ef)?gh",
    "(abc)+d{2,}x{3}",
    "a[bc]d.[^x]yz",
    "(one|tw.*o|é)end",
    r"\bk(?=ey)",
]


def expected_findings(text):
    findings = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(findings))


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern", [*(rule.pattern for rule in RULES), *OTHER_PATTERNS]
)
@settings(max_examples=25)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern.replace("}+", "}"), re.ASCII)))
    assert matches_query(build_trigram_query(pattern), text)


def test_only_patterns_without_required_trigrams_need_a_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}
    for pattern in ["abc|d", "(abc)?", r"\p{Alpha}bcd", "[a[bcd]]ef", "(?iu)key"]:
        assert build_trigram_query(pattern) == MATCH_ALL


def test_postings_are_intersected(spark):
    docs = corpus(
        spark, [(0, "AKIA"), (1, "aki"), (2, "kia é aki"), (63, "akia"), (64, "kia")]
    )
    bitmaps = find_candidate_bitmaps(
        build_trigram_index(docs), [build_trigram_query("AKIA")]
    )
    assert_rows(bitmaps, [(0, [0b101 - 2**63])])


@pytest.mark.parametrize("limits", ["spark", "no_broadcasts"])
def test_spans_match_full_scan_reference(spark, request, limits):
    request.getfixturevalue(limits)
    rng = random.Random(0)
    fragments = [
        "Token",
        "secret",
        "API_key",
        "apikey",
        "passwd",
        "=",
        " : ",
        '"',
        "abcdefgh",
        "x",
        " ",
    ]
    fragments += ["AKIA", "ABCDEF123456", "0123456789abcdef", "😀", "toKen=", "token="]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    texts.append("é " * 200_000 + "password=12345678 " * 3000)
    rows = [(rng.choice([None, 7, n, -n << 40]), text) for n, text in enumerate(texts)]
    findings = find_secrets(corpus(spark, rows), CORE_RULES).select(
        "doc_id", format_spans(F.col("spans"))
    )
    assert_rows(findings, [(doc_id, expected_findings(text)) for doc_id, text in rows])


def test_saved_index_supports_new_rules(spark, tmp_path):
    docs = corpus(spark, [(1, "pin 1234"), (2, "nothing")])
    build_trigram_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    for pattern, expected in [("pin [0-9]+", "pin:0:8"), ("[0-9]+", "pin:4:8")]:
        findings = find_secrets(docs, [SecretRule("pin", pattern)], index=index)
        assert_rows(findings.select(format_spans(F.col("spans"))), [(expected,), ("",)])


def test_overlapping_secrets_are_masked_once(spark):
    redactions = {
        f"é token = '{'ab12' * 10}' end": "é #' end",
        "see https://jo:hunter2@example.org": "see https#example.org",
        f"ghp_{'Z' * 36} and Bearer {'Q' * 24}": "# and #",
        "a token of thanks": "a token of thanks",
        None: None,
    }
    docs = corpus(spark, enumerate(redactions))
    assert_rows(redact_secrets(docs, mask="#"), enumerate(redactions.values()))


@pytest.mark.parametrize(
    "bound", [1 << 20, 300, -1], ids=["broadcast", "sifted", "shuffled"]
)
def test_finds_secrets_for_any_doc_id_and_broadcast_threshold(
    spark, limit_broadcasts, bound
):
    limit_broadcasts(bound)
    kinds_by_text = {
        "password = abcdefgh": ["assign"],
        "f" * 32: ["hex"],
        "plain words": [],
    }
    ids = [-(1 << 63), (1 << 63) - 1, None, *range(-70, 70)]
    rows = [
        (doc_id, list(kinds_by_text)[max(i - 2, 0) % 3]) for i, doc_id in enumerate(ids)
    ]
    findings = (
        find_secrets(corpus(spark, rows)).select("doc_id", "spans.kind").collect()
    )
    assert len(findings) == len(rows)
    assert dict(findings) == {doc_id: kinds_by_text[text] for doc_id, text in rows}
