"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.personal_data import (
    calibrate_threshold,
    fit_default_model,
    fit_personal_data_model,
)
from tallyhouse.llm.personal_examples import generate_synthetic_examples
from tallyhouse.llm.personal_patterns import LOW_CONFIDENCE_RECOGNISERS
from tallyhouse.llm.spans import format_spans, filter_by_kind
from tests.comparison import assert_column_mapping, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus


def digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def expected_findings(text):
    findings = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(span for *_, span in sorted(findings))


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_model(spark)


def test_high_confidence_spans_match_regex_reference(spark, model):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        "x.y",
        "1.2.3.4",
        "0255",
        "256",
        ".",
        " ",
        "-",
        "+",
        "😀",
        "é",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0000",
        "79927398713000",
        "9" * 25,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    cases = {text: expected_findings(text) for text in texts}
    assert_column_mapping(
        spark,
        lambda column: format_spans(
            filter_by_kind(model.spans(column), REFERENCE_RULES)
        ),
        cases,
    )


def test_handles_long_character_runs_and_many_spans(spark, model):
    span_counts = {"7" * 300_000: 0, "a" * 300_000 + " @": 0, "me@" + "a." * 100_000: 1}
    span_counts |= {"é 10.0.0.1," * 5000: 5000, "1 " * 2000: 0}
    assert_column_mapping(
        spark,
        lambda column: F.size(filter_by_kind(model.spans(column), REFERENCE_RULES)),
        span_counts,
    )


def test_redaction_depends_on_format_and_context(spark, model):
    redactions = {
        "Ring us on (212) 555-0147 today": "Ring us on # today",
        "My phone is 2125550147.": "My phone is #.",
        "Try jo [at] example [dot] org": "Try #",
        "She was born 1987-04-12 in Ely": "She was born # in Ely",
        "4111111111111111 4111111111111111": "# #",
        "﻿😀 a@b.co, +44 20 7946 0000!": "﻿😀 #, #!",
    }
    unchanged = [
        "Your order 2125550147 has left",
        "We met 1987-04-12 at 10:25:31",
        "",
        None,
    ]
    cases = redactions | {text: text for text in unchanged}
    assert_column_mapping(spark, lambda column: model.redact(column, "#"), cases)


def test_prefilter_accepts_all_spelled_email_variants(spark):
    (recogniser,) = (
        recogniser
        for recogniser in LOW_CONFIDENCE_RECOGNISERS
        if recogniser.kind == "spelled_email"
    )
    cases = {
        f"jo{at}my-host{dot}Org": True
        for at in (" at ", " AT ", "[at]", " (at) ")
        for dot in (".", " dot ", "(dot)", " [DOT] ")
    }
    assert_column_mapping(
        spark, lambda column: F.col(f"`{column}`").rlike(recogniser.pattern), cases
    )
    assert_column_mapping(
        spark, lambda column: F.col(f"`{column}`").rlike(recogniser.gate), cases
    )


def test_plain_at_email_is_redacted_after_context_word_regardless_of_suffix(
    spark, model
):
    redactions = {
        "email jane at example.com": "email #",
        "Write to jo.smith at mail.example.org today": "Write to # today",
        "Have a look at example.com": "Have a look at example.com",
    }
    suffixes = ("", f"{' and so on' * 20}, then dot the i")
    cases = {
        text + suffix: expected + suffix
        for text, expected in redactions.items()
        for suffix in suffixes
    }
    assert_column_mapping(spark, lambda column: model.redact(column, "#"), cases)


def test_model_is_accurate_on_held_out_examples(spark, model):
    held_out = (
        generate_synthetic_examples(spark, 10_000)
        .offset(8_000)
        .withColumn("found", model.spans())
    )
    low_confidence = held_out.filter(
        F.size(filter_by_kind(F.col("found"), REFERENCE_RULES)) == 0
    )
    assert (
        low_confidence.selectExpr(
            "avg(int((size(spans) > 0) = (size(found) > 0)))"
        ).first()[0]
        > 0.97
    )


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, model):
    plan = get_physical_plan(
        corpus(spark, [(1, "text")]).select(model.redact()), "simple"
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_threshold_maximises_recall_at_target_precision():
    scores = np.array([0.9, 0.8, 0.8, 0.6, 0.4, 0.2])
    labels = np.array([1, 1, 0, 1, 0, 0])
    thresholds = [
        calibrate_threshold(scores, labels, precision) for precision in (1.0, 0.7, 0.1)
    ]
    assert thresholds == pytest.approx([0.85, 0.5, 0.5])
    assert calibrate_threshold(scores[4:], labels[4:], 0.5) == math.inf
    assert calibrate_threshold(scores[:0], labels[:0], 0.5) == math.inf


def test_fit_rejects_examples_without_candidate_spans(spark):
    with pytest.raises(ValueError, match="nothing"):
        fit_personal_data_model(generate_synthetic_examples(spark, 0))
