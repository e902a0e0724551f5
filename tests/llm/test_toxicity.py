"""Tests for toxicity filtering. The insults are synthetic and not directed at anyone."""

import math
import random

import pytest

from tallyhouse.llm.folding import fold
from tallyhouse.llm.toxicity import Lexicon, drop_toxic, fit_lexicon
from tests.comparison import assert_rows, collect_values
from tests.llm.corpora import corpus, replace_random_words, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("written", "folded"),
    [
        ("You  M0R0N!!", "you moron"),
        ("$cum, tra$h and id!ot$$$", "scum trash and idiot"),
        ("!hello", "hello"),
        ("ѕсum ｍοron", "scum moron"),
        ("mo​ron—Ça va", "moron ça va"),
        ("", ""),
    ],
)
def test_fold_normalises_obfuscated_text(written, folded):
    assert fold(written) == folded


def test_lexicon_matches_whole_words_outside_exception_phrases(spark):
    lexicon = Lexicon(
        {"trash": 1.0, "loser": 0.5, "idiot*": 0.25, "idiots": 2.0}, ["trash can"]
    )
    weights = {
        "TR4SH trash": 2.0,
        "the trash can is trash": 1.0,
        "closer trashy ioser": 0.0,
        "1oser 1d1otic": 0.75,
        "idiots": 2.0,
        "word " * 200_000 + "loser": 0.5,
        "": 0.0,
    }
    expected = [
        weight / math.sqrt(len(text.split()) + 50) for text, weight in weights.items()
    ]
    docs = corpus(spark, enumerate([*weights, None]))
    assert collect_values(docs.select(lexicon.density())) == pytest.approx(
        [*expected, 0.0]
    )


def test_learns_new_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    insults = ["zork", "blarg", "wuzzle", "quonk"]
    texts = [generate_text(seed, 80) for seed in range(400)]
    for toxic_id in range(0, 400, 5):
        texts[toxic_id] += "".join(
            f" {rng.choice(insults)} {generate_text(toxic_id + n, 3)}" for n in range(3)
        )
    near_duplicates = [
        replace_random_words(f"rare harmless wording {texts[0]}", seed, 1)
        for seed in range(30)
    ]
    rows = [
        *enumerate(texts),
        *enumerate(near_duplicates, 1000),
        (2000, "rare harmless wording"),
    ]
    docs = corpus(spark, rows)
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n in range(1000, 1030)
    ]
    labels = spark.createDataFrame(
        [*label_rows, label_rows[0], (None, 1), (301, None)], LABEL_SCHEMA
    )
    clean_docs = drop_toxic(docs, fit_lexicon(docs, labels))
    assert_rows(
        clean_docs.select("doc_id"), zip([n for n in range(400) if n % 5] + [2000])
    )


def test_falls_back_to_default_lexicon_without_labels(spark):
    docs = corpus(
        spark,
        [(1, "shut up, you stupid idiot"), (2, "a knee jerk reply"), (None, None)],
    )
    lexicon = fit_lexicon(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert lexicon == Lexicon()
    assert_rows(drop_toxic(docs, lexicon).select("doc_id"), [(2,), (None,)])
