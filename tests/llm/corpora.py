"""Synthetic texts and pure-Python reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "é 😀 \x00",
    "a b c d",
    "a  b\vc\fd",
    "x" * 3000,
]

_SYLLABLES = [
    "ba",
    "co",
    "dé",
    "fi",
    "gu",
    "ha",
    "jo",
    "ke",
    "ma",
    "ñu",
    "po",
    "re",
    "su",
    "tü",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text. Texts from different seeds share almost no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), SCHEMA)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def get_shingles(words: list, size: int = 5) -> set[tuple]:
    """Return the distinct shingles of ``size`` words. Shorter non-empty input yields one."""
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels
