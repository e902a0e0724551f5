from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import pack, unpack
from tallyhouse.llm.words import LOWERCASE_TABLE, distinct_per_text, shingles
from tests.llm.corpora import get_shingles

TEXTS = st.lists(st.text("aA \n\x00é", max_size=40).map(str.encode), max_size=6)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 5))
def test_hashing_preserves_shingle_set_overlap(texts, width):
    hashes, offsets = distinct_per_text(*shingles(texts, width, LOWERCASE_TABLE))
    hash_sets = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    shingle_sets = [get_shingles(text.lower().split(), width) for text in texts]
    assert np.diff(offsets).tolist() == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hash_sets, shingle_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_long_words_differing_only_in_order_or_padding_have_distinct_hashes():
    words = [
        b"abcdefgh12345678",
        b"12345678abcdefgh",
        b"abc",
        b"abc\0",
        b"a" * 800,
        b"a" * 801,
    ]
    assert len(set(shingles(words, 1, LOWERCASE_TABLE)[0])) == len(words)


@settings(max_examples=50)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_packing_is_lossless(values):
    assert unpack(pack([values, values[::-1]]), 2).tolist() == [values, values[::-1]]
