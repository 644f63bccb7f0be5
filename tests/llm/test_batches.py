"""Tests comparing the byte-level helpers with plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.llm.batches import (
    NON_SPACE,
    feature_hashes,
    find_words,
    concat_texts,
    batch_slices,
    concat_ranges,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\t𝐙", max_size=40), min_size=1, max_size=6))
def test_words_and_hashes_are_consistent_with_python_split(texts):
    words = find_words(*concat_texts(pa.array(texts, pa.string())), NON_SPACE)
    expected = [word for text in texts for word in text.encode().split()]
    assert words.values().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = feature_hashes(words.data, words.starts, words.ends).tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_batch_slices_respect_size_limit_except_for_oversized_items():
    slices = batch_slices(np.array([2, 2, 9, 0, 3, 1, 1]), 4)
    assert [(batch_slice.start, batch_slice.stop) for batch_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_ranges_are_concatenated_in_order():
    assert concat_ranges(np.array([5, 0, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]
