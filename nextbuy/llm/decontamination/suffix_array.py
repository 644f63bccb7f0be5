"""Word-level suffix array over one shard of documents, with vectorised search.

Words are encoded as positive integers. ``TEXT_SEPARATOR`` separates documents and replaces words that
occur in no query. ``QUERY_SENTINEL`` ends each query text. Neither matches anything, so no match spans them.
"""

from typing import NamedTuple

import numpy as np

from nextbuy.llm.batches import batch_slices, concat_ranges

TEXT_SEPARATOR = 0
QUERY_SENTINEL = -1

_OCCURRENCES_PER_BATCH = 1 << 20


class Matches(NamedTuple):
    """``query[query_start:][:length]`` equals ``text[text_start:][:length]``, and neither end can be extended."""

    query_start: np.ndarray
    text_start: np.ndarray
    length: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of ``text``, which must end in ``TEXT_SEPARATOR``.

    Uses prefix doubling (Manber and Myers, 1993). Each round sorts only the suffixes that are still tied.
    """
    suffix_array = np.argsort(text)
    sorted_words = text[suffix_array]
    is_group_start = (np.diff(sorted_words, prepend=QUERY_SENTINEL) != 0) | (
        sorted_words == TEXT_SEPARATOR
    )
    tied_indices = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    depth = 1
    while True:
        rank[suffix_array[tied_indices]] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        tied_indices = tied_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        if not len(tied_indices):
            return suffix_array
        tied_suffixes = suffix_array[tied_indices]
        keys = rank[tied_suffixes] * len(text) + rank[tied_suffixes + depth]
        key_order = np.argsort(keys)
        suffix_array[tied_indices], is_group_start = (
            tied_suffixes[key_order],
            np.diff(keys[key_order], prepend=-1) != 0,
        )
        depth *= 2


def find_maximal_matches(
    text: np.ndarray, query: np.ndarray, min_lengths: np.ndarray
) -> Matches:
    """Find every maximal match that starts at a query position ``q`` and has at least ``min_lengths[q]`` words.

    ``query`` must end in ``QUERY_SENTINEL``, and ``min_lengths`` must be positive and constant between sentinels.
    """
    suffix_array = build_suffix_array(text)
    suffixes, low, high = _find_suffix_ranges(text, suffix_array, query, min_lengths)

    # A long match produces consecutive hits on one diagonal (text_pos - query_pos); keep only the first and last.
    first_hits = [np.empty((2, 0), np.int64)]
    last_hits = [np.empty((2, 0), np.int64)]
    for batch in batch_slices(high - low, _OCCURRENCES_PER_BATCH):
        counts = high[batch] - low[batch]
        query_pos = np.repeat(suffixes[batch], counts)
        text_pos = suffix_array[concat_ranges(low[batch], counts)]
        hits, width = (
            np.array([query_pos, text_pos - query_pos]),
            min_lengths[query_pos],
        )
        first_hits.append(hits[:, query[query_pos - 1] != text[text_pos - 1]])
        last_hits.append(hits[:, query[query_pos + width] != text[text_pos + width]])
    (start, diagonal), (last, _) = (
        hits[:, np.lexsort(hits)]
        for hits in (np.hstack(first_hits), np.hstack(last_hits))
    )
    return Matches(start, start + diagonal, last - start + min_lengths[start])


def _find_suffix_ranges(
    text: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    min_lengths: np.ndarray,
) -> np.ndarray:
    """Return the query suffixes whose first ``min_lengths`` words occur in ``text``, with their suffix array ranges."""
    suffixes = np.flatnonzero(query != QUERY_SENTINEL)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(suffix_array))
    ranges, depth = [np.empty((3, 0), np.int64)], 0
    while len(suffixes):
        word = query[suffixes + depth]
        low = _bisect(text[depth:], suffix_array, low, high, word)
        high = _bisect(text[depth:], suffix_array, low, high, word + 1)
        depth += 1
        state = np.array([suffixes, low, high])
        has_match = low < high
        is_complete = min_lengths[suffixes] == depth
        ranges.append(state[:, has_match & is_complete])
        suffixes, low, high = state[:, has_match & ~is_complete]
    return np.hstack(ranges)


def _bisect(
    text: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    word: np.ndarray,
) -> np.ndarray:
    """Return the first index in each range of ``suffix_array`` whose word in ``text`` is at least ``word``."""
    for _ in range(int((high - low).max()).bit_length()):
        middle = (low + high) // 2
        is_below = (low < high) & (
            text.take(suffix_array.take(middle, mode="clip"), mode="clip") < word
        )
        low = np.where(is_below, middle + 1, low)
        high = np.where(is_below, high, middle)
    return low
