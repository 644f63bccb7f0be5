"""Bit-sliced Hamming distance: compare one fingerprint with 64 others at a time within a task.

Fingerprints are transposed into bit planes: a *block* of 64 fingerprints is 64 machine words, one per bit,
and each fingerprint occupies one *lane* (bit position) across those words. A block's 64 distance counters
are also bit-sliced into a few words, so each bitwise operation updates all of them at once.
"""

import numpy as np

from nextbuy.llm.batches import batch_slices, concat_ranges

LANES = 64

_ALL_LANES_MASK = ~np.uint64(0)
_COMPARISONS_PER_BATCH = 1 << 14
_BITS_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes indexed by ``[bit, block]``, with lane 0 in the least significant bit."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``queries[i]`` with the lanes of block ``blocks[i]`` selected by ``lane_masks[i]``.

    Returns each index ``i`` with a match within the radius, and its mask of matching lanes. Counters are
    initialised to overflow as soon as the distance exceeds the radius. An overflow clears the lane, and a
    block with no active lanes is pruned before its remaining planes are read.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = (1 << n_digits) - 1 - radius
    counters = [
        np.full(
            len(queries),
            _ALL_LANES_MASK if initial_count >> digit & 1 else 0,
            np.uint64,
        )
        for digit in range(n_digits)
    ]
    query_idx = np.arange(len(queries))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ ((queries >> plane) & 1) * _ALL_LANES_MASK
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, so only one carry has to propagate.
        half_sum = counters[0] ^ diff_a
        counters[0], carry = half_sum ^ diff_b, (counters[0] & diff_a) | (
            half_sum & diff_b
        )
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _BITS_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            query_idx, queries, blocks, lane_masks, *counters = (
                a[active] for a in (query_idx, queries, blocks, lane_masks, *counters)
            )
    return query_idx, lane_masks


def link_within_cells(
    fingerprints: np.ndarray, cell_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's component, linking pairs at most ``radius`` bits apart.

    Index ``i`` is compared with the later indices before ``cell_ends[i]``. Matching pairs are
    merged incrementally, so memory use doesn't grow with the number of matches.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    all_query_idx = np.flatnonzero(roots + 1 < cell_ends)
    first_block = (all_query_idx + 1) // LANES
    n_blocks = (cell_ends[all_query_idx] - 1) // LANES - first_block + 1
    for chunk in batch_slices(n_blocks, _COMPARISONS_PER_BATCH):
        query_idx = np.repeat(all_query_idx[chunk], n_blocks[chunk])
        blocks = concat_ranges(first_block[chunk], n_blocks[chunk])
        skipped_low = np.maximum(query_idx + 1 - blocks * LANES, 0).astype(np.uint64)
        skipped_high = np.maximum(
            (blocks + 1) * LANES - cell_ends[query_idx], 0
        ).astype(np.uint64)
        candidate_masks = (_ALL_LANES_MASK << skipped_low) & (
            _ALL_LANES_MASK >> skipped_high
        )
        matches, match_masks = find_lanes_within_radius(
            planes, fingerprints[query_idx], blocks, candidate_masks, radius
        )
        match_idx, lane = np.divmod(
            np.flatnonzero(
                np.unpackbits(match_masks.view(np.uint8), bitorder="little")
            ),
            LANES,
        )
        roots = _union_pairs(
            roots,
            query_idx[matches[match_idx]],
            blocks[matches[match_idx]] * LANES + lane,
        )
    return roots


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorised union-find: attach the larger root to the smaller, then compress paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
