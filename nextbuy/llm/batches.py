"""Vectorised text processing on UTF-8 byte arrays within a task.

Spark passes each task Arrow batches of thousands of rows. These are split further by byte size, so task
memory scales with the batch size or the longest single text, never with the partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
ASCII_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_table(byte_values: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``byte_values`` to 1 and all other bytes to 0."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


NON_SPACE = build_byte_table(value for value in range(256) if value not in ASCII_SPACE)
# ASCII letters and digits, plus every byte of a non-ASCII character.
ALPHANUMERIC = build_byte_table(
    value for value in range(256) if value >= 128 or chr(value).isalnum()
)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return split_buffer(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as a batched Arrow UDF that returns one value per text. Nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in batch_slices(sizes, batch_bytes)
            ]
        )

    return apply_in_batches(text.cast("string"))


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_buffer(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return the zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into one list per group. The input must be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def concat_texts(
    texts: pa.Array, terminator: bytes = b"\n"
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and the text offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return terminator.join([*encoded, b""]), sizes_to_offsets(
        pc.binary_length(texts).to_numpy() + len(terminator)
    )


def find_words(data: bytes, text_offsets: np.ndarray, byte_table: bytes) -> Words:
    """Find the maximal runs of bytes flagged by ``byte_table`` in the output of ``concat_texts``."""
    is_word = np.frombuffer(data.translate(byte_table), np.bool_)
    boundaries = np.flatnonzero(np.diff(is_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def feature_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, for use as a model feature."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    hashes = mix_bits(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        block_idx = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        span_idx = np.repeat(long_spans, n_extra_blocks)
        blocks = (
            uint64_view[starts[span_idx] + 8 * block_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * block_idx, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix_bits(mix_bits(blocks) + block_idx.astype(np.uint64)),
            sizes_to_offsets(n_extra_blocks)[:-1],
        )
    return hashes
