"""Tokenisation and feature extraction for the tagger, based mostly on word shape rather than spelling."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextbuy.llm.batches import (
    ASCII_SPACE,
    Words,
    build_byte_table,
    feature_hashes,
    find_words,
    concat_texts,
)

_TOKEN_BYTES = build_byte_table(
    set(range(256)) - set(ASCII_SPACE + b"\"'=,;:<>[]{}!?|*#$%&")
)
_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b"a" * 128,
)
_CLASS_OF_SHAPE = bytes(
    {ord("A"): 1, ord("a"): 2, ord("9"): 4}.get(value, 8) for value in range(256)
)
_LENGTH_BUCKETS = np.array([2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 21, 28, 48])
_PREFIX_BYTES = 4


class Attribute(NamedTuple):
    """A token attribute, dictionary-encoded as ``values[places]`` so that shared values are looked up only once."""

    values: np.ndarray
    places: np.ndarray | slice = slice(None)


class Tokens(NamedTuple):
    """A tokenised batch of texts. Each line is a sequence, from ``line_offsets[i]`` to ``line_offsets[i + 1]``."""

    words: Words
    text_offsets: np.ndarray
    line_offsets: np.ndarray
    attributes: dict[str, Attribute]

    def code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within each text."""
        continuations = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) >> 6 == 2
        )
        text_starts = self.text_offsets[text_indices]
        return (
            byte_offsets
            - np.searchsorted(continuations, byte_offsets)
            - text_starts
            + np.searchsorted(continuations, text_starts)
        )


def tokenise(texts: pa.Array) -> Tokens:
    """Split texts on whitespace and on punctuation that can't occur inside a number or a key."""
    data, text_offsets = concat_texts(texts)
    raw_bytes = np.frombuffer(data, np.uint8)
    words = find_words(data, text_offsets, _TOKEN_BYTES)
    starts = words.starts
    ends = words.ends - (
        (raw_bytes[words.ends - 1] == ord(".")) & (words.ends - starts > 1)
    )
    line_offsets = np.unique(
        np.append(0, np.searchsorted(starts, np.flatnonzero(raw_bytes == ord("\n"))))
    )

    words = words._replace(ends=ends)
    shapes = (
        words._replace(data=data.translate(_SHAPE_OF_BYTE)).values().dictionary_encode()
    )
    shape_indices = shapes.indices.to_numpy()
    attributes = {
        "word": Attribute(feature_hashes(data.lower(), starts, ends)),
        "prefix": Attribute(
            feature_hashes(data, starts, np.minimum(ends, starts + _PREFIX_BYTES))
        ),
        **{
            name: Attribute(values, shape_indices)
            for name, values in _compute_shape_attributes(shapes.dictionary).items()
        },
        "follower": Attribute(np.arange(256, dtype=np.uint64), raw_bytes[ends]),
    }
    return Tokens(words, text_offsets, line_offsets, attributes)


def _compute_shape_attributes(distinct_shapes: pa.Array) -> dict[str, np.ndarray]:
    """Compute shape-based attributes once per distinct shape, since there are far fewer shapes than tokens."""
    shapes, offsets = concat_texts(distinct_shapes)
    starts, ends = offsets[:-1], offsets[1:] - 1
    shape_bytes = np.frombuffer(shapes, np.uint8)
    is_run_start = shape_bytes != np.roll(shape_bytes, 1)
    run_ids = np.cumsum(is_run_start, dtype=np.int32)
    char_classes = np.frombuffer(shapes.translate(_CLASS_OF_SHAPE), np.uint8)
    class_bitmask = np.bitwise_or.reduceat(
        char_classes, np.column_stack([starts, ends]).ravel()
    )[::2]
    return {
        "full_shape": feature_hashes(shapes, starts, ends),
        "shape": feature_hashes(
            shape_bytes[is_run_start].tobytes(), run_ids[starts] - 1, run_ids[ends - 1]
        ),
        "build": (
            np.searchsorted(_LENGTH_BUCKETS, ends - starts, side="right") * 16
            + class_bitmask
        ).astype(np.uint64),
    }
