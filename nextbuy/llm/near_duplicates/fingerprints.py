"""64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from nextbuy.llm.batches import (
    NON_SPACE,
    find_words,
    concat_texts,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
)

HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words,
    including duplicates, is joined with spaces and hashed with XXH64; a shorter text is a single
    shingle. A bit is set if it is set in more than half of the hashes. A text with no words yields 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint", text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, n_shingles = _hash_shingles(texts, shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the shingle count of each text."""
    words = find_words(*concat_texts(texts), NON_SPACE)
    normalized = b" ".join(words.data.lower().split())
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)

    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    spans = zip(
        word_offsets[first_word].tolist(),
        (word_offsets[first_word + np.repeat(shingle_sizes, n_shingles)] - 1).tolist(),
    )
    hash_fn = xxhash.xxh64_intdigest
    return (
        np.array(
            [hash_fn(normalized[start:end], HASH_SEED) for start, end in spans], "<u8"
        ),
        n_shingles,
    )
