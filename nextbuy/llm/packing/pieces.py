"""Tokenise documents and split those that exceed the sequence capacity.

Edge cases: a null or empty text yields only the end token id. Texts are never truncated. Every row
produces its own pieces, regardless of its id. Other columns are not read.
"""

import codecs
import json
import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nextbuy.llm.batches import (
    ASCII_SPACE,
    split_buffer,
    concat_texts,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
)
from nextbuy.llm.corpus import text_or_empty
from nextbuy.operators.skew import repartition_for_parallelism

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 8 << 20
_ENCODE_BATCH_BYTES = 1 << 13

# Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# A byte-level vocabulary maps bytes that are not printable in Latin-1 to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_PUNCTUATION = b".,;:!?#$%&*"
_WORD_TERMINATORS = ASCII_SPACE + _PUNCTUATION
_UNSURE, _SPACE, _OPENS_PAIR, _SYMBOL, _MARK, _LETTER = range(6)
_KINDS = {
    **dict.fromkeys(range(0x21, 0x7F), _SYMBOL),
    **dict.fromkeys(_PUNCTUATION, _MARK),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(ASCII_SPACE, _SPACE),
    **dict.fromkeys(range(0xC3, 0xE0), _OPENS_PAIR),
}
_KIND_OF_BYTE = bytes(_KINDS.get(value, _UNSURE) for value in range(256))


def tokenise_and_split(
    docs: DataFrame, capacity: int, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` and ``length`` in tokens, and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. If that exceeds ``capacity``, it is split into
    full-length pieces, with the remainder first. ``ids`` holds little-endian uint32 values. The tokenizer is a
    ``tokenizers`` JSON file, by default in ``$TOKENIZER_DIR``; it is read on the driver and shipped with the tasks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    if not tokenizer_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    texts = repartition_for_parallelism(
        docs.select(docs["doc_id"].cast("bigint"), text_or_empty().alias("text"))
    )
    return texts.mapInArrow(
        partial(_tokenise_and_split_batches, definition, capacity, end_id),
        _PIECES_SCHEMA,
    )


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode`` without added special tokens, but is several times faster.

    Byte-level BPE never merges across word boundaries, so a text's ids are the concatenation of its words'
    ids. Each distinct word is encoded once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_after_words(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, text_offsets = concat_texts(texts, terminator=b"")
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = split_buffer(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.large_string())).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_idx < 0)
        is_plain = (
            pc.match_substring_regex(words.take(cache_misses), _PLAIN_WORD).to_numpy(
                False
            )
            & self._by_word
        )
        for word_idx, encode in (
            (cache_misses[is_plain], self._run_merges),
            (cache_misses[~is_plain], self._run_tokenizer),
        ):
            cache_idx[word_idx], new_words = len(self._words) + np.arange(
                len(word_idx)
            ), words.take(word_idx)
            chunks = batch_slices(
                pc.binary_length(new_words).to_numpy(), _ENCODE_BATCH_BYTES
            )
            self._ids = pa.concat_arrays(
                [self._ids, *(encode(new_words[chunk].to_pylist()) for chunk in chunks)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_idx)

    def _run_merges(self, words: list[str]) -> pa.Array:
        """Encode plain words directly with the BPE model, since they need no pre-tokenisation."""
        byte_level_words = codecs.charmap_decode(
            "|".join(words).encode(), "strict", _BYTE_ALPHABET
        )[0].split("|")
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in byte_level_words],
            self._ids.type,
        )

    def _run_tokenizer(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _splits_after_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config.get("type") == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and tokenizer.normalizer is None
        and not any(token.content.isalpha() for token in added_tokens)
        and not any(
            set(token.content.encode()) & set(_WORD_TERMINATORS)
            or token.lstrip
            or token.rstrip
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace after non-whitespace, and punctuation after a letter."""
    byte_classes = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    end_classes = byte_classes.copy()
    # No two-byte UTF-8 character at or above U+00C0 is whitespace.
    end_classes[1:][byte_classes[:-1] == _OPENS_PAIR] = _SYMBOL
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _SPACE) & (end_classes[:-1] >= _SYMBOL) | (
        byte_classes[1:] == _MARK
    ) & (end_classes[:-1] == _LETTER)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _tokenise_and_split_batches(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition)
    for batch in batches:
        for chunk in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            ids, offsets = encoder.encode(batch["text"][chunk])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
            end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            start = np.maximum(end - capacity, 0)
            data = np.insert(ids, offsets[1:], end_id).astype("<u4").tobytes()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": split_buffer(data, 4 * sizes_to_offsets(end - start)).cast(
                        pa.binary()
                    ),
                }
            )
