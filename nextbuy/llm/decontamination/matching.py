"""Detect verbatim benchmark passages in training documents.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every benchmark suffix. The corpus is never shuffled. The benchmark is sent
to the tasks in blocks of bounded size, and each block requires one scan of the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must
have at least ``window`` words, or cover an entire benchmark item that is shorter than that.

Edge cases: null and empty texts have no words and never match. Texts are never truncated. Each row
is evaluated on its own text, regardless of its id, so duplicate rows get the same result. Benchmark
rows are deduplicated, and an item with a null id still counts as contamination. An empty benchmark
matches nothing. Other columns are neither read nor modified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.batches import (
    ALPHANUMERIC,
    Words,
    group_into_lists,
    find_words,
    concat_texts,
    sizes_to_offsets,
    apply_text_udf,
)
from nextbuy.llm.corpus import text_or_empty
from nextbuy.llm.decontamination.suffix_array import (
    TEXT_SEPARATOR,
    QUERY_SENTINEL,
    find_maximal_matches,
)
from nextbuy.operators.skew import repartition_for_parallelism
from nextbuy.sources.workspace import materialize

_MATCH_SCHEMA = "struct<doc_start: int, length: int, item_id: string, item_start: int>"
_FINDING_SCHEMA = f"struct<n_words: bigint, matches: array<{_MATCH_SCHEMA}>>"


@dataclass(frozen=True)
class MatchSettings:
    """Minimum match length in words, and per-task document shard and benchmark block sizes in bytes."""

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if min(self.window, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("window, shard_bytes and block_bytes must be positive")


DEFAULT_MATCHING = MatchSettings()


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as ``vocabulary`` ids and concatenated in ``words``, with offsets in ``starts``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray


def find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the maximal ``matches``, in document order, for each input row.

    A match has ``length`` words and starts at word ``doc_start`` of the document and at word
    ``item_start`` of the benchmark item ``item_id``. Word offsets are zero-based.
    """
    results = docs.select(
        "doc_id", "text", F.array().cast(f"array<{_MATCH_SCHEMA}>").alias("matches")
    )
    for block_index, search_result in enumerate(
        _iter_block_searches(benchmark, settings)
    ):
        searched = repartition_for_parallelism(
            materialize(results, "searched") if block_index else results
        ).withColumn("found", search_result)
        results = searched.select(
            "doc_id",
            "text",
            "found.n_words",
            F.concat("matches", "found.matches").alias("matches"),
        )
    return results.select("doc_id", "n_words", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = DEFAULT_MATCHING
) -> DataFrame:
    """Drop rows that have any benchmark match, preserving all columns."""
    for block_index, search_result in enumerate(
        _iter_block_searches(benchmark, settings)
    ):
        docs = (materialize(docs, "searched") if block_index else docs).filter(
            F.size(search_result["matches"]) == 0
        )
    return docs


def count_matched_words(matches: Column) -> Column:
    """Count the document words covered by at least one match. ``matches`` must be sorted."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["doc_start"] + match["length"])
        n_new_words = end - F.greatest(acc["end"], match["doc_start"])
        return F.struct((acc["n"] + n_new_words).alias("n"), end.alias("end"))

    return F.aggregate(matches, F.expr("struct(0L AS n, 0 AS end)"), add_match)["n"]


def _iter_block_searches(
    benchmark: DataFrame, settings: MatchSettings
) -> Iterator[Column]:
    """Yield one search expression over ``text`` per benchmark block. Blocks are collected one at a time."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / settings.block_bytes)
    for block_index in range(n_blocks):
        block = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
            )
            .distinct()
            .toArrow()
        )
        search = partial(_search_shard, _encode(block), settings.window)
        yield apply_text_udf(
            search, _FINDING_SCHEMA, F.col("text"), settings.shard_bytes
        )


def _words(texts: pa.Array) -> Words:
    data, offsets = concat_texts(texts)
    return find_words(data.lower(), offsets, ALPHANUMERIC)


def _encode(items: pa.Table) -> _BenchmarkBlock:
    words = _words(items["text"].combine_chunks())
    encoded = words.values().dictionary_encode()
    word_ids = np.insert(
        encoded.indices.to_numpy() + 1, words.offsets[1:], QUERY_SENTINEL
    )
    return _BenchmarkBlock(
        items["item_id"].combine_chunks(),
        encoded.dictionary,
        word_ids,
        sizes_to_offsets(words.counts + 1),
    )


def _search_shard(block: _BenchmarkBlock, window: int, texts: pa.Array) -> pa.Array:
    words = _words(texts)
    word_ids = (
        pc.index_in(words.values(), block.vocabulary)
        .fill_null(TEXT_SEPARATOR - 1)
        .to_numpy()
        + 1
    )
    shard = np.insert(word_ids, words.offsets[1:], TEXT_SEPARATOR)
    doc_starts = sizes_to_offsets(words.counts + 1)

    item_sizes = np.diff(block.starts)
    shard_matches = find_maximal_matches(
        shard, block.words, np.repeat(np.clip(item_sizes - 1, 1, window), item_sizes)
    )
    block_pos, shard_pos, length = (
        values[np.argsort(shard_matches.text_start, kind="stable")]
        for values in shard_matches
    )
    doc_index = np.searchsorted(doc_starts, shard_pos, side="right") - 1
    item_index = np.searchsorted(block.starts, block_pos, side="right") - 1
    matches = {
        "doc_start": pa.array(shard_pos - doc_starts[doc_index], pa.int32()),
        "length": pa.array(length, pa.int32()),
        "item_id": block.item_ids.take(item_index),
        "item_start": pa.array(block_pos - block.starts[item_index], pa.int32()),
    }
    matches_by_doc = group_into_lists(
        pa.record_batch(matches).to_struct_array(), doc_index, len(texts)
    )
    return pa.record_batch(
        {"n_words": words.counts, "matches": matches_by_doc}
    ).to_struct_array()
