"""Tests comparing suffix-array matching with a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextbuy.llm.decontamination.matching import (
    MatchSettings,
    drop_contaminated,
    find_matches,
    count_matched_words,
)
from nextbuy.llm.decontamination.suffix_array import (
    TEXT_SEPARATOR,
    QUERY_SENTINEL,
    find_maximal_matches,
)
from nextbuy.llm.jobs import report_contamination
from nextbuy.sources.workspace import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import read_rows


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_reference_hits(
    texts, items, ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, matched word count and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := words_of(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index[tuple(words[start : start + ngram_size])].add(str(item_id))
    results = []
    ngram_lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [
            range(start, start + length)
            for length in ngram_lengths
            for start in range(len(words) - length + 1)
        ]
        matches = {
            span: item_ids
            for span in spans
            if (item_ids := ngram_index.get(tuple(words[span.start : span.stop])))
        }
        results.append(
            (
                len(words),
                len(set().union(*matches)),
                sorted(set().union(*matches.values())),
            )
        )
    return results


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(TEXT_SEPARATOR, 3), max_size=60),
    st.lists(st.sampled_from([QUERY_SENTINEL, 1, 2, 2]), max_size=20),
)
def test_finds_all_maximal_common_substrings(text, query):
    text, query, expected = [*text, TEXT_SEPARATOR], [*query, QUERY_SENTINEL], []
    for query_pos, text_pos in np.ndindex(len(query), len(text)):
        length = next(
            n for n in range(len(query)) if query[query_pos + n] != text[text_pos + n]
        )
        if length >= 2 and query[query_pos - 1] != text[text_pos - 1]:
            expected.append((query_pos, text_pos, length))
    assert (
        sorted(
            zip(
                *find_maximal_matches(
                    np.array(text), np.array(query), np.full(len(query), 2)
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 200, "block_bytes": 150}],
    ids=["whole", "in shards and blocks"],
)
def test_matches_cover_same_words_as_ngram_lookup(spark, sizes):
    rng = random.Random(1)
    vocabulary = ["a", "B,", "c-d", "É", "é", "7", "x_y"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(80)),
    ]
    items = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(3, 9)))) for n in range(14)
    ]
    items += [items[0], (20, None), (21, "?!"), (22, "ONE"), (22, "same same")]
    matches_df = find_matches(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        MatchSettings(5, **sizes),
    )
    rows = (
        matches_df.select("*", count_matched_words(F.col("matches")).alias("n_hit"))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.n_words, row.n_hit, sorted({match.item_id for match in row.matches}))
        for row in rows
    ]
    assert actual == find_reference_hits(texts, items, 5)


def test_contamination_report_matches_ngram_lookup(spark, medium_shop):
    docs = read_rows(medium_shop, "documents")
    items = [row.values() for row in read_rows(medium_shop, "benchmark")]
    expected = [
        (
            doc["doc_id"],
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc, (n_words, n_matched, item_ids) in zip(
            docs, find_reference_hits([doc["text"] for doc in docs], items, 10)
        )
    ]
    assert sorted(
        row[:6] for row in report_contamination(spark, medium_shop).collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


def test_finds_match_at_end_of_very_long_text(spark):
    question_words = [f"q{i}" for i in range(30)]
    text = f"{generate_prose(random.Random(2), 1000)} " * 700 + " ".join(
        question_words[5:22]
    )
    (row,) = find_matches(
        create_documents_df(spark, [(1, text)]),
        create_benchmark_df(spark, [(None, " ".join(question_words))]),
    ).collect()
    assert row.matches == [(700_000, 17, None, 5)]


def test_drops_only_contaminated_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "What is two plus two?"),
        (None, "two plus"),
        (None, "two plus"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    clean_docs = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, "Two plus two")])
    )
    assert sorted((row[:2] for row in clean_docs.collect()), key=str) == sorted(
        [*rows[:-3], *rows[-2:]], key=str
    )
    assert_columns_preserved(clean_docs, docs)
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(rows)
