"""Test tokenization against the reference tokenizer, and packing against known optima and an exact round trip."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextbuy.llm.jobs import plan_packing
from nextbuy.llm.packing.configurations import (
    solve_pricing_knapsack,
    solve_lp_relaxation,
    plan_sequences,
)
from nextbuy.llm.packing.pieces import DEFAULT_TOKENIZER, Encoder, tokenise_and_split
from nextbuy.llm.packing.sequences import assemble_sequences, assign_sequences
from nextbuy.sources.workspace import create_local_dataframe
from tests.comparing import group_rows_by, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import read_rows

FRAGMENTS = [
    *"aZ9 \n\t\r.,!'é× \u0085　\x1c𝐙",
    "  ",
    "'s",
    "'ll",
    " the",
    "...",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_sequences_contiguous(rows: list[dict], capacity: int) -> int:
    """Assert each sequence starts at offset 0, has no gaps or overlaps and fits capacity. Return the sequence count."""
    sequences = group_rows_by(
        sorted(rows, key=lambda row: row["offset"]), "sequence_id"
    )
    for pieces in sequences.values():
        *offsets, size = np.cumsum([0, *(piece["length"] for piece in pieces)])
        assert [piece["offset"] for piece in pieces] == offsets and size <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = Encoder(read_tokenizer_definition(name))
    rng = random.Random(1)
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 20))) for _ in range(1500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_pricing_knapsack_maximizes_value_for_each_capacity():
    prices = np.zeros(12)
    prices[[3, 4, 5]] = 0.3, 0.45, -0.1
    solutions = solve_pricing_knapsack(np.array([3, 4, 5]), prices, 11)
    assert [dict(solutions[capacity]) for capacity in (2, 5, 6, 7, 10)] == [
        {},
        {4: 1},
        {3: 2},
        {4: 1, 3: 1},
        {4: 1, 3: 2},
    ]


def test_lp_finds_optimum_where_best_fit_decreasing_is_suboptimal():
    histogram = {1040: 6_000_000, 530: 6_000_000, 520: 6_000_000, 488: 12_000_000}
    assert sum(solve_lp_relaxation(histogram, 2048).values()) == pytest.approx(
        9_000_000, rel=1e-3
    )
    assert sum(plan_sequences(histogram, 2048).values()) == pytest.approx(
        9_000_000, rel=1e-3
    )


def test_plan_for_billions_of_pieces_is_near_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 50_000).astype(int) % 2048 + 1
    histogram = {
        length: 100_000 * count for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        sum(plan_sequences(histogram, 2048).values())
        < 1.001 * 100_000 * lengths.sum() / 2048
    )


def test_rounded_plan_is_near_lp_bound_without_short_pieces():
    histogram = Counter(np.random.default_rng(3).integers(450, 1100, 30_000).tolist())
    assert sum(plan_sequences(histogram, 2048).values()) < 1.007 * sum(
        solve_lp_relaxation(histogram, 2048).values()
    )


def test_short_pieces_fill_capacity_left_by_rounding():
    lengths = (
        np.random.default_rng(4).lognormal(6.2, 1.2, 60_000).astype(int) % 2048 + 1
    )
    assert (
        sum(plan_sequences(Counter(lengths.tolist()), 2048).values())
        < 1.0002 * lengths.sum() / 2048
    )


@settings(deadline=None, database=None, max_examples=25)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**6), max_size=8))
def test_plan_includes_every_piece_exactly_once(histogram):
    planned_counts = Counter()
    for configuration, n_sequences in plan_sequences(histogram, 24).items():
        assert (
            n_sequences > 0
            and 0 < sum(length * count for length, count in configuration) <= 24
        )
        planned_counts.update(
            {length: count * n_sequences for length, count in configuration}
        )
    assert planned_counts == histogram


def test_documents_round_trip_through_packed_sequences(spark, as_if_large, ids_of):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_prose(rng, 15_000),
        *(generate_prose(rng, n) for n in range(60)),
    ]
    pieces_df = with_conflicting_columns(
        tokenise_and_split(
            with_conflicting_columns(create_documents_df(spark, enumerate(texts))), 64
        )
    )
    assigned_df = assign_sequences(pieces_df, 64)
    rows = collect_rows(assigned_df.orderBy("piece"))
    assert_sequences_contiguous(rows, 64)
    assert_columns_preserved(assigned_df.drop("sequence_id", "offset"), pieces_df)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }
    for doc_id, pieces in group_rows_by(rows, "doc_id").items():
        token_slices = [
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
            for piece in pieces
        ]
        assert np.concatenate(token_slices).tolist() == ids_of(texts[doc_id])
        assert all(piece["length"] == 64 for piece in pieces[1:])


def test_assigns_duplicate_and_null_id_rows_and_rejects_oversized_pieces(spark):
    schema = "doc_id bigint, piece int, length bigint, offset string"
    rows = collect_rows(
        assign_sequences(
            create_local_dataframe(
                spark, [(None, 0, 3, "old"), (1, 0, 5, None)] * 200, schema
            ),
            8,
        )
    )
    assert len(rows) == 400 and assert_sequences_contiguous(rows, 8) == 200
    with pytest.raises(ValueError, match="from 1 to 8 tokens"):
        assign_sequences(create_local_dataframe(spark, [(1, 0, 9, None)], schema), 8)


def test_job_splits_match_tokenizer_and_packing_is_near_optimal(
    spark, small_shop, ids_of
):
    expected = []
    for doc in read_rows(small_shop, "documents"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        pieces = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected += [
            (doc["doc_id"], index, start, len(piece), zlib.crc32(piece))
            for index, (start, piece) in pieces
        ]
    rows = collect_rows(plan_packing(spark, small_shop))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        assert_sequences_contiguous(rows, 2048)
        <= math.ceil(sum(row["length"] for row in rows) / 2048) + 1
    )
