"""Tests for PII detection and redaction. All names, numbers and credentials in this file are synthetic."""

import hashlib
import itertools
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextbuy.llm.batches import feature_hashes, sizes_to_offsets
from nextbuy.llm.jobs import find_personal_data
from nextbuy.llm.pii import tagger as tagging
from nextbuy.llm.pii.chain import forward_backward, viterbi
from nextbuy.llm.pii.detection import detect_pii, redact_pii
from nextbuy.llm.pii.examples import SCHEMA, generate_synthetic_sentences
from nextbuy.llm.pii.patterns import PATTERN_KINDS, find_pattern_spans
from nextbuy.llm.pii.tagger import train_tagger
from nextbuy.llm.pii.word_shapes import tokenise
from nextbuy.sources.workspace import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.shops import read_rows


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(character) for character in candidate if character.isdigit()]

    def is_valid_card_number(candidate: str) -> bool:
        reversed_digits = extract_digits(candidate)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            12 <= len(reversed_digits) <= 19
            and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_sentences(spark))


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(
            [*"a@..+- (é01", "a@b.c", "1.2.", "256", "+49 30", "4111111111111111"]
        ),
        max_size=14,
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 4, 9, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for tokens in itertools.starmap(np.arange, itertools.pairwise(offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=len(tokens))))
        path_weights = np.exp(
            emissions[tokens, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_tags += paths[path_weights.argmax()].tolist()
        np.add.at(
            marginals, (tokens, paths), (path_weights / path_weights.sum())[:, None]
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (path_weights / path_weights.sum())[:, None],
        )
    assert viterbi(emissions, transitions, offsets).tolist() == best_tags
    actual_marginals, actual_transition_counts = forward_backward(
        emissions, transitions, offsets
    )
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_transition_counts == pytest.approx(transition_counts)


def test_tagger_detects_spans_in_unseen_sentences(spark, tagger):
    rows = generate_synthetic_sentences(spark, 800, seed=1).collect()
    expected = {(index, *span) for index, row in enumerate(rows) for span in row.spans}
    actual = set(tagger.spans(pa.array([row.text for row in rows])))
    assert len(actual & expected) > 0.92 * max(len(actual), len(expected))


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("aBc19.-é\x00 ,\n", max_size=40), min_size=1, max_size=4))
def test_shape_attributes_match_per_token_reference(texts):
    def hash_bytes(value: bytes) -> int:
        return feature_hashes(value, np.array([0]), np.array([len(value)]))[0]

    words, _, _, attributes = tokenise(pa.array(texts))
    actual = {name: values[indices] for name, (values, indices) in attributes.items()}
    for token, (start, end) in enumerate(zip(words.starts, words.ends)):
        shape = words.data[start:end].translate(
            bytes.maketrans("Bc1é".encode(), b"Aa9aa")
        )
        assert actual["full_shape"][token] == hash_bytes(shape)
        assert actual["shape"][token] == hash_bytes(
            bytes(byte for byte, _ in itertools.groupby(shape))
        )
        assert actual["build"][token] % 16 == sum(
            {{"A": 1, "a": 2, "9": 4}.get(chr(byte), 8) for byte in shape}
        )
        assert actual["follower"][token] == words.data[end]


def test_shape_attributes_are_stored_once_per_distinct_shape():
    attributes = tokenise(
        pa.array(["Old mill, new barn. " * 100, "Red barn"])
    ).attributes
    assert [
        len(attributes[name].values) for name in ("full_shape", "shape", "build")
    ] == [3, 3, 3]


def test_context_features_do_not_cross_line_boundaries():
    offsets = np.array([2, 3, 5, 11, 12, 15])
    codes = {
        name: np.arange(20) + 100 * index
        for index, (name, _) in enumerate(tagging._FEATURES, 1)
    }
    lines = list(itertools.starmap(range, itertools.pairwise(offsets)))
    expected = [
        [
            codes[name][i + distance] if i + distance in line else tagging._BEYOND_LINE
            for line in lines
            for i in line
        ]
        for name, distance in tagging._FEATURES
    ]
    assert [
        feature.tolist() for feature in tagging._build_feature_indices(codes, offsets)
    ] == expected


def test_compute_emissions_avoids_full_size_temporary_array():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 50, 15)).astype(np.float32)
    features = rng.integers(50, size=(4, 100_000))
    tracemalloc.start()
    try:
        emissions = tagging._compute_emissions(
            weights, features, np.array([0, 100_000])
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        emissions[1:], sum(table[codes] for table, codes in zip(weights, features))[1:]
    )
    assert peak < 1.5 * emissions.nbytes


def test_decodes_only_candidate_lines(tagger, monkeypatch):
    n_decoded = []

    def viterbi_spy(emissions, *args):
        n_decoded.append(len(emissions))
        return viterbi(emissions, *args)

    monkeypatch.setattr(tagging, "viterbi", viterbi_spy)
    prose = "the river runs past the old mill and on to the sea\n" * 500
    actual = list(
        tagger.spans(pa.array([prose, f"{prose}My name is Tarn Velloway\n{prose}"]))
    )
    assert (
        actual == [(1, "person", len(prose) + 11, len(prose) + 24)]
        and sum(n_decoded) == 5
    )


@pytest.mark.parametrize("seed", range(20))
def test_prefilter_has_no_false_negatives_with_random_weights(seed, monkeypatch):
    monkeypatch.setattr(tagging, "_TOKENS_PER_BLOCK", 7)
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(rng.integers(1, 8, 1000))
    transitions = (
        rng.normal(scale=seed / 10, size=(5, 5))
        + tagging._build_transition_constraints(5)
    ).astype(np.float32)
    scores = rng.normal([7, 0, 3, 0, 3], 2, (offsets[-1], 5)).astype(np.float32)
    emissions = tagging._compute_emissions([scores], [np.arange(len(scores))], offsets)
    has_spans = (
        np.maximum.reduceat(viterbi(emissions, transitions, offsets), offsets[:-1]) > 0
    )
    is_candidate = tagging._may_contain_spans(emissions, transitions, offsets)
    assert has_spans.any() and is_candidate[has_spans].all() and not is_candidate.all()


def test_prefilter_counts_exit_transition_score_only_where_span_can_start():
    transitions = tagging._build_transition_constraints(3)
    offsets = np.array([0, 5, 10])
    transitions[2, 0] = 3
    emissions = np.array([[0, -9, -0.5]] * 10, np.float32)
    emissions[[0, 5]] = [
        [0, -9, tagging._INVALID_TRANSITION_SCORE],
        [0, -2, tagging._INVALID_TRANSITION_SCORE],
    ]
    assert np.flatnonzero(viterbi(emissions, transitions, offsets)).tolist() == [5, 6]
    assert tagging._may_contain_spans(emissions, transitions, offsets).tolist() == [
        False,
        True,
    ]


def test_prefilter_keeps_span_decoded_due_to_rounding_error():
    # float32 spacing near 40,000 is 1/256. The span path's score rounds up and the competing path's rounds down.
    emissions = np.array(
        [[20, -20, -20]] * 2000 + [[0.0019, -0.998, -20], [0.0019, -20, 1.001]],
        np.float32,
    )
    decode_args = tagging._build_transition_constraints(3), np.array(
        [0, len(emissions)]
    )
    assert emissions[-2, 1] + emissions[-1, 2] < emissions[-2:, 0].sum()
    assert (
        viterbi(emissions, *decode_args)[-2:].tolist() == [1, 2]
        and tagging._may_contain_spans(emissions, *decode_args).all()
    )


def test_job_preserves_rows_with_edge_case_texts_and_duplicate_ids(spark, tmp_path):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "My name is Tarn Velloway"]
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = Counter(
        (row.doc_id, row.spans)
        for row in find_personal_data(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (doc_id, "" if text in EDGE_CASE_TEXTS else "person:11:24")
        for doc_id, text in rows
    )


def test_redacts_pattern_and_tagger_spans(spark, tagger):
    expected = {
        "𝐙é: write to jo@mail.example or 10.0.0.255": "𝐙é: write to [EMAIL] or [IP]",
        "Ünï! My name is Tarn Velloway, call me on 415-555-0134.": "Ünï! My name is [PERSON], call me on [PHONE].",
        "set password=9f8e7d6c5b4a39281f and go": "set password=[SECRET] and go",
        "she lives at 12 Marlow Street now": "she lives at [ADDRESS] now",
        "4111111111111111@mail.example": "[EMAIL]",
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "Version 2.0 of The Long Road was published on 2021-03-04.",
            ]
        },
    }
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in expected] * 2)
    )
    assert (
        dict(docs_df.select("text", redact_pii(F.col("text"), tagger)).collect())
        == expected
    )


def test_detects_pii_at_end_of_long_and_adversarial_texts(spark, tagger):
    prefixes = [
        "a" * 500_000,
        "1" * 500_000,
        "1." * 3 + "9" * 9000,
        "é b\n" * 100_000,
        "word " * 20_000,
        " @a.b" * 20_000,
    ]
    docs_df = create_documents_df(
        spark, enumerate(f"{prefix} é jo@mail.example" for prefix in prefixes)
    )
    actual = sorted(
        docs_df.select("doc_id", detect_pii(F.col("text"), tagger)).collect()
    )
    assert [spans[-1] for _, spans in actual] == [
        ("email", len(prefix) + 3, len(prefix) + 18, True) for prefix in prefixes
    ]


def test_train_tagger_accepts_no_examples_and_rejects_too_many(spark):
    tagger = train_tagger(create_local_dataframe(spark, [(None, None)], SCHEMA))
    assert list(tagger.spans(pa.array(["Dr. Tarn Velloway"]))) == []
    with pytest.raises(ValueError, match="at most 5 labelled sentences"):
        train_tagger(generate_synthetic_sentences(spark, 6), max_examples=5)


def test_job_reports_reference_spans_plus_secrets(spark, medium_shop):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_shop, "documents")}
    rows = find_personal_data(spark, medium_shop).collect()
    secret_doc_ids = set()
    other_pii_doc_ids = set()
    assert len(rows) == len(texts)
    for row in rows:
        reference_spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        counts = [
            sum(span[0] == kind for span in reference_spans) for kind in PATTERN_KINDS
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        for extra_span in set(row.spans.split(",")) - {"", *serialized_spans}:
            (
                secret_doc_ids if extra_span.startswith("secret") else other_pii_doc_ids
            ).add(row.doc_id)
    assert secret_doc_ids == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("AKIA|password=|token =", text, re.I)
    }
    assert len(other_pii_doc_ids) <= 2
