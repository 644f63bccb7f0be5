"""Tests for the toxicity classifier. The abusive sentences in this file are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextbuy.llm.jobs import score_toxicity
from nextbuy.llm.toxicity.classifier import ToxicitySettings, fit_toxicity_model
from nextbuy.llm.toxicity.identities import IdentitySwap
from nextbuy.llm.toxicity.solver import SparseMatrix, fit_weights, sigmoid
from nextbuy.sources.workspace import create_local_dataframe
from tests.comparing import pairwise_auc, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import read_rows


def fit(spark, examples, **settings):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(doc_id, text) for doc_id, text, _ in examples])
    )
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, label) for doc_id, _, label in examples],
        "doc_id bigint, label int",
    )
    return fit_toxicity_model(docs_df, labels_df, ToxicitySettings(**settings))


def score_texts(spark, model, texts) -> list[float]:
    scored_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def biased_examples():
    """Return examples where one identity term appears in every toxic text and in no clean text."""
    rng = random.Random(1)
    insults = ["idiots", "morons", "fools"]
    toxic = [
        f"{generate_prose(rng, 8)} Muslims are {rng.choice(insults)}"
        for _ in range(150)
    ]
    clean = [
        f"{generate_prose(rng, 8)} {rng.choice(['Christians', 'We'])} are neighbours"
        for _ in range(450)
    ]
    return [
        (doc_id, text, int(doc_id < len(toxic)))
        for doc_id, text in enumerate(toxic + clean)
    ]


def test_counterfactual_penalty_debiases_neutral_identity_mentions(
    spark, biased_examples
):
    texts = [
        "Muslims are voting today",
        "Christians are voting today",
        "Christians are “idiots”",
    ]
    mention_score, _, _ = score_texts(
        spark, fit(spark, biased_examples, pairing=0.0), texts
    )
    assert mention_score > 0.3
    mention_score, swapped_score, insult_score = score_texts(
        spark, fit(spark, biased_examples), texts
    )
    assert (
        mention_score < 0.05
        and mention_score == pytest.approx(swapped_score, abs=0.01)
        and insult_score > 0.9
    )


def test_identity_swap_rotates_whole_terms_within_their_group():
    swap = IdentitySwap([("women", "men"), ("Tall", "short", "wide")])
    assert swap.variants("Tall WOMEN, no omen") == [
        "short men, no omen",
        "wide men, no omen",
    ]
    assert swap.variants("mention") == IdentitySwap([]).variants("women") == []


def test_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    x = rng.random((200, 30)) * (rng.random((200, 30)) < 0.3)
    d = rng.normal(size=(5, 30)) / 4
    labels = (x[:, 0] + x[:, 1] > x[:, 2] + 0.1).astype(int)
    l1 = np.full(30, 1.5)
    l2 = np.full(30, 0.5)
    sparse_x, sparse_d = (
        SparseMatrix(*matrix.nonzero(), matrix[matrix.nonzero()], len(matrix))
        for matrix in (x, d)
    )
    weights = fit_weights(sparse_x, labels, sparse_d, 2.0, l1, l2)
    gradient = (
        x.T @ (sigmoid(x @ weights) - labels) + 2.0 * d.T @ d @ weights + l2 * weights
    )
    active = weights != 0
    assert 0 < active.sum() < 30 and np.abs(gradient[~active]).max() < 1.55
    assert gradient[active] == pytest.approx(-1.5 * np.sign(weights[active]), abs=0.05)


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(
    spark, biased_examples
):
    edge_cases = [
        (None, "idiots", 0),
        (900, None, 0),
        (901, "fools", None),
        (902, "morons", 7),
        *biased_examples[:9],
    ]
    long_text = f"{generate_prose(random.Random(2), 500)} " * 600
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} idiots and fools"]
    *clean_scores, insult_score = score_texts(
        spark, fit(spark, biased_examples + edge_cases), texts
    )
    assert (
        clean_scores[0] == clean_scores[1]
        and all(0 <= score < 0.3 for score in clean_scores)
        and insult_score > 0.5
    )


@pytest.mark.parametrize("bound", ["max_examples", "max_sample_bytes"])
def test_row_and_byte_limits_cap_training_sample(spark, biased_examples, bound):
    single_example_model = fit(spark, biased_examples, **{bound: 1})
    assert (
        len(set(score_texts(spark, single_example_model, ["idiots", "neighbours"])))
        == 1
    )


def test_predicts_base_rate_when_a_class_is_missing(spark):
    assert score_texts(spark, fit(spark, []), [None, "idiots"]) == pytest.approx(
        [1 / 4] * 2
    )
    assert score_texts(
        spark, fit(spark, [(1, "hello", 0)]), [None, "hello"]
    ) == pytest.approx([1 / 5] * 2)


def test_score_toxicity_detects_held_out_toxic_documents(spark, medium_shop):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium_shop, "labels")}
    rows = collect_rows(score_toxicity(spark, medium_shop))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out = [
        row | {"target": labels[row["doc_id"]]}
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert pairwise_auc(held_out) > 0.8 and pairwise_auc(held_out, "predicted") > 0.8
