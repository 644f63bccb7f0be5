"""Test the quadratic discriminant classifier against the textbook formula and on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextbuy.llm.jobs import score_quality
from nextbuy.llm.quality.discriminant import (
    Shrinkage,
    document_statistics,
    fit_quality_model,
    text_statistics,
)
from nextbuy.sources.workspace import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import read_rows


def score_texts(spark, examples, texts, shrinkage=Shrinkage()) -> list[float]:
    train_df = with_conflicting_columns(
        create_local_dataframe(spark, examples, "text string, label int").repartition(3)
    )
    statistics = text_statistics(F.col("text"))
    score = fit_quality_model(
        train_df.withColumn("statistics", statistics), shrinkage
    ).score(statistics)
    return [
        value
        for _, value in sorted(
            create_documents_df(spark, enumerate(texts))
            .select("doc_id", score)
            .collect()
        )
    ]


def test_document_statistics_are_independent_of_other_texts_in_batch():
    text = "Go go go go go 12345!"
    ratios = [1 / 22, 5 / 22, 0, 1 / 22, 5 / 6, 3 / 6, 3 / 6, 1 / 6]
    previous_stats, actual_stats, empty_stats = document_statistics(
        pa.array(["go Go", text, ""])
    )
    assert actual_stats == pytest.approx(
        [np.log(7), np.log(1 + 16 / 6), *np.sqrt(ratios)]
    )
    assert not empty_stats.any()


def test_scores_match_reference_formula_with_explicit_inverses(spark):
    rng = random.Random(1)
    texts_by_label = [
        [generate_prose(rng, rng.randint(20, 2 * n_texts)) for _ in range(n_texts)]
        for n_texts in (30, 70)
    ]
    texts_by_label[0] += [texts_by_label[0][0], ""]
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 400_000,
        *(generate_prose(rng, 50) for _ in range(20)),
    ]
    features = document_statistics(pa.array([text or "" for text in texts]))

    samples = [
        document_statistics(pa.array(class_texts)) for class_texts in texts_by_label
    ]
    covariances = [np.cov(sample.T, bias=True) for sample in samples]
    pooled_cov = np.average(covariances, axis=0, weights=list(map(len, samples)))
    log_joint = []
    for sample, covariance in zip(samples, covariances):
        blended_cov = 0.7 * covariance + 0.3 * pooled_cov
        shrunk_cov = (
            0.8 * blended_cov + 0.2 * np.diag(np.diag(blended_cov)) + 1e-4 * np.eye(10)
        )
        deviations = features - sample.mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        log_joint.append(
            np.log(len(sample) + 1)
            - (squared_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )

    examples = [
        (text or None, label)
        for label, class_texts in enumerate(texts_by_label)
        for text in class_texts
    ]
    actual = score_texts(
        spark,
        [*examples, ("unlabelled", None), ("mislabelled", 2)],
        texts,
        Shrinkage(0.3, 0.2),
    )
    assert actual == pytest.approx(
        np.exp(log_joint[1] - np.logaddexp(*log_joint)), abs=1e-7
    )


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    assert score_texts(spark, [], [None, "text"]) == pytest.approx([1 / 2] * 2)
    assert score_texts(
        spark, [("good", 1), ("fine", 1)], [None, "text"]
    ) == pytest.approx([3 / 4] * 2)


def test_job_predicts_held_out_labels(spark, medium_shop):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_shop, "labels")}
    rows = score_quality(spark, medium_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.96
