"""Test text counts against pure Python, and robust covariance against concentration steps (C-steps) with a full sort."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from nextbuy.llm.jobs import apply_quality_rules
from nextbuy.llm.quality.robust_covariance import (
    chi_square_quantile,
    robust_estimates,
    with_squared_mahalanobis,
)
from nextbuy.llm.quality.rules import drop_low_quality
from nextbuy.llm.quality.text_statistics import with_counts
from nextbuy.sources.workspace import create_local_dataframe, materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import read_rows


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_without_shuffle_or_python_udf(spark, capsys):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " ", "<é>", "\r", "𝐙\t", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 60_000),
        *("".join(rng.choices(fragments, k=size)) for size in range(120)),
    ]
    counts_df = with_counts(
        create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string"),
        "doc_id",
    )
    assert [row[1:6] for row in sorted(counts_df.collect())] == list(
        map(plain_counts, texts)
    )
    counts_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_chi_square_quantiles_match_tabulated_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.999, 5),
    ] == pytest.approx([7.378, 20.515], abs=1e-3)


def test_robust_estimates_tolerate_20_percent_outliers(spark, as_if_large):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0.1], [0, 0.1, 0.5]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 1600),
            rng.normal(12, 1, (400, 3)),
        ]
    )
    rows = [
        *(("spread", point) for point in points.tolist()),
        *[("constant", [5.0, 5.0, 5.0])] * 30,
    ]
    points_df = materialize(
        create_local_dataframe(spark, rows, "group string, x array<double>"), "points"
    )
    estimates_df = robust_estimates(points_df, [0.1] * 3, 0.75)
    constant, spread = sorted(estimates_df.collect())
    assert constant.centre == pytest.approx([5] * 3)
    assert constant.factor == pytest.approx([0.1, 0, 0.1, 0, 0, 0.1], abs=1e-9)

    cholesky_factor = np.zeros((3, 3))
    cholesky_factor[np.tril_indices(3)] = spread.factor
    squared_distances = np.square(
        np.linalg.solve(cholesky_factor, (points - spread.centre).T)
    ).sum(axis=0)
    distances_df = with_squared_mahalanobis(
        points_df.join(estimates_df, "group").filter("group = 'spread'"), 3
    )
    assert sorted(
        row.squared_distance for row in distances_df.collect()
    ) == pytest.approx(sorted(squared_distances))
    assert squared_distances[:1600].max() < squared_distances[1600:].min()
    support_points = points[np.argsort(squared_distances)[:1500]]
    assert spread.centre == pytest.approx(support_points.mean(axis=0), abs=0.05)
    # Consistency correction: the covariance of a 3D normal distribution is 1.609 times that of its central 75%.
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(
        1.609 * np.cov(support_points.T) + 0.01 * np.eye(3), rel=0.06, abs=0.05
    )


def test_drop_low_quality_detects_outliers_per_source(spark):
    rng = random.Random(2)

    def generate_markup(n_words: int) -> str:
        return " ".join(f"<{word}>" for word in generate_prose(rng, n_words).split())

    high_quality = [
        *[(generate_prose(rng, 150), "en", "web") for _ in range(120)],
        *[(generate_markup(150), "en", "code") for _ in range(50)],
        *[(generate_prose(rng, 150), "en", None) for _ in range(60)],
        (generate_prose(rng, 40_000), "en", "web"),
        (generate_prose(rng, 150), "en", "tiny"),
        (generate_prose(rng, 150), None, None),
    ]
    low_quality = [
        *[
            (text, "en", "web")
            for text in (
                *EDGE_CASE_TEXTS,
                generate_prose(rng, 49),
                generate_prose(rng, 40) * 3,
            )
        ],
        (generate_markup(150), "en", "web"),
        (generate_prose(rng, 150).upper(), "en", "web"),
        (generate_prose(rng, 150).upper(), "xx", "tiny"),
    ]
    rows = [
        (index % 100 or None, *row)
        for index, row in enumerate(high_quality + low_quality)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], rows[-1]])
    )
    filtered_df = drop_low_quality(docs_df)
    assert Counter(row[1:4] for row in filtered_df.collect()) == Counter(
        [*high_quality, high_quality[0]]
    )
    assert_columns_preserved(filtered_df, docs_df)


def test_job_matches_reference_counts_and_agrees_with_labels(spark, medium_shop):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_shop, "documents")}
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_shop, "labels")}
    rows = apply_quality_rules(spark, medium_shop).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept is False or not row.base_failed
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(is_correct) > 0.99
