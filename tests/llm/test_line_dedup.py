"""Test winnowing-based line deduplication against a brute-force reference implementation."""

import random
from itertools import pairwise

import pytest

from nextbuy.llm.jobs import deduplicate_lines
from nextbuy.llm.line_dedup import (
    DEFAULT_RUNS,
    RunSettings,
    remove_repeated_runs,
    winnow,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import read_rows


def compute_reference_dedup(
    texts: dict[int, str], settings: RunSettings
) -> dict[int, str]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        starts, deleted = [
            *(line_no for line_no, line in enumerate(lines) if line.strip()),
            len(lines),
        ], set()
        for index, first in enumerate(starts):
            run, n_words = (), 0
            for last, next_start in pairwise(starts[index:]):
                run = (*run, lines[last].strip())
                n_words = n_words + len(lines[last].split())
                if run in seen and (
                    len(run) >= settings.min_lines or n_words >= settings.min_words
                ):
                    deleted.update(range(first, next_start))
                seen.add(run)
        cleaned[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
    return cleaned


@pytest.mark.parametrize("settings", [RunSettings(3, 6), RunSettings(5, 100)])
def test_removes_only_repeated_runs_meeting_length_threshold(
    spark, as_if_large, settings
):
    rng = random.Random(settings.min_lines)
    line_pool = ["", " ", "a", " a\r", "b c", "d", "e f g", "h i j k l m", "é"]
    texts = {
        3 * n - 50: "\n".join(rng.choices(line_pool, k=rng.randint(1, 25)))
        for n in range(120)
    }
    cleaned_df = remove_repeated_runs(
        create_documents_df(spark, texts.items()), settings
    )
    assert dict(
        cleaned_df.select("doc_id", "text").collect()
    ) == compute_reference_dedup(texts, settings)


def test_job_matches_brute_force(spark, small_shop):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_shop, "documents")}
    actual = deduplicate_lines(spark, small_shop).collect()
    assert (
        {row.doc_id: row.text for row in actual}
        == compute_reference_dedup(texts, DEFAULT_RUNS)
        != texts
    )
    assert all(
        (row.n_removed_lines > 0) == (row.n_chars < len(texts[row.doc_id]))
        for row in actual
    )


def test_removes_long_duplicate_passage_and_keeps_short_phrase(spark):
    passage = generate_prose(random.Random(1), 51)
    rows = [
        (1, f"Welcome!\nfirst\n{passage}\nthe end"),
        (2, f"Welcome!\nsecond\n{passage}\nthe end\nown"),
    ]
    first, second = (
        remove_repeated_runs(create_documents_df(spark, rows), report="removed")
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.removed) == (rows[0][1], [])
    assert (second.text, second.removed) == ("Welcome!\nsecond\nown", [(2, 3, 1)])


def test_winnowing_selects_expected_fraction_of_lines():
    text = "\n".join(f"line {line_no}" for line_no in range(4000)).encode()
    assert len(winnow(text, RunSettings(min_lines=9))) == pytest.approx(
        4000 * 2 / (9 + 1), rel=0.1
    )


def test_handles_edge_case_rows_and_very_long_text(spark):
    long_text = "\n".join(f"line {line_no}" for line_no in range(20_000))
    short_text = "x\ny\nz"
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (30, short_text),
        (30, short_text),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*unchanged, (21, f"new\n{long_text}"), (None, short_text, None, None)],
        )
    )
    cleaned_df = remove_repeated_runs(docs_df)
    expected = [*unchanged, (21, "new"), (None, "")]
    assert sorted((row[:2] for row in cleaned_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert_columns_preserved(cleaned_df, docs_df)
