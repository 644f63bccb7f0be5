"""Test the corpus pipeline end to end, and the behaviour shared by all corpus jobs."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from nextbuy import cli
from nextbuy.llm.corpus import SCHEMAS, read_corpus
from nextbuy.llm.jobs import JOBS, score_quality, score_toxicity
from nextbuy.sources.tables import as_ddl, table_path
from nextbuy.sources.workspace import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def write_dataset(spark, directory, **tables) -> str:
    """Write all corpus tables as Parquet, using empty tables for any not provided. Return the directory path."""
    for name, columns in SCHEMAS.items():
        df = (
            tables[name]
            if name in tables
            else create_local_dataframe(spark, [], as_ddl(columns))
        )
        df.write.parquet(table_path(str(directory), name))
    return str(directory)


@pytest.fixture(scope="module")
def empty_set(spark, tmp_path_factory):
    return write_dataset(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    question = generate_prose(rng, 20)
    passage = generate_prose(rng, 60)
    texts = {
        doc_id: f"{generate_prose(rng, 80)}\n{generate_prose(rng, 80)}"
        for doc_id in range(60)
    }
    texts |= {0: f"{texts[0]}\n{passage}", 1: generate_prose(rng, 5000)}
    texts_to_drop = {
        100: generate_prose(rng, 150).upper(),
        101: texts[2],
        102: f"{texts[1]} indeed",
        103: f"{generate_prose(rng, 150)} {question}",
    }
    docs_df = create_documents_df(
        spark, (texts | texts_to_drop | {3: f"{passage}\n{texts[3]}"}).items()
    )
    benchmark_df = create_local_dataframe(
        spark, [("1", question)], as_ddl(SCHEMAS["benchmark"])
    )
    source = write_dataset(
        spark, tmp_path / "data", documents=docs_df, benchmark=benchmark_df
    )
    pieces_df = corpus_pipeline.run(spark, source, str(tmp_path / "out"))

    for n_completed, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == docs_df.dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == [
            *texts,
            *list(texts_to_drop)[n_completed:],
        ]
    assert sorted(stage_df.select("doc_id", "text", "n_chars").collect()) == [
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    ]
    assert {row.doc_id for row in pieces_df.collect()} == set(texts)


def test_every_stage_handles_edge_case_rows(spark, empty_set):
    text = generate_prose(random.Random(2), 30_000)
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, text, None, None)] * 2]
        )
    )
    with ThreadPoolExecutor() as pool:
        *filtered_dfs, pieces_df = pool.map(
            lambda stage: stage[1](spark, docs_df, empty_set), corpus_pipeline.STAGES
        )
    assert [result_df.count() for result_df in filtered_dfs] == [2, 6, 6, 10]
    for result_df in filtered_dfs:
        assert_columns_preserved(result_df, docs_df)
    assert pieces_df.filter("piece = 0").count() == 10


def test_empty_tables_give_empty_results(spark, empty_set):
    with ThreadPoolExecutor(6) as pool:
        assert not any(
            pool.map(
                lambda job: job(spark, empty_set).collect(),
                [corpus_pipeline.run, *JOBS],
            )
        )


@pytest.mark.parametrize("job", [score_quality, score_toxicity])
def test_scores_do_not_depend_on_held_out_labels_language_or_source(
    spark, small_shop, tmp_path, job
):
    baseline_df = job(spark, small_shop)
    flipped_label_exprs = [
        f"if(held_out, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    ]
    labels_df = (
        read_corpus(spark, small_shop, "labels")
        .join(baseline_df, "doc_id")
        .selectExpr("doc_id", *flipped_label_exprs)
    )
    docs_df = read_corpus(spark, small_shop, "documents").selectExpr(
        "doc_id", "text", "'' lang", "'' source", "0 n_chars"
    )
    perturbed_df = job(
        spark, write_dataset(spark, tmp_path, documents=docs_df, labels=labels_df)
    )
    scores = [
        dict(df.select("doc_id", "score").collect())
        for df in (baseline_df, perturbed_df)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_every_job_has_cli_subcommand():
    jobs = [*JOBS, corpus_pipeline.run]
    parser = cli.build_parser(jobs)
    assert [
        parser.parse_args([job.__name__, "--source", "data"]).job for job in jobs
    ] == jobs
