"""Tests for the command-line interface."""

from datetime import date

import pytest

from nextbuy import cli
from nextbuy.jobs import JOBS
from tests.comparing import read_json


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        assert job.__name__ in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["point_in_time_dataset", "--source", "s", "--cutoffs", "2023-05-01"]
    ).cutoffs == [date(2023, 5, 1)]
    options = parse(
        [
            "end_to_end_training_run",
            "--source=s",
            "--fresh",
            "--seed=45",
            "--target-brands",
            "A B",
            "C",
        ]
    )
    assert (options.fresh, options.seed, options.rounds, options.target_brands) == (
        True,
        45,
        200,
        ["A B", "C"],
    )


def test_prepare_train_and_evaluate_chain_via_output_files(
    run, spark, small_shop, tmp_path, caplog
):
    splits_dir = tmp_path / "splits"
    training_dir = tmp_path / "training"
    assert (
        run("prepare_split_files", "--source", small_shop, "--output", splits_dir) == 0
    )
    path_args = [
        f"--{split}-path={splits_dir / split}"
        for split in ("train", "validation", "test")
    ]
    assert (
        run(
            "train_on_files",
            *path_args,
            "--output",
            training_dir,
            "--rounds",
            5,
            "--seed",
            45,
        )
        == 0
    )
    eval_args = [
        "--model-path",
        training_dir / "model",
        "--test-path",
        splits_dir / "test",
        "--output",
        training_dir,
    ]
    assert (
        run("evaluate_on_file", *eval_args, "--save-result", tmp_path / "result") == 0
    )

    settings = read_json(training_dir / "settings.json")
    metrics = read_json(training_dir / "evaluation.json")
    assert (settings["rounds"], settings["seed"]) == (5, 45)
    assert list(metrics) == ["roc_auc", "accuracy", "precision", "recall", "f1_score"]
    assert f"accuracy: {metrics['accuracy']:.2f}" in caplog.messages
    assert (
        spark.read.parquet(str(tmp_path / "result")).first().n_rows
        == read_json(splits_dir / "report.json")["test"]
    )


def test_missing_input_table_exits_with_clear_error(run, tmp_path, caplog):
    assert run("dataset_funnel", "--source", tmp_path) == 1
    assert "there is no table at" in caplog.text
