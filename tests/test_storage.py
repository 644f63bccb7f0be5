"""Outputs and stored tables are updated atomically, and caller-owned data is never deleted."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from nextbuy.sources import files, stored_table
from nextbuy.sources.outputs import publish_json, publish_table, publishing
from nextbuy.sources.stored_table import StoredTable
from nextbuy.sources.workspace import (
    collect_at_most,
    create_local_dataframe,
    materialize,
    releasing_intermediates,
    get_shared_folder,
)
from tests.comparing import read_json


def create_id_value_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id bigint, value string")


def content(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_overwritten_output_is_backed_up(spark, tmp_path):
    publish_table(create_id_value_df(spark, (1, "old")), str(tmp_path / "scores"))
    assert (
        publish_table(create_id_value_df(spark, (1, "new")), str(tmp_path / "scores"))
        .first()
        .value
        == "new"
    )
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).first().value == "old"


def test_failed_write_preserves_previous_output(spark, tmp_path):
    publish_table(create_id_value_df(spark, (1, "old")), str(tmp_path / "scores"))
    with pytest.raises(RuntimeError), publishing(
        spark, str(tmp_path / "scores")
    ) as staging_path:
        create_id_value_df(spark, (1, "half")).write.parquet(staging_path)
        raise RuntimeError
    assert [path.name for path in tmp_path.iterdir()] == ["scores"]
    assert spark.read.parquet(str(tmp_path / "scores")).first().value == "old"


def test_failed_rename_restores_previous_output(spark, tmp_path, monkeypatch):
    original_move = files.move

    def fail_staging_move(session, source, destination):
        if "_staging" in source:
            raise OSError("refused")
        original_move(session, source, destination)

    publish_json(spark, "old", str(tmp_path / "report.json"))
    monkeypatch.setattr(files, "move", fail_staging_move)
    with pytest.raises(OSError, match="refused"):
        publish_json(spark, "new", str(tmp_path / "report.json"))
    assert read_json(tmp_path / "report.json") == "old"


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.json").write_text("[1]")
    with pytest.raises(FileExistsError):
        publish_json(spark, {}, str(tmp_path))
    assert read_json(tmp_path / "notes.json") == [1]


def test_releases_only_intermediates_created_inside_context(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(
        materialize(create_id_value_df(spark, (1, "a")), "outside")
    )
    with releasing_intermediates():
        inner_file = get_first_input_file(
            materialize(create_id_value_df(spark, (1, "a")), "inside")
        )
        assert inner_file.exists() and inner_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")


@pytest.mark.parametrize(
    "pending_share",
    [pytest.param(0, id="into the base"), pytest.param(99, id="into one change")],
)
def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    spark, tmp_path, monkeypatch, pending_share
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_SHARE", pending_share)
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.upsert(create_id_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    initial_snapshot_df = table.read()
    table.upsert(
        create_id_value_df(spark, (1, "e"), (4, "f"), (4, "g")),
        clear=create_id_value_df(spark, (1, ""), (2, "")),
    )
    assert content(table) == [(1, "e"), (3, "d"), (4, "f"), (4, "g")]
    table.upsert(
        create_id_value_df(spark, (2, "h")), clear=create_id_value_df(spark, (4, ""))
    )
    assert content(table) == [(1, "e"), (2, "h"), (3, "d")]
    assert not table.unused_folders()

    table.upsert(create_id_value_df(spark))
    assert content(StoredTable(spark, str(tmp_path))) == [(1, "e"), (2, "h"), (3, "d")]
    assert table.unused_folders() and initial_snapshot_df.count() == 4


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_APPENDED_FOLDERS", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(7):
        table.append(create_id_value_df(spark, (batch_id, "a")), batch_id)
    assert content(table) == [(batch_id, "a") for batch_id in range(7)]
    assert len(
        {Path(file).parent for file in table.read().inputFiles()}
    ) <= 3 and table.has_batch(6)


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_move(*args):
        raise RuntimeError("stopped")

    table = StoredTable(spark, str(tmp_path))
    table.append(create_id_value_df(spark, (1, "a")), batch_id=0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "move", fail_move)
        table.append(create_id_value_df(spark, (2, "b")), batch_id=1)

    reopened = StoredTable(spark, str(tmp_path))
    assert (
        content(reopened) == [(1, "a")]
        and reopened.has_batch(0)
        and not reopened.has_batch(1)
    )
    reopened.append(create_id_value_df(spark, (2, "b")), batch_id=1)
    assert content(reopened) == [(1, "a"), (2, "b")]


def test_concurrent_writer_fails_instead_of_overwriting_commit(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(create_id_value_df(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(create_id_value_df(spark, (2, "b")))
    assert content(StoredTable(spark, str(tmp_path))) == [(1, "a")]
