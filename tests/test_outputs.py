"""Tests for output directories, TSV files and keyed table upserts."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkloom import folders
from linkloom.sinks import outputs
from linkloom.sinks.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    read_output_lines,
    write_text,
)

SCHEMA = "id bigint, text string"


def create_failing_df(spark):
    return spark.range(1).selectExpr("id", "string(raise_error('stop')) AS text")


def test_tsv_round_trips_special_characters_and_nulls(spark, out):
    texts = [
        "\N{BOM}a",
        '"a',
        "a\tb",
        "a\nb\r",
        "a\\t",
        "",
        None,
        "null",
        'exact={"text":"x"}',
    ]
    rows = [(text, row_id) for row_id, text in enumerate(texts)] + [("no number", None)]
    assert_same_rows(
        outputs.write_tsv(create_df(spark, rows, "text string, id bigint"), out), rows
    )
    assert len(read_output_lines(out)) == len(rows)


def test_overwrite_backs_up_previous_output(spark, tmp_path, out):
    for text in ("old", "new"):
        outputs.write_tsv(create_df(spark, [(1, text)], SCHEMA), out, replace=True)
    assert read_output_lines(out) == ["1\tnew"]
    assert [
        read_output_lines(backup_dir)
        for backup_dir in (tmp_path / "_previous").iterdir()
    ] == [["1\told"]]


def test_failed_overwrite_preserves_previous_output(spark, out):
    outputs.write_tsv(create_df(spark, [(1, "old")], SCHEMA), out)
    with pytest.raises(PySparkException):
        outputs.write_tsv(create_failing_df(spark), out, replace=True)
    assert read_output_lines(out) == ["1\told"]


def test_overwrite_rejects_directory_not_written_by_a_job(spark, out):
    notes_path = write_text(Path(out) / "notes.txt", "mine")
    with pytest.raises(FileExistsError):
        outputs.write_tsv(create_df(spark, [(1, "new")], SCHEMA), out, replace=True)
    assert Path(notes_path).read_text() == "mine\n"


def test_upsert_replaces_all_rows_per_key_and_is_idempotent(spark, out):
    table = KeyedTable(spark, out, SCHEMA, ["id"])
    assert collect_rows(table.read()) == []
    table.upsert(
        create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], SCHEMA),
        "1",
    )
    table.upsert(
        create_df(spark, [(1, "x"), (1, "x"), (2, None)], SCHEMA),
        "day/2.a",
        "text IS NULL",
    )
    reopened = KeyedTable(spark, out, SCHEMA, ["id"])
    reopened.upsert(create_df(spark, [(3, "again")], SCHEMA), "day/2.a")
    assert_same_rows(reopened.read(), [(1, "x"), (1, "x"), (3, "d"), (None, "e")])


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, out):
    KeyedTable(spark, out, SCHEMA, ["id"]).upsert(
        create_df(spark, [(0, "old")], SCHEMA), "1"
    )
    with pytest.raises(PySparkException):
        KeyedTable(spark, out, SCHEMA, ["id"]).upsert(create_failing_df(spark), "2")
    table = KeyedTable(spark, out, SCHEMA, ["id"])
    assert collect_rows(table.read()) == [(0, "old")]
    table.upsert(create_df(spark, [(0, "new")], SCHEMA), "2")
    assert collect_rows(table.read()) == [(0, "new")]


def test_stale_writer_is_rejected(spark, out):
    first_writer, second_writer = (
        KeyedTable(spark, out, SCHEMA, ["id"]) for _ in range(2)
    )
    first_writer.upsert(create_df(spark, [(1, "first")], SCHEMA), "1")
    with pytest.raises(OSError, match="another writer"):
        second_writer.upsert(create_df(spark, [(1, "second")], SCHEMA), "2")
    assert collect_rows(KeyedTable(spark, out, SCHEMA, ["id"]).read()) == [(1, "first")]


def test_only_one_concurrent_commit_succeeds(spark, out, monkeypatch):
    first_writer, second_writer = (
        KeyedTable(spark, out, SCHEMA, ["id"]) for _ in range(2)
    )

    def move_after_competing_commit(_, source: str, target: str) -> None:
        monkeypatch.undo()
        first_writer.upsert(create_df(spark, [(1, "first")], SCHEMA), "1")
        fs, source_path = folders.locate(spark, source)
        fs.rename(source_path, folders.locate(spark, target)[1])

    monkeypatch.setattr(folders, "move", move_after_competing_commit)
    with pytest.raises(OSError, match="another writer"):
        second_writer.upsert(create_df(spark, [(1, "second")], SCHEMA), "2")
    assert collect_rows(KeyedTable(spark, out, SCHEMA, ["id"]).read()) == [(1, "first")]


def test_partitions_are_read_and_compacted_independently(spark, out):
    table = KeyedTable(spark, out, SCHEMA, ["id"], part="id div 10", compact_after=2)
    table.upsert(create_df(spark, [(1, "a"), (-15, "b"), (25, "c")], SCHEMA), "first")
    untouched_files = set(table.read([-1, 0]).inputFiles())
    for text in "xy":
        table.upsert(create_df(spark, [(26, text)], SCHEMA), text)
    assert_same_rows(table.read([2, 7]), [(25, "c"), (26, "y")])
    assert_same_rows(table.read(), [(1, "a"), (-15, "b"), (25, "c"), (26, "y")])
    assert untouched_files < set(table.read().inputFiles())
    assert {Path(path).name for path in table.superseded_folders()} == {"part=2"}


def test_compaction_limits_read_amplification(spark, out):
    table = KeyedTable(spark, out, SCHEMA, ["id"], compact_after=2)
    for batch_id in range(3):
        table.upsert(
            create_df(spark, [(batch_id % 2, str(batch_id))], SCHEMA), str(batch_id)
        )
    assert_same_rows(table.read(), [(0, "2"), (1, "1")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.superseded_folders()) == 3
    assert table.has_batch("0")
