"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.sinks.keyed_table import KeyedTable
from linkloom.sources import schemas
from linkloom.streaming import edits, pages, views
from tests.queries import wikis
from tests.queries.wikis import make_edit_row, page_xml, view
from tests.support import (
    assert_same_rows,
    parse_utc_timestamp,
    defined,
    collect_rows,
    write_parquet,
    write_text,
)
from tests.test_loading import HEADER, LOOKALIKE_TAG_PAGES


@pytest.fixture(scope="module")
def wiki(tmp_path_factory) -> str:
    return wikis.write_wiki(tmp_path_factory.mktemp("wiki"), wikis.EDGE_CASE_ROWS)


def write_input_file(input_dir: Path, rows: list[tuple]) -> str:
    """Add a Parquet file to ``input_dir``, using the directory name to look up the table schema."""
    file_index = len(list(input_dir.glob("*.parquet")))
    write_parquet(
        input_dir / f"{file_index}.parquet", rows, wikis.SCHEMAS[input_dir.name]
    )
    return str(input_dir)


def write_input_in_two_files(input_dir: Path) -> str:
    write_input_file(input_dir, wikis.EDGE_CASE_ROWS[input_dir.name][::-2])
    return write_input_file(input_dir, wikis.EDGE_CASE_ROWS[input_dir.name][-2::-2])


def stop_and_restart(job, *args):
    """Fail a job after its first upsert, before Spark checkpoints the batch, then restart it."""
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(*upsert_args, **upsert_kwargs):
        original_upsert(*upsert_args, **upsert_kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        job(*args, files_per_batch=1)
    return job(*args, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (views.stream_view_totals, "pagecounts"),
        (edits.stream_edit_counts, "page_revisions"),
        (edits.stream_edit_bursts, "page_revisions"),
    ],
)
def test_batch_replay_is_idempotent(spark, wiki, tmp_path, out, job, table):
    result_df = stop_and_restart(
        job, spark, write_input_in_two_files(tmp_path / table), out
    )
    assert_same_rows(result_df, defined(wiki, job.__name__))


def test_daily_views_write_late_rows_to_separate_table(spark, wiki, tmp_path, out):
    table_paths = f"{wiki}/wiki_pages.parquet", f"{wiki}/page_redirects.parquet"
    input_dir = write_input_in_two_files(tmp_path / "pagecounts")
    result_df = stop_and_restart(
        views.stream_daily_views, spark, input_dir, *table_paths, out
    )
    assert_same_rows(result_df, defined(wiki, "stream_daily_views"))
    assert collect_rows(spark.read.parquet(f"{out}/late")) == [view("A B", 3, delay=25)]


def test_late_edit_merges_two_stored_bursts(spark, tmp_path, out):
    edits_path = tmp_path / "page_revisions"
    input_dir = write_input_file(
        edits_path,
        [make_edit_row(1, "A", 0), make_edit_row(2, "A", 60), make_edit_row(3, "B", 0)],
    )
    assert edits.stream_edit_bursts(spark, input_dir, out).count() == 3
    write_input_file(edits_path, [make_edit_row(4, "A", 30), make_edit_row(1, "A", 0)])
    expected = [
        ("A", wikis.START_TIME, parse_utc_timestamp("2024-03-01T01:00"), 3),
        ("B", wikis.START_TIME, wikis.START_TIME, 1),
    ]
    assert_same_rows(edits.stream_edit_bursts(spark, input_dir, out), expected)


def test_edits_join_views_regardless_of_arrival_order(spark, tmp_path, out):
    edits_dir = write_input_file(
        tmp_path / "page_revisions", [make_edit_row(1, "A", 60)]
    )
    views_dir = write_input_file(
        tmp_path / "pagecounts", [view("B", 1, hour=5), view("A", 2, hour=1)]
    )
    job = edits.stream_views_after_edits
    initial_df = stop_and_restart(job, spark, edits_dir, views_dir, out)
    assert collect_rows(initial_df.select("rev_id", "views_after")) == [(1, 2)]
    write_input_file(
        Path(edits_dir), [make_edit_row(2, "B", 0), make_edit_row(2, "B", 0)]
    )
    write_input_file(
        Path(views_dir),
        [view("A", 4, hour=1), view("A", 8, hour=24), view("A", 16, hour=25)],
    )
    updated_df = job(spark, edits_dir, views_dir, out)
    assert_same_rows(updated_df.select("rev_id", "views_after"), [(1, 14), (2, 1)])


@pytest.mark.parametrize(
    "job",
    [
        edits.stream_edit_counts,
        edits.stream_edit_bursts,
        edits.stream_views_after_edits,
    ],
)
def test_small_batch_prunes_historical_partitions(
    spark, tmp_path, out, monkeypatch, job
):
    hours = range(0, 20 * 168, 168)
    input_dirs = [
        write_input_file(
            tmp_path / "page_revisions",
            [make_edit_row(hour, "A", 60 * hour) for hour in hours],
        )
    ]
    if job is edits.stream_views_after_edits:
        input_dirs.append(
            write_input_file(
                tmp_path / "pagecounts", [view("A", 1, hour) for hour in hours]
            )
        )
    initial_rows = collect_rows(job(spark, *input_dirs, out))
    write_input_file(
        tmp_path / "page_revisions", [make_edit_row(-1, "A", 60 * hours[-1] - 10)]
    )
    scanned_dirs, original_read = [], KeyedTable.read

    def read_spy(*args):
        df = original_read(*args)
        scanned_dirs.append({Path(file).parent for file in df.inputFiles()})
        return df

    monkeypatch.setattr(KeyedTable, "read", read_spy)
    assert len(set(collect_rows(job(spark, *input_dirs, out))) - set(initial_rows)) == 1
    *batch_dirs, result_dirs = scanned_dirs
    assert len(set().union(*batch_dirs)) <= 2 <= len(result_dirs)


def test_stale_record_does_not_overwrite_or_restore_page(spark, tmp_path, out):
    old_ts = "2020-01-01T00:00:00Z"
    new_ts = "2025-01-01T00:00:00Z"
    input_dir = tmp_path / "records"
    write_text(
        input_dir / "1.xml",
        page_xml(1, "A", "''first''"),
        page_xml(2, "B"),
        page_xml("", "C"),
    )
    assert (
        stop_and_restart(pages.stream_page_index, spark, str(input_dir), out).count()
        == 2
    )
    truncated_xml = page_xml(3, "D").removesuffix("</page>")
    write_text(
        input_dir / "2.xml",
        page_xml(2, "B", "#redirect [[A]]", time=new_ts),
        truncated_xml,
    )
    assert pages.stream_page_index(spark, str(input_dir), out).count() == 1
    write_text(
        input_dir / "3.xml",
        page_xml(1, "A", "stale", time=old_ts),
        page_xml(2, "B", time=old_ts),
    )
    index_df = pages.stream_page_index(spark, str(input_dir), out)
    assert collect_rows(index_df) == [
        (1, "A", "first", parse_utc_timestamp("2024-04-01T00:00"))
    ]
    rejected_df = KeyedTable(
        spark, f"{out}/newest", schemas.PAGES, ["page_id"]
    ).rejected()
    assert_same_rows(rejected_df.select("reason"), [("bad_field",), ("bad_xml",)])


def test_stored_text_is_read_only_to_break_ties(spark, tmp_path, out, monkeypatch):
    input_dir = tmp_path / "records"
    scanned_text_dirs = []
    original_news = pages._news

    def news_spy(*args):
        df = original_news(*args)
        scanned_text_dirs.append(
            {Path(file).parent for file in df.inputFiles() if out in file}
        )
        return df

    monkeypatch.setattr(pages, "_news", news_spy)
    initial_pages = [page_xml(page_id, "A", "m") for page_id in range(10, 60)]
    write_text(input_dir / "1.xml", HEADER, *LOOKALIKE_TAG_PAGES, *initial_pages)
    assert pages.stream_page_index(spark, str(input_dir), out).count() == 54
    write_text(
        input_dir / "2.xml",
        *initial_pages,
        page_xml(10, "A", "later", time="2025-01-01T00:00:00Z"),
    )
    pages.stream_page_index(spark, str(input_dir), out)
    write_text(
        input_dir / "3.xml",
        *initial_pages,
        page_xml(11, "A", "a"),
        page_xml(12, "A", "z"),
    )
    index_df = pages.stream_page_index(spark, str(input_dir), out).where(
        "page_id BETWEEN 10 AND 12"
    )
    assert_same_rows(
        index_df.select("page_id", "description"), [(10, "later"), (11, "m"), (12, "z")]
    )
    assert (
        scanned_text_dirs[:2] == [set(), set()] and 1 <= len(scanned_text_dirs[2]) <= 3
    )


def test_unchanged_date_partitions_are_not_rewritten(
    spark, wiki, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(views, "KeyedTable", partial(KeyedTable, compact_after=1))
    table_paths = f"{wiki}/wiki_pages.parquet", f"{wiki}/page_redirects.parquet"
    for hours in (0, 48), (48,):
        input_dir = write_input_file(
            tmp_path / "pagecounts", [view("A B", 1, hour) for hour in hours]
        )
        daily_df = views.stream_daily_views(spark, input_dir, *table_paths, out)
    assert sorted(collect_rows(daily_df.select("pageview"))) == [(1,), (2,)]
    write_counts = Counter(
        partition.name for partition in Path(out).glob("daily/data/*/part=*")
    )
    assert [count for _, count in sorted(write_counts.items())] == [1, 3]
