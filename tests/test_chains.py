"""Pipeline tests from raw files to a search index and updated ranks, per job and end to end."""

import json
from pathlib import Path

import pytest

from linkloom import cli
from linkloom.jobs import merging, publishing
from linkloom.sources import schemas, sql_dump
from linkloom.sources.saved import read_documents
from tests.queries import wikis
from tests.support import (
    assert_same_rows,
    create_df,
    create_lines_df,
    collect_rows,
    read_output_lines,
    write_text,
)

# These lines are intentionally malformed.
BAD_COUNTS = ["Alpha\t 7 ", "Alpha\t+3", "Sink\t-5"]


def stop(*_):
    raise RuntimeError("stopped on purpose")


def command(spark, command_line: str) -> int:
    return cli.run_command(
        spark, cli.build_arg_parser().parse_args(command_line.split())
    )


def test_failed_command_returns_nonzero_exit_code(spark, out):
    assert command(spark, f"run-ranking {out}") == 1


def test_merge_records_truncated_statements_as_rejected(spark, out):
    # Both statements are intentionally truncated.
    truncated = [
        f"INSERT INTO `{table}` VALUES (1,0,'A'),(2,0,'cu" for table in sql_dump.TABLES
    ]
    merging.merge_pages(
        spark, create_lines_df(spark, [wikis.page_xml(1, "A")]), out, "may"
    )
    merge_jobs = {"links": merging.merge_links, "redirects": merging.merge_redirects}
    for (name, merge), statement in zip(merge_jobs.items(), truncated, strict=True):
        assert merge(spark, create_lines_df(spark, truncated), out, "may").count() == 1
        assert collect_rows(merging.open_table(spark, out, name).rejected()) == [
            ("cut_off", statement)
        ]


def test_add_views_is_idempotent_per_batch(spark, out):
    merging.store_views(
        spark, create_df(spark, [wikis.view("A_B", 5)], schemas.PAGECOUNTS), out
    )
    for batch_id in ("monday", "tuesday", "monday", "tuesday"):
        totals_df = merging.add_views(
            spark, create_lines_df(spark, ["ko A_B 10 0"]), out, batch_id
        )
    assert collect_rows(totals_df) == [("A B", 25, 10, "updated")]


def test_sync_upserts_full_documents_and_deletes_by_id(spark, out):
    def create_documents_df(*scores):
        return create_df(
            spark,
            [(page_id, "T", "D", score, 1.0, 0.0, 0.0) for page_id, score in scores],
            schemas.DOCUMENTS,
        )

    old_df = create_documents_df((1, 1.0), (2, 1.0), (3, 1.0))
    new_df = create_documents_df((1, 1.0000001), (2, 2.0), (4, 0.0))
    publishing.sync_index(spark, old_df, new_df, out, "wiki")
    assert_same_rows(read_documents(spark, out), new_df.where("page_id > 1"))
    deletes = [
        action
        for action in map(json.loads, read_output_lines(out))
        if "delete" in action
    ]
    assert deletes == [{"delete": {"_index": "wiki", "_id": "3"}}]
