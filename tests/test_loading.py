"""Tests for jobs that ingest raw files. Test data is synthetic, with some lines deliberately malformed."""

import bz2
import gzip
import json

import pytest

from linkloom.jobs import cleaning
from tests.queries.wikis import page_xml
from tests.support import create_lines_df, collect_rows, read_output_lines, write_text

HEADER = (
    '<mediawiki><siteinfo><namespaces><namespace key="0" case="first-letter" />'
    '<namespace key="14" case="first-letter">분류</namespace></namespaces></siteinfo>'
)
MALFORMED_PAGE = "<page><title>A & B</title><ns>0</ns><id>9</id></page>"


def write_dump_file(path, *pages) -> str:
    return write_text(path, HEADER, *pages, "</mediawiki>")


def read_rejection_reasons(output_path: str) -> list[str]:
    return sorted(
        json.loads(line)["reason"]
        for line in read_output_lines(f"{output_path}.rejected")
    )


LOOKALIKE_TAG_PAGES = (
    page_xml(1, "A").replace("<revision>", "<pagelang>ko</pagelang><revision>"),
    page_xml(2, "B", "TEXT").replace(
        "TEXT", '<![CDATA[a <pages index="b"/> c <page]]>'
    ),
    page_xml(3, "C").replace("<revision>", "<!-- <page break --><revision>"),
    page_xml(4, "D", "<page> and </page>"),
    "<page></page>",
)


def test_resolve_links_quarantines_invalid_links_and_titles(spark, out):
    links_df = create_lines_df(
        spark, ["1\tA_b\t0", "x\tA_b\t0", "2\tUnknown\t0", "3\tA_b\t1", "4\tA_b"]
    )
    cleaning.resolve_links(
        spark, links_df, create_lines_df(spark, ["7\tA b", "8\t"]), out
    )
    assert read_output_lines(out) == ["1\t7"]
    assert read_rejection_reasons(out) == ["bad_id", "bad_ns", "bad_title"]
