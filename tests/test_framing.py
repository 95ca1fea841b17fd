"""Dump files are split only at real page tags. Test data is synthetic, some of it malformed."""

import bz2
import random

import pytest
from linkloom.streaming.pages import stream_page_index
from tests.queries.wikis import page_xml
from tests.support import assert_same_rows, write_text

HEADER = "<?xml version='1.0'?><mediawiki><!-- one <page> for each title --><siteinfo/>"
TRAILER = "</mediawiki>"


def make_cdata_page(page_id: int, text: str, extra_xml: str = "") -> str:
    """Build page XML with ``text`` in a CDATA section and ``extra_xml`` before the revision."""
    page = page_xml(page_id, f"T{page_id}", "TEXT").replace(
        "<revision>", f"{extra_xml}<revision>"
    )
    return page.replace("TEXT", f"<![CDATA[{text}]]>")


def test_streaming_ignores_page_tags_in_comments_and_processing_instructions(
    spark, tmp_path, out
):
    pages = make_cdata_page(1, "one", "<!-- <page> -->"), make_cdata_page(
        2, "two", "<?note <page> ?>"
    )
    write_text(tmp_path / "inbox/1.xml", HEADER, *pages, TRAILER)
    index_df = stream_page_index(spark, str(tmp_path / "inbox"), out)
    assert_same_rows(
        index_df.select("page_id", "description"), [(1, "one"), (2, "two")]
    )
