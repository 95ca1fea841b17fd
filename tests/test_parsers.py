"""Fuzz tests comparing the parsers with Python's own on randomly corrupted synthetic records."""

import json
import random
import re

from linkloom.sources import keyed_json, sql_dump
from linkloom.sources.validation import filter_valid
from tests.queries.wikis import page_xml
from tests.support import create_lines_df, collect_rows


def make_corrupted_records(record: str, insertions: list[str], count: int) -> list[str]:
    """Return copies of ``record``, each with one random insertion that may replace a few characters."""
    rng, corrupted = random.Random(1), []
    for _ in range(count):
        offset = rng.randrange(len(record) + 1)
        suffix = record[offset + rng.choice([0, 0, 0, 1, 5]) :]
        corrupted.append(record[:offset] + rng.choice(insertions) + suffix)
    return corrupted


def test_json_parser_matches_stdlib_on_corrupted_lines(spark):
    payload = '{"title": "T\\u00e9", "other": [1, {"a": null}], "description": "a \\"b\\"\\n"}'
    payloads = make_corrupted_records(
        payload, [*"{}[],:\"'\\ \t1x", "},{", "null", "//"], 3000
    )

    def parse_with_stdlib(text: str) -> tuple | None:
        try:
            fields = json.loads(text)
        except ValueError:
            return None
        return fields.get("title"), fields.get("description")

    parsed_rows = collect_rows(
        keyed_json.parse_texts(
            create_lines_df(spark, [f"1\t{text}" for text in payloads])
        )
    )
    actual = [row[2:4] if row[0] == "ok" else None for row in parsed_rows]
    assert not [
        text
        for text, row in zip(payloads, actual, strict=True)
        if row != parse_with_stdlib(text)
    ]


def test_truncated_insert_statement_yields_complete_tuples(spark):
    choices = random.Random(1).choices
    titles = ["".join(choices("a'\\,() n\n\"", k=6)) for _ in range(30)]
    escaped = [
        re.sub(r"['\"\\]", r"\\\g<0>", title).replace("\n", r"\n") for title in titles
    ]
    statement, end_offsets = "INSERT INTO `pagelinks` VALUES ", []
    for text in escaped:
        statement += f"(1,0,'{text}',0),"
        end_offsets.append(len(statement) - 1)
    prefix_lengths = range(len(statement))
    parsed_df = sql_dump.parse_statements(
        create_lines_df(spark, [statement[:length] for length in prefix_lengths])
    )
    expected = [
        (t,)
        for length in prefix_lengths
        for t, end in zip(titles, end_offsets, strict=True)
        if end <= length
    ]
    assert collect_rows(filter_valid(parsed_df).select("title")) == expected
