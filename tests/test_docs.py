"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from linkloom import cli
from linkloom.queries.catalog import QUERIES

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"(?m)^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text("utf-8")
    )
    assert sorted(documented_queries) == sorted(QUERIES)


def test_readme_commands_parse():
    commands = re.findall(
        r"(?m)^python -m linkloom (.*)", (ROOT / "README.md").read_text("utf-8")
    )
    assert commands and all(
        cli.build_arg_parser().parse_args(line.split()) for line in commands
    )
