"""Tests for template field parsing. The markup is synthetic and often intentionally malformed."""

import random

from linkloom.operators.templates import parse_template_fields
from tests import brute_force
from tests.support import assert_same_rows, create_df, get_physical_plan

CASES = {
    "{{Info_box\n| 이름 = 가람 \n| b=c=d | plain ||=}}": [
        (1, "Info box", 1, "이름", "가람"),
        (1, "Info box", 2, "b", "c=d"),
        (1, "Info box", 3, None, "plain"),
        (1, "Info box", 4, None, ""),
        (1, "Info box", 5, "", ""),
    ],
    "{{a|{{b|c=d}}|[[E=f|g]]=h}}{{_a=b_}}": [
        (1, "a", 1, None, "{{b|c=d}}"),
        (1, "a", 2, "[[E=f|g]]", "h"),
        (2, "b", 1, "c", "d"),
        (3, "a=b", 0, None, None),
    ],
    "{{open {{a|[[b|c}} ]]": [(1, "a", 1, None, "[[b"), (1, "a", 2, None, "c")],
    "{{a<!-- |b}} -->|c}} <!-- {{}}": [(1, "a", 1, None, "c"), (2, "", 0, None, None)],
    "{{{1}}}": [(1, "{1", 0, None, None)],
    "}} no call {{": [],
    None: [],
}


def extract_template_fields(spark, texts):
    return parse_template_fields(
        create_df(spark, enumerate(texts), "page_id bigint, wikitext string")
    )


def test_parses_expected_fields_without_shuffle_or_python_udf(spark):
    fields_df = extract_template_fields(spark, CASES)
    assert_same_rows(
        fields_df,
        [
            (page_id, *row)
            for page_id, rows in enumerate(CASES.values())
            for row in rows
        ],
    )
    assert "Exchange" not in get_physical_plan(
        fields_df
    ) and "Python" not in get_physical_plan(fields_df)


def test_overlapping_and_deeply_nested_delimiters_match_brute_force(spark):
    tokens = [
        "{{",
        "{{",
        "}}",
        "}}",
        "[[",
        "]]",
        "<!--",
        "-->",
        *"{}[]|||==_ \n\ta가😀",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=40)) for _ in range(1500)]
    texts.append("{{a|[[b|" * 60 + "]]|c=d}}" * 60)
    expected = [
        (page_id, *row)
        for page_id, text in enumerate(texts)
        for row in brute_force.template_fields(text)
    ]
    assert_same_rows(extract_template_fields(spark, texts), expected)


def test_extracts_all_templates_and_fields_from_large_pages(spark):
    fields_df = extract_template_fields(
        spark, ["{{a|b}}" * 50_000, "{{a" + "|b=[[c|d]]" * 50_000 + "}}"]
    )
    counts_df = fields_df.groupBy("page_id", "field_name", "field_value").count()
    assert_same_rows(counts_df, [(0, None, "b", 50_000), (1, "b", "[[c|d]]", 50_000)])
