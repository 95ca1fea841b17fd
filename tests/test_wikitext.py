"""Tests for plain text conversion. The markup is synthetic and often intentionally malformed."""

import random
import time

import pytest

from linkloom.functions import wikitext as expressions
from linkloom.operators import markup
from tests import brute_force
from tests.support import create_df, get_physical_plan, collect_rows

CASES = {
    "'''Bold''' and ''it'', isn't": "Bold and it, isn't",
    "[[Target]] [[Target|label]]s [[A#b]] [[A|]]": "Target labels A#b A",
    "a [[Category:X]] [[분류:Y]] [[cATEGORY:Z|k]] b": "a b",
    "a [[File:x.png|thumb|see [[Y]]]] b [[Z]]": "a b Z",
    "a {{t|{{u|{{v}}}}}} b": "a b",
    "a\n{|\n| x\n{|\n| {{y|}}\n|}\n|}\nb": "a\n\nb",
    "a [http://x.example label] b http://y.example/p [1]": "a b http://y.example/p [1]",
    "a<ref>r</ref><!-- c --> __NOTOC__ b": "a b",
    'a<ref name="n" /> b <ref name="n">{{c</ref> <math>}}</math>c': "a b c",
    "a <!-- {{open\n--> b }}": "a b }}",
    "a<br/>b <BR /> <span class='k'>c</span> 1 < 2": "a\nb\nc 1 < 2",
    "&amp;lt; &#44032; &#x1F30B; &eacute; &bogus; &": "&lt; 가 🌋 é &bogus; &",
    "&lt;b&gt;x&lt;/b&gt;&nbsp;": "<b>x</b>\xa0",
    "x\n* a\n#* b\ny": "x\na\nb\ny",
    " a \t b\n \n\nc\nd\n----\ne<br>\n\n* f ": "a b\n\nc d\n\ne\n\nf",
    "I\n== A ==\nx\n=== B ===\ny\n==C==  \nz": "I\n\n1. A\n\nx\n\n1.1. B\n\ny\n\n2. C\n\nz",
    "= Top =\n==== Deep ====\n== [[A|b]] ==": "Top\n\n1.1.1. Deep\n\n1. b",
    "{{open {{closed}} [[open [[closed]] <!-- open": "{{open [[open closed <!-- open",
    "$1 \\1 [[$2\\]]": "$1 \\1 $2\\",
    "": "",
    "a {{{1}}} b {{t|{{{1}}}}} c {{{1|{{t|{{u}}}}}}} d {{{{{name}}}|x}} e": "a b c d e",
    "a {{{{t}}|x}} b {{box|{{math|{x}}}|y}} c": "a b c",
    "a [mailto:x@y.example mail] [TEL:1] b [[news:today]] [note: c]": "a b news:today [note: c]",
    "a [[File:x|see [1]]] b [[T|c [2]]] [[File:x|[[U|[d]]]] e": "a b c [2] e",
    "&#000000000065; &#x000000000041; &#X41;": "A A A",
}


def pages(spark, texts):
    return create_df(spark, enumerate(texts), "page_id bigint, wikitext string")


def convert_to_plain_text(spark, texts, **options) -> list[str]:
    return [
        text
        for _, text in sorted(
            collect_rows(markup.strip_markup(pages(spark, texts), **options))
        )
    ]


@pytest.fixture(scope="module")
def converted(spark) -> dict[str, str]:
    return dict(zip(CASES, convert_to_plain_text(spark, CASES), strict=True))


@pytest.mark.parametrize("wikitext", CASES)
def test_converts_markup_to_expected_text(converted, wikitext):
    assert converted[wikitext] == CASES[wikitext]


def test_random_markup_matches_brute_force(spark):
    tokens = "{{t|a ,}} ,[[A,|b,]] ,[[File:f,\n,\n,\n* ,\n== H ==\n,\n=== I ===\n,<br>,'',w, ,&lt;"
    choose = random.Random(1).choices
    texts = ["".join(choose(tokens.split(","), k=25)) for _ in range(500)]
    assert convert_to_plain_text(spark, texts) == [
        brute_force.plain_text(text) for text in texts
    ]


def test_long_and_deeply_nested_texts_are_fully_converted(spark):
    long_text = "{{box|" + "x " * 200_000 + "}}" + "[[A|word]] &amp; " * 50_000 + "end"
    nested_text = "{{a|" * 300 + "}}" * 300 + "end"
    assert convert_to_plain_text(spark, [long_text, nested_text]) == [
        "word & " * 50_000 + "end",
        "end",
    ]


@pytest.mark.parametrize(
    ("opening", "closing", "shown"),
    [
        ("{{a|", "}}", ""),
        ("{{{a|", "}}}", ""),
        ("{| a", "|}", ""),
        ("[[File:a|", "]]", ""),
        ("[[a|", "]]", "x"),
    ],
)
def test_preserves_unmatched_delimiters_around_deep_nesting(
    spark, opening, closing, shown
):
    nested_text = opening * 50 + "x" + closing * 50
    actual = convert_to_plain_text(
        spark,
        [
            f"{closing}1{nested_text}2{opening}3{nested_text}4",
            f"1{nested_text}{closing}2",
        ],
    )
    assert actual == [f"{closing}1{shown}2{opening}3{shown}4", f"1{shown}{closing}2"]


def test_unmatched_delimiters_and_empty_labels_are_consistent_across_depths(spark):
    cases = {}
    for n in range(2, 41):
        cases["keep {{ this " + "{{t|" * n + "x" + "}}" * n + "} b"] = (
            "keep {{ this } b"
        )
        cases["a " + "[[x " * n + "y" + "|]]" * n + " b"] = "a " + "x " * n + "y b"
        cases[
            "a [[File:f|" + "[[t|" * (n - 1) + "x" + "]] " * (n - 1) + "see [1]]] b"
        ] = "a b"
        cases["[[t|" * n + "[[File:f]]" + "]]" * n] = "t"
        cases["[[a " * n + "[[b|c|d" + "]]" * (n + 1)] = "a " * n + "c|d"
    assert (
        convert_to_plain_text(spark, cases)
        == list(map(brute_force.plain_text, cases))
        == list(cases.values())
    )


def generate_nested_markup(rng: random.Random, depth: int) -> str:
    """Generate markup that nests up to three delimiter types, with random noise between levels."""
    delimiter_pairs = "{{t|,}} {{{p|,}}} {|,|} [[t|,]] [[x,|]] [[,]] [[File:f|,]] [[분류:,]] [,] {,}".split()
    noise_tokens = (
        "{ } {{ }} [ ] [[ ]] [1] | {| |} {{u}} [[v|w]] [[]] File: : 가😀 a b".split()
    )
    sampled_pairs = rng.sample(delimiter_pairs, rng.randint(1, 3))
    noise_rate = rng.random() ** 2
    text = "x"
    for _ in range(depth):
        prefix, suffix = (
            rng.choice(noise_tokens) if rng.random() < noise_rate else ""
            for _ in range(2)
        )
        text = rng.choice(sampled_pairs).replace(",", prefix + text + suffix)
    return text


@pytest.mark.parametrize("usual_depth", [0, expressions._USUAL_DEPTH])
def test_random_nesting_matches_brute_force_on_both_code_paths(
    spark, monkeypatch, usual_depth
):
    monkeypatch.setattr(expressions, "_USUAL_DEPTH", usual_depth)
    rng = random.Random(2)
    tokens = [*"{{{}}}[[[]]]||a가", "File:"]
    texts = [
        generate_nested_markup(rng, depth) for depth in range(2, 41) for _ in range(40)
    ]
    texts += ["".join(rng.choices(rng.sample(tokens, 9), k=30)) for _ in range(3000)]
    assert convert_to_plain_text(spark, texts) == list(
        map(brute_force.plain_text, texts)
    )


PATHOLOGICAL_MARKUP = {
    "notes": lambda n: ("<ref>a</ref>" + "<ref>b<ref c/>" * n, "b" * n),
    "templates": lambda n: ("a" + "{{t|" * n + "}}" * n + "b", "ab"),
    "links": lambda n: ("[[t|a" * n + "[[File:" * 30 + "]]" * (n + 30), "a" * n),
    "empty labels": lambda n: ("[[a" * n + "|]]" * n, "a" * n),
    "unclosed": lambda n: ("}}]]" + "{{a[[b" * n, "}}]]" + "{{a[[b" * n),
    "headings": lambda n: (
        "== h ==\n" * n,
        "\n\n".join(f"{i + 1}. h" for i in range(n)),
    ),
}


@pytest.mark.parametrize("kind", PATHOLOGICAL_MARKUP)
def test_pathological_markup_converts_within_time_limit(spark, kind):
    page, expected = PATHOLOGICAL_MARKUP[kind](100_000)
    start_time = time.monotonic()
    assert convert_to_plain_text(spark, [page]) == [expected]
    assert time.monotonic() - start_time < 60


def test_hidden_prefixes_can_be_localized(spark):
    texts = ["[[Kategorie:A]] [[Category:B]]"]
    assert convert_to_plain_text(spark, texts, hidden_prefixes=["Kategorie"]) == [
        "Category:B"
    ]


def test_conversion_uses_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(markup.strip_markup(pages(spark, ["a"])))
    assert "Exchange" not in plan and "Python" not in plan


def test_headings_preserve_markup_and_take_level_from_shorter_delimiter(spark):
    text = "=== A ==\n=====\n======= ''B'' =======\n =no=\n== C == "
    assert collect_rows(markup.extract_headings(pages(spark, [text, None]))) == [
        (0, 1, 2, "1.", "= A"),
        (0, 2, 6, "1.1.1.1.1.", "= ''B'' ="),
        (0, 3, 2, "2.", "C"),
    ]
