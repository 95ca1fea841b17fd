"""Small synthetic wiki datasets for tests, including intentionally malformed records."""

import json
import unicodedata
from datetime import timedelta
from pathlib import Path
from urllib.parse import quote
from xml.sax.saxutils import escape

from linkloom.sources import schemas
from tests.support import parse_utc_timestamp, write_parquet

_LINES_SCHEMA = "kind string, line_text string"
SCHEMAS = {
    "wiki_pages": schemas.PAGES,
    "page_links": schemas.LINKS,
    "page_redirects": schemas.LINKS,
    "pagecounts": schemas.PAGECOUNTS,
    "page_revisions": schemas.REVISIONS,
    "wiki_namespaces": schemas.NAMESPACES,
    "dump_xml": "xml_text string",
    "dump_sql": "line_text string",
    "site_info": "json_text string",
    "export_lines": _LINES_SCHEMA,
    "stage_lines": _LINES_SCHEMA,
    "search_queries": schemas.SEARCH_QUERIES,
    "search_judgments": schemas.JUDGMENTS,
}
START_TIME = parse_utc_timestamp("2024-03-01T00:00:00")


def write_wiki(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def page_xml(page_id, title, text="x", ns=0, time="2024-04-01T00:00:00Z") -> str:
    body = "" if text is None else f'<text xml:space="preserve">{escape(text)}</text>'
    return (
        f"<page><title>{escape(title)}</title><ns>{ns}</ns><id>{page_id}</id><revision><id>900</id>"
        f"<timestamp>{time}</timestamp><contributor><id>77</id></contributor>{body}"
        "</revision></page>"
    )


def view(title, count, hour=0, delay=1) -> tuple:
    start = START_TIME + timedelta(hours=hour)
    return "ko", title, count, 0, start, start + timedelta(hours=delay)


def make_edit_row(rev_id, title, minute) -> tuple:
    return rev_id, title, None, START_TIME + timedelta(minutes=minute)


def _make_features_line(page_id, **fields) -> tuple:
    return "features", f"{page_id}\t{json.dumps(fields)}"


SEVEN_PAGES = {
    "wiki_pages": [
        (1, 0, "Alpha", "'''Alpha''' 😀", START_TIME),
        (2, 0, "퀵 정렬", "[[정렬]] 방법", START_TIME),
        (3, 0, "Gamma & Co", "{{box}}Gamma", START_TIME),
        (4, 0, "Sink", "End.", START_TIME),
        (5, 0, "Old Alpha", "#REDIRECT [[Alpha]]", START_TIME),
        (6, 0, "Orphan", "Alone.", START_TIME),
        (7, 1, "토론:Alpha", "Talk.", START_TIME),
    ],
    "page_links": [
        *[(1, title, 0) for title in ("퀵_정렬", "Gamma_&_Co", "Sink")],
        *[(2, title, 0) for title in ("Gamma_&_Co", "Old_Alpha")],
        *[(3, "Alpha", 0), (3, "Missing", 0), (3, "Alpha", 1)],
        *[(5, "Alpha", 0), (6, "Alpha", 0), (6, "퀵_정렬", 0), (7, "Alpha", 0)],
    ],
    "page_redirects": [(5, "Alpha", 0)],
    "pagecounts": [
        *[view("Alpha", 3), view("Alpha", 4), view("퀵_정렬", 5)],
        *[view("Sink", 1), view("Missing", 9), view("토론:Alpha", 2)],
    ],
    "page_revisions": [
        make_edit_row(index, title, index)
        for index, title in enumerate(["Alpha"] * 10 + ["Gamma & Co"] * 2 + ["Sink"])
    ],
}

_EDGE_CASE_TITLES = [
    '"Quoted',
    "Tab\there",
    "Line\nbreak\r",
    "Back\\slash",
    " ",
    "007",
    "null",
    "🌋",
]
_EDGE_CASE_IDS = range(20, 20 + len(_EDGE_CASE_TITLES))
_LARGEST_ID = 2**63 - 1
_REVISIONS = (
    "<revision><id> 901 </id><comment> a &amp;amp;\n b </comment><text>é&lt;😀</text></revision>"
    '<revision><id>901</id><contributor deleted="deleted" /><comment /><text /></revision>'
    "<revision><id>902</id><contributor><ip>x</ip></contributor><timestamp>x</timestamp></revision>"
    "<revision><id>903</id><contributor>\n<id>-1</id>\n</contributor>"
    "<comment> </comment></revision>"
    "<revision><id>904</id><contributor>anonymous</contributor><comment>null</comment></revision>"
    "<revision><contributor><id>5</id></contributor></revision><revision />"
)
_NAMESPACES = (
    '<namespaces>\n<namespace key="0" case="first-letter" />\n'
    '<namespace key="-1">A &amp; B</namespace>'
    '<namespace key="1"> 토론 </namespace><namespace key="01"> 토론 </namespace>'
    '<namespace key="2">null</namespace><namespace key="3">007</namespace>'
    '<namespace key="4"> </namespace><namespace key="5"></namespace><namespace>No key</namespace>'
    '<namespace key=" 6">Padded</namespace><namespace key="1234567890">Long</namespace><namespace/>'
    '<other key="7">Other</other><namespace key="8">&#x1F30B;</namespace></namespaces>'
)
_SITE_NAMESPACES = {
    **{
        "0": {"*": ""},
        "-0": {},
        "1": {"*": " 토론 ", "id": 9},
        "2": {"*": None},
        "3": {"*": "007"},
    },
    **{
        "4": {"*": 4},
        "5": {"*": ["x"]},
        "6": "text",
        "7": None,
        "8": {"*": "Tab\there"},
    },
    **{"": {"*": "x"}, "+9": {"*": "x"}, "1234567890": {"*": "x"}, "10": {"*": "null"}},
}
_SITE_INFO = json.dumps(
    {"batchcomplete": "", "query": {"namespaces": _SITE_NAMESPACES}}, indent=1
)

EDGE_CASE_ROWS = {
    "wiki_pages": [
        *SEVEN_PAGES["wiki_pages"],
        (
            -3,
            0,
            "Minus",
            "== H ==\n[[Alpha#Top| a ]] [[ Sink |]] [[CATEGORY:A_b|k]]",
            None,
        ),
        (
            0,
            0,
            "A_B",
            "[[A B]] [[분류: A b ]] [[Category:A b]] [[Category: ]]",
            START_TIME,
        ),
        (10, 0, "A B", None, START_TIME),
        (11, 0, None, "==== deep ====\n= top =\n=== x ==  \n====", START_TIME),
        (12, 0, "", "", START_TIME),
        *[
            (page_id, 0, f"R{page_id}", "#redirect", START_TIME)
            for page_id in range(13, 19)
        ],
        *[
            (
                page_id,
                0,
                title,
                f"[[{title}]] alpha [[Category:C{page_id % 3}]]",
                START_TIME,
            )
            for page_id, title in zip(_EDGE_CASE_IDS, _EDGE_CASE_TITLES, strict=True)
        ],
        (_LARGEST_ID, 0, "Huge", "{{open [[Huge]] <!-- open", START_TIME),
    ],
    "page_links": [
        *SEVEN_PAGES["page_links"] * 2,
        *[
            (None, "Alpha", 0),
            (1, None, 0),
            (1, "", 0),
            (1, "Alpha", None),
            (None, None, None),
        ],
        *[
            (1, "Alpha", 0),
            (1, "alpha", 0),
            (1, "A_B", 0),
            (1, "R13", 0),
            (2, "R15", 0),
        ],
        *[(-3, "Huge", 0), (_LARGEST_ID, "Minus", 0), (10, "A B", 0), (999, "Sink", 0)],
        *[(5, "Sink", 0), (13, "Old Alpha", 0)],
        *[(source, title, 0) for source in (3, 20, 21) for title in _EDGE_CASE_TITLES],
    ],
    "page_redirects": [
        *[(5, "Alpha", 0), (5, "Alpha", 0), (5, "Sink", 0), (13, "Old_Alpha", 0)],
        *[
            (14, "R15", 0),
            (15, "R14", 0),
            (16, "R14", 0),
            (17, None, 0),
            (18, "R17", 0),
        ],
        *[(19, "Nowhere", 0), (None, "Alpha", 0), (4, "Alpha", 1), (6, "", None)],
    ],
    "pagecounts": [
        *SEVEN_PAGES["pagecounts"] * 2,
        *[view(None, 5, hour=-1), view("", 5), view("Orphan", None), view("Minus", -4)],
        *[
            view("Alpha", 2**40, hour=23),
            view("Alpha", 6, hour=24),
            view("A_B", 2, delay=24),
        ],
        *[
            view("A B", 3, delay=25),
            view("Sink", 100, hour=144),
            view("Sink", 100, hour=143),
        ],
        *[
            view("Huge", 140, hour=24),
            view("Huge", 100, hour=192),
            view("Huge", 99, hour=900),
        ],
        *[
            view(title, 1)
            for title in ("토론:", "토론", ":x", "Other:x", "user_talk:x:y")
        ],
        *[
            view(title, 2)
            for title in ("%41LPHA", "a%5f%20b_", "%2541lpha", "%41%FFlpha")
        ],
        *[view(title, 2) for title in ("A+B", "_")],
        *[
            view(quote("퀵_정렬"), None),
            view(unicodedata.normalize("NFD", "퀵_정렬"), 3),
        ],
        *[view(title, 1, hour=3) for title in ["User_talk:x:y", *_EDGE_CASE_TITLES]],
    ],
    "page_revisions": [
        *SEVEN_PAGES["page_revisions"] * 2,
        *[
            make_edit_row(50, None, 0),
            make_edit_row(51, "", 0),
            make_edit_row(52, "A_B", 0),
            make_edit_row(53, "A B", 30),
        ],
        *[
            make_edit_row(54, "A B", 60.01),
            make_edit_row(-55, "A B", 60.01),
            make_edit_row(56, "Tab\there", -1260),
        ],
    ],
    "wiki_namespaces": [(0, ""), (1, "토론"), (3, "User talk"), (-1, "Special")],
    "dump_xml": [
        (text,)
        for text in (
            "<mediawiki><siteinfo><id>1</id></siteinfo>"
            + page_xml(1, " New \n Alpha ", "A &amp;"),
            *[page_xml(2, "퀵 정렬", "older", time="2020-01-01T00:00:00Z")] * 2,
            page_xml(3, "Gamma & Co", "same time", time="2024-03-01T00:00:00Z"),
            *[page_xml(4, "Sink", text) for text in ('b "\\" 😀\n\nc', None, "a")],
            *[
                page_xml(5, "Old Alpha", ""),
                page_xml(6, "Orphan", "#Redirect [[Sink]]"),
            ],
            *[page_xml(" 40 ", "007", " ", time="soon"), page_xml(41, "null", None)],
            *[
                page_xml(42, "Moved"),
                page_xml(42, "Moved", ns=-2, time="2024-05-01T00:00:00Z"),
            ],
            *[page_xml("x", "T"), page_xml(43, " "), page_xml(44, "T", ns=2**31)],
            page_xml(45, "Twice").replace(
                "</page>", "<revision><text>2</text></revision></page>"
            ),
            *[
                page_xml(46, "T").replace("T<", "T & U<"),
                page_xml(47, "T").replace("</ns>", ""),
            ],
            page_xml(49, "Own").replace(
                "<revision>", "<text>own text</text><revision>"
            ),
            page_xml(50, "Late").replace("</page>", "<text>late text</text></page>"),
            page_xml(51, "Only", None).replace(
                "</page>", "<text>only text</text></page>"
            ),
            page_xml(52, "Edited_often").replace("</page>", f"{_REVISIONS}</page>"),
            "<page><title>Unedited</title><ns>0</ns><id>53</id></page>",
            *[
                f"<siteinfo>{_NAMESPACES}</siteinfo><page><broken",
                _NAMESPACES,
                "<namespaces/>",
            ],
            *[page_xml(54, "First") + _NAMESPACES, _NAMESPACES.replace("&amp;", "&")],
            *[page_xml(48, "T")[:-3], "</mediawiki>", ""],
        )
    ],
    "site_info": [
        (text,)
        for text in (
            *[_SITE_INFO, f" {_SITE_INFO}\n", _SITE_INFO[:-1], f"{_SITE_INFO} x"],
            f"[{_SITE_INFO}]",
            *[
                f"{_SITE_INFO},{_SITE_INFO}",
                f"{_SITE_INFO}]",
                '{"query": {"namespaces": {}}}',
                "",
            ],
            *[
                '{"query": {"namespaces": [{"*": "x"}]}}',
                '{"error": {}}',
                "null",
                "<html>",
            ],
            '{"query": {"namespaces": {"1": {"*": "Old"}, "1": {"*": "New", "*": "Newer"}}}}',
        )
    ],
    "dump_sql": [
        (text,)
        for text in (
            "-- INSERT INTO `pagelinks` VALUES (9,0,'No',0);",
            "INSERT INTO `other` VALUES (9,0,'No',0);",
            r"INSERT INTO `pagelinks` VALUES (1,0,'Sink',0),(4,0,'New_Alpha',0),(4,0,'a),(b',0);",
            r"INSERT INTO `pagelinks` VALUES (4,0,'\'\"\\n\n\t\r\x\\',0),(2,0,NULL,0),(3,0,'',0);",
            r"INSERT INTO `pagelinks` VALUES (x,NULL,'NULL'),(7),(40,0,'007',0),(8,0,'cut (1,0,2)",
            "INSERT INTO `redirect` VALUES (6,0,'Sink','',''),(6,0,'Sink','',''),(2,0,'Sink');",
            "",
        )
    ],
    "export_lines": [
        *[
            ("links", line)
            for line in ("1\tSink\t0", "1\tSink\t0\tmore", '2\t"Q\t-1', "", "x")
        ],
        *[
            ("links", line)
            for line in ("3\t\t0", "3\t007", " 3\t007\t0", "9" * 19 + "\tSink\t0")
        ],
        *[
            ("traffic", line)
            for line in ("ko Sink 5 0", "ko Sink 5", " A_B 4294967296 0 0", "")
        ],
        *[
            ("traffic", line)
            for line in ("ko  5", "ko Sink -5", "ko New_Alpha 1 0", "k a\tb 1")
        ],
        *[
            ("edits", line)
            for line in ("Sink\t2", "Sink\t2\tx", "New_Alpha\t1", "\t3", "Sink\t")
        ],
    ],
    "stage_lines": [
        *[
            ("ranks", line)
            for line in ("1\t10.5\t2,2,1,99", "1\t10.5\t2,2,1,99", "2\t2.0", "")
        ],
        *[
            ("ranks", line)
            for line in ("3\t1.5E-01\t", "4\t0.15\t003\tmore", "6\t0\t1", "7\t1\t1")
        ],
        *[
            ("ranks", line)
            for line in ("8\t1", "8\t1.0", "9\tNaN", "10\t-1", "20\t1\t1,", "2\tx")
        ],
        *[
            _make_features_line(
                1,
                title="Alpha",
                description="a B a b a 😀",
                pageview="7",
                editcount="1",
            )
        ]
        * 2,
        _make_features_line(
            2, title="퀵 정렬 a", description="b 정렬은 a_b", pageview="", editcount="2"
        ),
        _make_features_line(
            3, description="", title="", pageview=5, editcount=None, other=[1]
        ),
        _make_features_line(
            4,
            title="🌋al",
            description="It's\nA-B",
            pageview="4294967296",
            editcount="0",
        ),
        *[
            _make_features_line(6, title="T"),
            _make_features_line(30, title=7, description=True, pageview="x"),
        ],
        *[
            _make_features_line(31, title="T", description=text)
            for text in ("one", "two")
        ],
        *[
            ("features", line)
            for line in ('32\t{"title":"c', "33\t[]", "34\t{} x", "35", "x\t{}")
        ],
    ],
    "search_queries": [
        *[(1, "a b"), (2, "B, A!"), (3, "a b a"), (4, "정렬"), (-5, "ALPHA alpha")],
        *[(6, None), (7, " 😀 "), (8, "unknown")],
    ],
    "search_judgments": [
        *[
            (1, 1, 3),
            (1, 1, 3),
            (1, 1, 2),
            (1, 2, 1),
            (1, 99, 3),
            (2, 4, 0),
            (4, 2, 3),
            (-5, 1, 2),
        ],
        *[(6, 3, 1), (1, 4, None), (1, 4, 7), (None, 1, 1), (1, None, 1), (77, 1, 1)],
    ],
}
