"""Column expressions for wiki markup: links, categories, headings and plain-text conversion.

Only built-in string and array functions are used, so texts of any length are processed entirely in
the JVM. Unclosed markup matches no pattern and stays in the text. Where possible, patterns start
with a literal character, which Java scans for several times faster. No step is quadratic in page
size, so a vandalised page cannot stall a task.
"""

import json
import re
from collections.abc import Callable, Sequence
from html.entities import html5
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from linkloom.functions.arrays import let_sql, running_aggregate_sql
from linkloom.functions.delimiters import (
    Delimiters,
    mask_spans_sql,
    delimiter_pairs_sql,
)
from linkloom.functions.parsing import quote_sql_string

# The English and Korean names of the category and file namespaces.
CATEGORY_PREFIXES = ("Category", "분류")
FILE_PREFIXES = ("File", "Image", "파일")

# URL schemes that MediaWiki links even though they are not followed by slashes.
_BARE_SCHEMES = "bitcoin|geo|magnet|mailto|matrix|news|sip|sips|sms|tel|urn|xmpp"

TEMPLATE = Delimiters("{{", "}}")
_BRACE = Delimiters("{", "}")
_TABLE = Delimiters("{|", "|}")
# In an odd-length run of closing brackets, the first matches a single opening bracket, if any.
_LINK = Delimiters("[[", "]]", "|", literal=r"\[[^\[\]|\t]*+\](?=(?:\]\])++(?!\]))")

# Typical pages stay below these thresholds and take a fast path. Neither value affects results.
_USUAL_DEPTH = 4
_USUAL_TAGS = 200

_FLAT_LINK_BODY = r"([^\[\]\n]*+)\]\]"
_HEADING = r"\n(=++[^=\n][^\n]*=) *+(?=\n)"
_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*+|#0*[0-9]{1,8}|#[xX]0*[0-9A-Fa-f]{1,8});"

# These whitespace characters act as sentinels during conversion. Any occurrences in the input are
# replaced with spaces first to avoid collisions.
_LINE_BREAK = "\r"
_PARAGRAPH_BREAK = "\f"
_UNCLOSED = "\v"
_SEAM = "\t"
_RARE_SPACE = "\t\r\f\v"


def extract_link_bodies(text: str) -> Column:
    """Extract the text between the brackets of every ``[[link]]`` that has no nested link."""
    pattern = r"\[\[" + _FLAT_LINK_BODY
    return expr(f"regexp_extract_all({text}, {quote_sql_string(pattern)}, 1)")


def extract_link_target(body: str) -> Column:
    """Extract the normalized target title from a link body, without its section anchor."""
    raw_target = f"substring_index({body}, '|', 1)"
    return expr(f"trim(replace(substring_index({raw_target}, '#', 1), '_', ' '))")


def extract_link_label(body: str) -> Column:
    """Extract the text after the first pipe in a link body, or null if it is missing or blank."""
    return expr(f"nullif(trim(get(split({body}, '[|]', 2), 1)), '')")


def extract_category_names(
    text: str, prefixes: Sequence[str] = CATEGORY_PREFIXES
) -> Column:
    """Extract the distinct, normalized category names, without sort keys."""
    pattern = r"\[\[" + _build_prefix_pattern(prefixes) + _FLAT_LINK_BODY
    return expr(f"""
        array_remove(array_distinct(transform(
            regexp_extract_all({text}, {quote_sql_string(pattern)}, 1),
            body -> trim(replace(substring_index(body, '|', 1), '_', ' ')))), '')
    """)


def headings(text: str) -> Column:
    """Extract headings in order as structs of ``level``, ``number`` (e.g. ``1.2.``), ``heading``."""
    return expr(_number_headings_sql(_wrap_in_newlines_sql(text)))


def unify_spaces(text: str) -> Column:
    """Normalize whitespace to spaces and newlines, as the other conversion steps require."""
    has_sentinel = " OR ".join(f"contains({text}, '{char}')" for char in _RARE_SPACE)
    return expr(
        f"if({has_sentinel}, regexp_replace({text}, '[{_RARE_SPACE}]', ' '), {text})"
    )


def drop_comments(text: str) -> Column:
    """Remove comments. An unclosed comment is matched and restored, which ends the scan."""
    return expr(_replace(text, "<!--", (r"(?s)<!--(?:.*?-->|(?<=(<!--))(.*))", "$1$2")))


def drop_notes(text: str) -> Column:
    """Remove footnotes, formulas and galleries, including their content.

    Each opening tag after the last closing tag would trigger a failed scan to the end of the text.
    On pages with many tags, these unclosed tags are masked during matching.
    """
    tags = ("ref", "math", "gallery")
    attributes = r"(?:\s[^<>]*)?"
    removal_rule = (
        rf"(?is)<({'|'.join(tags)})(?:{attributes}/>|{attributes}>.*?</\1\s*>)",
        "",
    )
    masking_rules = [
        (
            rf"(?is)\G((?:\A.*</{tag}\s*>)?+.*?)<(?={tag}{attributes}(?<!/)>)",
            f"$1{_UNCLOSED}",
        )
        for tag in tags
    ]
    guarded_sql = _replace(text, "<", *masking_rules, removal_rule, (_UNCLOSED, "<"))
    tag_count = f"octet_length({text}) - octet_length(replace({text}, '<'))"
    return expr(
        f"if({tag_count} > {_USUAL_TAGS}, {guarded_sql}, {_replace(text, '<', removal_rule)})"
    )


def resolve_pairs(
    text: str, hidden: Sequence[str] = CATEGORY_PREFIXES + FILE_PREFIXES
) -> Column:
    """Resolve delimited markup at any nesting depth, one construct at a time.

    Removes ``{{{parameters}}}`` with balanced braces, then ``{{templates}}``, ``{|tables|}``,
    ``__SWITCHES__``, ``[URL label]`` links and links into the ``hidden`` namespaces. Other links
    are replaced with the text after their first top-level pipe, falling back to their target.
    """
    prefix = _build_prefix_pattern(hidden)
    link_head = f"string(substring(data, pair.start + 3, {4 * max(map(len, hidden), default=0) + 1}))"
    third_pair = "get(pairs, i + 2)"
    is_triple_brace = (
        f"{third_pair}.start = pair.start + 2 AND {third_pair}.stop = pair.stop - 2"
    )
    with_slashes = r"(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//"
    without_slashes = rf"(?<!\[\[)(?i:{_BARE_SCHEMES}):(?=[^\s\]])"
    constructs = (
        _MarkupConstruct(
            "{{{", delimiters=_BRACE, cuts=_filter_pairs_sql(is_triple_brace)
        ),
        _build_removal_construct(TEMPLATE),
        _build_removal_construct(_TABLE),
        _MarkupConstruct("__", ("__[A-Z]++__", "")),
        _MarkupConstruct(
            "[", (rf"\[(?:{with_slashes}|{without_slashes})[^\[\]\n]*+\]", "")
        ),
        _build_removal_construct(_LINK, prefix)._replace(
            cuts=_filter_pairs_sql(
                f"{link_head} RLIKE {quote_sql_string('^' + prefix)}"
            )
        ),
        _build_link_construct(),
    )
    return expr(_resolve_markup_sql(text, constructs))


def drop_emphasis(text: str) -> Column:
    """Remove the runs of apostrophes that mark bold and italic text."""
    return expr(_replace(text, "''", ("''++", "")))


def prepare_lines(text: str) -> Column:
    """Wrap the text in newlines so that every line has one on both sides."""
    return expr(_wrap_in_newlines_sql(text))


def drop_tags(text: str) -> Column:
    """Strip tags from newline-wrapped text, keeping their content; ``br`` becomes a line break."""
    br_pattern = r"(?i)</?br(?:\s[^<>]*+|/)?>"
    return expr(
        _replace(text, "<", (br_pattern, _LINE_BREAK), (r"</?[A-Za-z][^<>]*+>", ""))
    )


def number_headings(text: str) -> Column:
    """Render each heading in newline-wrapped text as a paragraph with its number and title."""
    separator = quote_sql_string(_PARAGRAPH_BREAK)
    rendered = (
        f"concat('\n', {separator}, found.number, ' ', found.heading, {separator})"
    )
    replacements = f"transform({_number_headings_sql(text)}, found -> {rendered})"
    return expr(_replace_matches_sql(text, "\n=", _HEADING, replacements))


def lay_out(text: str) -> Column:
    """Separate list items and paragraphs, and collapse whitespace runs to their strongest break."""
    with_sentinels = _replace(
        text,
        "\n",
        (r"\n(?:-{4,}+)? *+(?=\n)", f"\n{_PARAGRAPH_BREAK}"),
        (r"\n[*#]++([^\n]*+)", f"{_LINE_BREAK}$1{_LINE_BREAK}"),
    )
    strongest_break = rf"[ {_LINE_BREAK}]*+({_PARAGRAPH_BREAK})| *+({_LINE_BREAK})|( )"
    whitespace_run = quote_sql_string(rf"(?=\s\s)(?:{strongest_break})\s*+")
    collapsed = f"regexp_replace(replace({with_sentinels}, '\n', ' '), {whitespace_run}, '$1$2$3')"
    with_newlines = f"replace(replace({collapsed}, '{_LINE_BREAK}', '\n'), '{_PARAGRAPH_BREAK}', '\n\n')"
    return expr(f"btrim({with_newlines}, ' \n')")


def decode_entities(text: str) -> Column:
    """Decode named and numeric HTML entities in one pass, leaving unknown entities unchanged."""
    # Shortest names first: map lookup is a linear scan, and the common entities are short.
    names = sorted((name for name in html5 if name.endswith(";")), key=len)
    lookup_json = json.dumps(
        {f"&{name}": html5[name] for name in names}, separators=(",", ":")
    )
    # Avoid ILIKE: it makes every JVM load the Unicode case tables, which takes seconds.
    numeric = """
        transform(
            array(bigint(conv(btrim(entity, '&#xX;'), if(entity RLIKE '[xX]', 16, 10), 10))),
            code -> CASE WHEN code BETWEEN 1 AND 55295 OR code BETWEEN 57344 AND 1114111
                         THEN decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32')
                    END)[0]
    """
    named = f"from_json({quote_sql_string(lookup_json)}, 'map<string,string>')[entity]"
    decoded = f"coalesce(if(startswith(entity, '&#'), {numeric}, {named}), entity)"
    entities = f"regexp_extract_all({text}, {quote_sql_string(_ENTITY)}, 0)"
    return expr(
        _replace_matches_sql(
            text, "&", _ENTITY, f"transform({entities}, entity -> {decoded})"
        )
    )


class _MarkupConstruct(NamedTuple):
    """A markup construct that starts with ``mark``, followed by a match of ``prefix``.

    ``rule`` is a (pattern, replacement) pair. For nestable markup it is a fast path that handles
    only common cases, and it leaves a sentinel so that adjacent text cannot form a new delimiter.
    The remaining ``delimiters`` are then matched, and ``cuts`` is SQL for the sorted spans to
    remove, given the ``pairs`` found in ``data``.
    """

    mark: str
    rule: tuple[str, str] | None = None
    delimiters: Delimiters | None = None
    cuts: str = "pairs"
    prefix: str = ""


def _build_removal_construct(
    delimiters: Delimiters, prefix: str = ""
) -> _MarkupConstruct:
    fast_path_pattern = delimiters.pair_pattern(
        prefix + delimiters.content_pattern(_USUAL_DEPTH)
    )
    return _MarkupConstruct(
        delimiters.opening, (fast_path_pattern, _SEAM), delimiters, prefix=prefix
    )


def _filter_pairs_sql(condition: str) -> str:
    return f"filter(pairs, (pair, i) -> {condition})"


def _build_link_construct() -> _MarkupConstruct:
    """Build the construct that replaces a link with its label, falling back to its target.

    A link has a label if there is non-delimiter text between its pipe and its closing brackets.
    """
    fragment = f"(?:{_LINK.text_pattern('|')})"
    fast_path_pattern = _LINK.pair_pattern(
        rf"(?:({fragment}++)\|?|{fragment}*+\|({fragment}++))"
    )
    pipe_offset = "least(pair.divided - 1, pair.stop - 2)"
    token_sizes = {
        "pair.start": "2",
        pipe_offset: "int(pair.divided < pair.stop)",
        "pair.stop - 2": "2",
    }
    token_structs = ", ".join(
        f"struct({offset} AS start, {size} AS size, i AS link)"
        for offset, size in token_sizes.items()
    )
    has_label = "before[3 * i + 2].text > before[3 * i + 1].text"
    head_span = f"pair.start, if({has_label}, pair.divided, pair.start + 2) AS stop"
    tail_span = f"if({has_label}, pair.stop - 2, {pipe_offset}) AS start, pair.stop"
    span_structs = ", ".join(
        f"struct({bounds}, pair.divided)" for bounds in (head_span, tail_span)
    )
    removal_spans = let_sql(
        f"sort_array(flatten(transform(pairs, (pair, i) -> array({span_structs}))))",
        marks=f"sort_array(flatten(transform(pairs, (pair, i) -> array({token_structs}))))",
        before=f"""sort_array(zip_with(marks, {running_aggregate_sql("marks.size", "earlier + later")},
            (mark, total) -> struct(mark.link, mark.start + mark.size - total AS text)))""",
    )
    return _MarkupConstruct(
        _LINK.opening, (fast_path_pattern, f"{_SEAM}$1$2{_SEAM}"), _LINK, removal_spans
    )


def _resolve_markup_sql(text: str, constructs: Sequence[_MarkupConstruct]) -> str:
    """Build SQL that loops over the constructs, so the matcher appears only once in the plan."""

    def build_case_sql(
        get_branch: Callable[[_MarkupConstruct], str | None], default: str
    ) -> str:
        branches = enumerate(map(get_branch, constructs))
        cases = (
            f"WHEN {index} THEN {sql}"
            for index, sql in branches
            if sql not in (None, default)
        )
        return f"CASE kind {' '.join(cases)} ELSE {default} END"

    def has_unresolved_sql(construct: _MarkupConstruct) -> str | None:
        matches_prefix = f"rest RLIKE {quote_sql_string(re.escape(construct.mark) + construct.prefix)}"
        has_opening = (
            matches_prefix
            if construct.prefix
            else f"contains(rest, {quote_sql_string(construct.mark)})"
        )
        closing = construct.delimiters and quote_sql_string(
            construct.delimiters.closing
        )
        return closing and f"{has_opening} AND contains(rest, {closing})"

    delimiters_sql = build_case_sql(
        lambda construct: construct.delimiters and construct.delimiters.sql, "NULL"
    )
    pairs = let_sql(delimiter_pairs_sql("rest", "type"), type=delimiters_sql)
    removal_spans = let_sql(
        build_case_sql(lambda construct: construct.cuts, "pairs"), pairs=pairs
    )
    stripped = let_sql(mask_spans_sql("data", removal_spans), data="binary(rest)")
    resolved = let_sql(
        f"replace(if({build_case_sql(has_unresolved_sql, 'false')}, {stripped}, rest), '{_SEAM}')",
        rest=build_case_sql(
            lambda construct: construct.rule
            and _replace("page", construct.mark, construct.rule),
            "page",
        ),
    )
    return f"aggregate(sequence(0, {len(constructs) - 1}), {text}, (page, kind) -> {resolved})"


def _build_prefix_pattern(prefixes: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, prefixes)) or '(?!)'}):"


def _wrap_in_newlines_sql(text: str) -> str:
    return f"concat('\n', {text}, '\n')"


def _replace(text: str, marker: str, *rules: tuple[str, str]) -> str:
    """Build SQL that applies (pattern, replacement) rules only if the text contains ``marker``."""
    replaced = text
    for pattern, replacement in rules:
        replaced = f"regexp_replace({replaced}, {quote_sql_string(pattern)}, {quote_sql_string(replacement)})"
    return f"if(contains({text}, {quote_sql_string(marker)}), {replaced}, {text})"


def _replace_matches_sql(
    text: str, marker: str, pattern: str, replacements: str
) -> str:
    """Build SQL that replaces the n-th match with the n-th element of ``replacements``.

    Every match must contain ``marker``.
    """
    segments = f"""
        zip_with(split({text}, {quote_sql_string(pattern)}), {replacements},
                 (between, replacement) -> concat(between, coalesce(replacement, '')))
    """
    return f"if(contains({text}, {quote_sql_string(marker)}), array_join({segments}, ''), {text})"


def _number_headings_sql(text: str) -> str:
    """Build SQL that numbers headings of up to six levels using per-level running counts.

    A range of headings adds to earlier counts down to its ``top`` level and replaces deeper counts.
    """
    level = """least(length(line) - length(trim(LEADING '=' FROM line)),
                     length(line) - length(trim(TRAILING '=' FROM line)), 6)"""
    numbered_levels = range(2, 7)
    initial_counts = ", ".join(f"'n{k}', int(level = {k})" for k in numbered_levels)
    merged_counts = ", ".join(
        f"'n{k}', later.n{k} + if(later.top < {k}, 0, earlier.n{k})"
        for k in numbered_levels
    )
    number_parts = ", ".join(
        f"concat(string(greatest(counts[i].n{k}, 1)), '.')" for k in numbered_levels
    )
    heading_structs = f"""transform(levels, (level, i) -> named_struct(
        'level', level,
        'number', array_join(slice(array({number_parts}), 1, level - 1), ''),
        'heading', trim(substring(lines[i], level + 1, length(lines[i]) - 2 * level))))"""
    return let_sql(
        heading_structs,
        lines=f"regexp_extract_all({text}, {quote_sql_string(_HEADING)}, 1)",
        levels=f"transform(lines, line -> {level})",
        counts=running_aggregate_sql(
            f"transform(levels, level -> named_struct('top', level, {initial_counts}))",
            f"named_struct('top', least(earlier.top, later.top), {merged_counts})",
        ),
    )
