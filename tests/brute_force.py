"""Brute-force reference implementations that process one record at a time, without Spark."""

import html
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime
from html.entities import html5
from statistics import fmean
from typing import NamedTuple
from urllib.parse import unquote
from xml.etree import ElementTree

_WHITESPACE = " \t\n\r\f\v"
_EMOJI_PATTERN = re.compile("[\U0001f000-\U0001faff\u2600-\u27bf\ufe0f\u200d\u20e3]")
_HIDDEN_LINK_PATTERN = re.compile("(?i)(Category|File|Image|분류|파일):")
_BRACKETED_PATTERN = r"\[[^\[\]|]*\](?=(?:\]\])+(?!\]))"
_BREAK, _SEAM, _SHOWN_BAR = "\0\1\2"


class Page(NamedTuple):
    page_id: int
    ns: int
    title: str | None
    wikitext: str | None
    edited_at: datetime | None


def parse_record(record: str) -> tuple[str, Page | None]:
    """Parse an XML record into (status, page), where page is None if the record is invalid."""
    try:
        page = ElementTree.fromstring(re.search("(?s)<page>.*?(</page>|$)", record)[0])
    except ElementTree.ParseError:
        return "bad_xml", None
    page_id, ns, title, timestamp = (
        re.sub(f"[{_WHITESPACE}]+", " ", page.findtext(path) or "").strip(" ")
        for path in ("id", "ns", "title", "revision[1]/timestamp")
    )
    is_valid_ns = re.fullmatch("[+-]?[0-9]+", ns) and -(2**31) <= int(ns) < 2**31
    if not (re.fullmatch("[0-9]{1,18}", page_id) and is_valid_ns and title):
        return "bad_field", None
    return "ok", Page(
        int(page_id),
        int(ns),
        title,
        page.findtext(".//text"),
        _parse_timestamp(timestamp),
    )


def revisions(record: str) -> list[tuple]:
    """Parse an XML record into revision history rows."""
    _, page = parse_record(record)
    element = page and ElementTree.fromstring(
        re.search("(?s)<page>.*?</page>", record)[0]
    )
    rows = []
    for revision in element.findall("revision") if page else []:
        paths = "id", "contributor/id", "timestamp"
        rev_id, editor_id, timestamp = (
            revision.findtext(path, "").strip(_WHITESPACE) for path in paths
        )
        ids = [
            int(text) if re.fullmatch("[0-9]{1,18}", text) else None
            for text in (rev_id, editor_id)
        ]
        text = revision.findtext("text")
        content = revision.findtext("comment"), (
            None if text is None else len(text.encode())
        )
        if ids[0] is not None:
            rows.append(
                (ids[0], *page[:3], ids[1], _parse_timestamp(timestamp), *content)
            )
    return rows


def parse_json_namespaces(document: str) -> set[tuple]:
    try:
        entries = json.loads(document)["query"]["namespaces"].items()
    except (ValueError, KeyError, TypeError, AttributeError):
        return set()
    names = [(key, value.get("*")) for key, value in entries if isinstance(value, dict)]
    return _parse_namespace_entries(
        (key, name) for key, name in names if isinstance(name, str | None)
    )


def parse_xml_namespaces(record: str) -> set[tuple]:
    match = re.search("(?s)<namespaces.*?</namespaces>", record.partition("<page>")[0])
    try:
        entries = ElementTree.fromstring(match[0] if match else "").findall("namespace")
    except ElementTree.ParseError:
        return set()
    return _parse_namespace_entries(
        (entry.get("key", ""), entry.text) for entry in entries
    )


def loose_title(title: str, unescape: bool) -> str:
    def percent_decode(match: re.Match) -> str:
        try:
            return unquote(match[0], errors="strict")
        except UnicodeDecodeError:
            return match[0]

    text = re.sub("(?i)(%[0-9a-f]{2})+", percent_decode, title) if unescape else title
    return unicodedata.normalize(
        "NFC", " ".join(filter(None, _normalize_title(text).split(" ")))
    ).lower()


def get_latest_pages(pages: list[Page]) -> list[Page]:
    def version_key(page: Page) -> list:
        return [
            (v is not None, v)
            for v in (page.edited_at, page.title, page.wikitext, page.ns)
        ]

    return list(
        {page.page_id: page for page in sorted(pages, key=version_key)}.values()
    )


def plain_text(markup: str) -> str:
    text = re.sub(r"(?s)<!--.*?-->", "", markup)
    text = re.sub(r"(?i)<(ref|math|gallery)(\s[^<>]*)?/>", "", text)
    text = re.sub(r"(?is)<(ref|math|gallery)(\s[^<>]*)?>.*?</\1\s*>", "", text)
    text = _rewrite_balanced(_strip_parameters(text), "{{", "}}", lambda body: "")
    text = _rewrite_balanced(text, "{|", "|}", lambda body: "")
    text = re.sub(r"\[(https?|ftp)://[^\[\]\n]*\]", "", re.sub("__[A-Z]+__", "", text))
    for rewrite in (_strip_hidden_link, _render_link):
        text = _rewrite_balanced(text, "[[", "]]", rewrite, _BRACKETED_PATTERN).replace(
            _SEAM, ""
        )
    text = re.sub("''+", "", text.replace(_SHOWN_BAR, "|"))
    text = re.sub(
        r"</?[A-Za-z][^<>]*>", "", re.sub(r"(?i)</?br\b[^<>]*>", _BREAK, text)
    )
    return re.sub(r"&#?\w+;", _decode_entity, _lay_out(text))


def template_fields(markup: str) -> list[tuple]:
    """Return (template position, template, field number, name, value) for each template field."""
    text = re.sub(r"(?s)<!--.*?-->", "", markup)
    rows = []
    template_spans = _pairs(text, "{{", "}}")
    link_spans = _pairs(text, "[[", "]]")
    for position, (start, stop) in enumerate(template_spans, 1):
        nested_offsets = {
            i
            for a, b in template_spans + link_spans
            if start < a and b < stop
            for i in range(a, b)
        }
        parts = [[None, ""]]
        for i in range(start + 2, stop - 2):
            if text[i] == "|" and i not in nested_offsets:
                parts.append([None, ""])
            elif (
                text[i] == "="
                and i not in nested_offsets
                and parts[1:]
                and parts[-1][0] is None
            ):
                parts[-1] = [parts[-1][1].strip(_WHITESPACE), ""]
            else:
                parts[-1][1] += text[i]
        template = _normalize_title(parts[0][1]).strip(_WHITESPACE)
        fields = [
            (n, name, value.strip(_WHITESPACE)) for n, (name, value) in enumerate(parts)
        ][1:]
        rows += [(position, template, *field) for field in fields or [(0, None, None)]]
    return rows


def link_graph(
    pages: list[Page], links: list[tuple], redirects: list[tuple]
) -> list[tuple]:
    redirect_ids = {from_id for from_id, _, ns in redirects if ns == 0}
    pages_by_title = _index_pages_by_title(filter_articles(pages, redirects))
    return [
        (from_id, pages_by_title[_normalize_title(title)].page_id)
        for from_id, title, ns in links
        if ns == 0 and from_id is not None and from_id not in redirect_ids
        if _normalize_title(title) in pages_by_title
    ]


def filter_articles(pages: list[Page], redirects: list[tuple]) -> list[Page]:
    redirect_ids = {from_id for from_id, _, ns in redirects if ns == 0}
    return [
        page
        for page in pages
        if page.ns == 0 and page.title and page[0] not in redirect_ids
    ]


def pagerank(edges: list[tuple], steps: int = 10) -> dict[int, float]:
    out_degrees = Counter(src for src, _ in edges)
    weights = Counter(edges)
    scores = dict.fromkeys(out_degrees, 1.0)
    for _ in range(steps):
        contributions = defaultdict(float)
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_degrees[src]
        scores = {page: 0.15 + 0.85 * contributions[page] for page in scores}
    return scores


def build_feature_rows(
    pages: list[Page], redirects: list, views: list, edits: list
) -> list[tuple]:
    """Build article feature rows. ``views`` and ``edits`` are lists of (title, count) pairs."""
    totals = Counter(), Counter()
    for total, counts in zip(totals, (views, edits), strict=True):
        for title, count in counts:
            total[_normalize_title(title)] += count or 0
    articles_with_text = [
        page for page in filter_articles(pages, redirects) if page.wikitext is not None
    ]
    return [
        (
            page.page_id,
            page.title,
            plain_text(page.wikitext),
            totals[0][title],
            totals[1][title],
        )
        for title, page in _index_pages_by_title(articles_with_text).items()
    ]


def documents(feature_rows: list[tuple], scores: dict[int, float]) -> list[tuple]:
    def build_document(page_id, title, text, views, edits):
        signals = (
            scores.get(page_id, 0),
            len(text.encode("utf-16-be")) / 2,
            views,
            edits,
        )
        return (
            page_id,
            _EMOJI_PATTERN.sub("", title),
            _EMOJI_PATTERN.sub("", text),
            *map(float, signals),
        )

    return [build_document(*row) for row in feature_rows]


def find_best_segmentation(word: str, frequencies: Counter) -> list[str]:
    """Return the highest-scoring segmentation into known words, or an empty list if none exists."""

    def list_segmentations(text: str) -> list[list[str]]:
        prefixes = [text[:i] for i in range(1, len(text) + 1) if frequencies[text[:i]]]
        return (
            [
                [p, *rest]
                for p in prefixes
                for rest in list_segmentations(text[len(p) :])
            ]
            if text
            else [[]]
        )

    def score_segmentation(parts: list[str]) -> tuple:
        mean_log_frequency = fmean(math.log(frequencies[part]) for part in parts)
        return round(mean_log_frequency, 9), -len(parts), list(map(len, parts))

    return max(list_segmentations(word), key=score_segmentation, default=[])


def stems(frequencies: Counter, terms: set[str]) -> dict[str, list[str]]:
    """Map each term to its stem and compound parts, using particles and words from the corpus."""

    def byte_length(text: str) -> int:
        return len(text.encode())

    def list_suffix_splits(word: str) -> list[tuple[str, str]]:
        return [(word[:i], word[i:]) for i in range(1, len(word)) if word[i:].isalpha()]

    word_lengths = set(map(len, frequencies))
    votes_by_length = defaultdict(lambda: defaultdict(list))
    for word, frequency in frequencies.items():
        for stem, suffix in list_suffix_splits(word):
            if len(stem) in word_lengths:
                votes_by_length[byte_length(stem), byte_length(suffix)][suffix].append(
                    frequencies[stem] >= frequency
                )
    particles = set()
    for votes_by_suffix in votes_by_length.values():
        for suffix in (
            suffix for suffix, votes in votes_by_suffix.items() if sum(votes) >= 5
        ):
            baseline = fmean(
                [
                    fmean(votes)
                    for other, votes in votes_by_suffix.items()
                    if other != suffix
                ]
                + [0]
            )
            if fmean(votes_by_suffix[suffix]) >= 0.3 + 0.7 * baseline:
                particles.add(suffix)
    byte_lengths = sorted(
        byte_length(word) for word in frequencies if word.isalpha()
    ) or [1]
    min_stem_bytes = byte_lengths[math.ceil(len(byte_lengths) / 10) - 1]

    def strip_particles(word: str) -> str:
        for stem, suffix in list_suffix_splits(word):
            stem_frequency = sum(
                frequencies[stem + particle] for particle in ["", *particles]
            )
            is_valid_stem = byte_length(
                stem
            ) >= min_stem_bytes or stem_frequency >= max(2 * frequencies[word], 1)
            if suffix in particles and is_valid_stem:
                return strip_particles(stem)
        return word

    def analyze_term(term: str) -> list[str]:
        stem = strip_particles(term)
        parts = find_best_segmentation(stem, frequencies) if stem.isalpha() else []
        return [stem, *parts] if parts[1:] else [stem]

    return {term: analyze_term(term) for term in terms}


def build_adjacency_sets(edges: list[tuple]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def shortest_distances(
    adjacency: dict[int, set[int]], start: int, max_depth: int | None = None
) -> dict[int, int]:
    distances, frontier, depth = {start: 0}, {start}, 0
    while frontier and depth != max_depth:
        depth += 1
        frontier = (
            set().union(*(adjacency[page] for page in frontier)).difference(distances)
        )
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def strong_components(page_ids: list[int], edges: list[tuple]) -> list[tuple]:
    """Return (page, component, size, is_trap) for each page, using forward and backward BFS."""
    forward = build_adjacency_sets(edges)
    backward = build_adjacency_sets([(dst, src) for src, dst in edges])
    rows = {}
    for page in sorted({*page_ids, *forward, *backward}):
        if page not in rows:
            component = (
                shortest_distances(forward, page).keys()
                & shortest_distances(backward, page).keys()
            )
            targets = set().union(*(forward[member] for member in component))
            is_trap = bool(targets) and targets <= component
            rows.update(
                {
                    member: (member, page, len(component), is_trap)
                    for member in component
                }
            )
    return list(rows.values())


def connected_components(page_ids: list[int], edges: list[tuple]) -> list[tuple]:
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    return [row[:3] for row in strong_components(page_ids, undirected_edges)]


def _parse_timestamp(text: str) -> datetime | None:
    is_timestamp = re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\dZ?", text)
    return datetime.fromisoformat(text).replace(tzinfo=UTC) if is_timestamp else None


def _parse_namespace_entries(entries) -> set[tuple]:
    return {
        (int(key), name or "")
        for key, name in entries
        if re.fullmatch("-?[0-9]{1,9}", key)
    }


def _normalize_title(title: str | None) -> str:
    return (title or "").replace("_", " ")


def _index_pages_by_title(pages: list[Page]) -> dict[str, Page]:
    return {
        _normalize_title(page.title): page
        for page in sorted(pages, key=lambda page: page.page_id)
    }


def _rewrite_balanced(
    text: str, opener: str, closer: str, rewrite, literal_pattern="(?!)"
) -> str:
    stack = [""]
    for token in re.split(
        f"({re.escape(opener)}|{re.escape(closer)}|{literal_pattern})", text
    ):
        if token == opener:
            stack.append("")
        elif token == closer and len(stack) > 1:
            body = stack.pop()
            stack[-1] += rewrite(body)
        else:
            stack[-1] += token
    return opener.join(stack)


def _pairs(text: str, opener: str, closer: str) -> list[tuple[int, int]]:
    stack, spans = [], []
    for match in re.finditer(f"{re.escape(opener)}|{re.escape(closer)}", text):
        if match[0] == opener:
            stack.append(match.start())
        elif stack:
            spans.append((stack.pop(), match.end()))
    return sorted(spans)


def _strip_parameters(text: str) -> str:
    spans = set(_pairs(text, "{", "}"))
    triple_brace_spans = [
        (a, b) for a, b in spans if {(a + 1, b - 1), (a + 2, b - 2)} <= spans
    ]
    removed_offsets = {i for a, b in triple_brace_spans for i in range(a, b)}
    return "".join(
        character for i, character in enumerate(text) if i not in removed_offsets
    )


def _strip_hidden_link(body: str) -> str:
    return _SEAM if _HIDDEN_LINK_PATTERN.match(body) else f"[[{body}]]"


def _render_link(body: str) -> str:
    target, _, label = body.partition("|")
    return label.replace("|", _SHOWN_BAR) or target


def _lay_out(text: str) -> str:
    """Format headings, lists and whitespace, keeping the largest break between adjacent words."""
    tokens, heading_counts = [], [0] * 7
    for line in text.split("\n"):
        line, newlines = line.rstrip(_WHITESPACE), 0
        if re.fullmatch("(-{4,})?", line):
            line, newlines = "", 2
        elif line[0] == line[-1] == "=" and line.strip("="):
            level = min(
                len(line) - len(line.lstrip("=")), len(line) - len(line.rstrip("=")), 6
            )
            heading_counts[level:] = [heading_counts[level] + 1] + [0] * (6 - level)
            section_number = "".join(
                f"{max(count, 1)}." for count in heading_counts[2 : level + 1]
            )
            line = f"{section_number} {line[level:-level]}"
            newlines = 2
        elif line[0] in "*#":
            line, newlines = line.lstrip("*#"), 1
        words = re.findall(f"{_BREAK}|[^{_WHITESPACE}{_BREAK}]+", line)
        tokens += [
            newlines,
            *(1 if word == _BREAK else word for word in words),
            newlines,
        ]
    parts, pending_newlines = [], 0
    for token in tokens:
        if isinstance(token, int):
            pending_newlines = max(pending_newlines, token)
        else:
            parts += ["\n" * pending_newlines or " ", token]
            pending_newlines = 0
    return "".join(parts[1:])


def _decode_entity(entity: re.Match) -> str:
    is_known = entity[0][1] == "#" or entity[0][1:] in html5
    return html.unescape(entity[0]) if is_known else entity[0]
