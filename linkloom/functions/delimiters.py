"""Match opening and closing delimiters in nested markup, using the same rule at every depth.

Delimiters are read left to right, and a closing delimiter matches the most recent unmatched opening
one. This normally needs a stack, which array functions would have to copy at each step. However, a
pair also spans from where the nesting depth leaves a level to where it first returns, so a prefix
sum and a sort by level make matching delimiters adjacent, in ``O(n log n)`` for ``n`` delimiters.

Positions are zero-based byte offsets, since slicing bytes needs no scan to find the offset.
"""

import re
from typing import NamedTuple

from linkloom.functions.arrays import let_sql, running_aggregate_sql
from linkloom.functions.parsing import quote_sql_string

# Nesting level and byte offset are packed into one integer to form a composite sort key.
_LEVEL = 2**32


class Delimiters(NamedTuple):
    """Opening and closing delimiters, with an optional ``divider`` and ``literal`` regex.

    Text matching ``literal`` contains delimiter characters but is never parsed as a delimiter.
    """

    opening: str
    closing: str
    divider: str = ""
    literal: str = ""

    @property
    def sql(self) -> str:
        """These delimiters as a SQL struct for :func:`delimiter_pairs_sql`."""
        tokens = [
            token for token in (self.opening, self.closing, self.divider) if token
        ]
        pattern = rf"\G(?:{self.text_pattern(self.divider)})*+({'|'.join(map(re.escape, tokens))})"
        fields = {
            "next_mark": pattern,
            "opening": self.opening,
            "closing": self.closing,
        }
        return f"struct({', '.join(f'{quote_sql_string(text)} AS {name}' for name, text in fields.items())})"

    def text_pattern(self, excluded_chars: str = "") -> str:
        """Build a regex alternation for a text fragment without delimiters or ``excluded_chars``."""
        tokens = self.opening, self.closing
        plain = f"[^{re.escape(self.opening[0] + self.closing[0] + excluded_chars)}]++"
        partial_tokens = [
            f"{re.escape(token[0])}(?!{re.escape(token[1:])})"
            for token in tokens
            if token[1:]
        ]
        return "|".join(filter(None, [plain, self.literal, *partial_tokens]))

    def pair_pattern(self, content: str) -> str:
        """Build a regex for delimited ``content``, skipping openers that overlap an earlier one."""
        first_char, opening, closing = map(
            re.escape, (self.opening[0], self.opening, self.closing)
        )
        return f"{opening}(?<!{first_char}{opening}){content}{closing}"

    def content_pattern(self, depth: int) -> str:
        """Build a regex for text with balanced delimiters nested at most ``depth`` levels deep."""
        if not depth:
            return f"(?:{self.text_pattern()})*+"
        inner = (
            re.escape(self.opening)
            + self.content_pattern(depth - 1)
            + re.escape(self.closing)
        )
        return f"(?:{self.text_pattern()}|{inner})*+"


def delimiter_pairs_sql(text: str, delimiters: str) -> str:
    """Build SQL that finds all matched pairs of one delimiter type, ordered by start offset.

    Each pair spans ``[start, stop)``, including its delimiters. ``divided`` is the offset after the
    first divider outside any nested pair, or ``stop`` if there is none.
    """
    depth_deltas = f"""transform(regexp_extract_all({text}, {delimiters}.next_mark, 1),
        mark -> int(mark = {delimiters}.opening) - int(mark = {delimiters}.closing))"""
    key_deltas = f"""zip_with(steps, regexp_extract_all({text}, {delimiters}.next_mark, 0),
        (step, piece) -> step * {_LEVEL} + octet_length(piece))"""
    # A closing delimiter is keyed by the nesting level it closes.
    keyed_tokens = f"""zip_with(steps, {running_aggregate_sql(key_deltas, "earlier + later")},
        (step, reached) -> struct(reached + if(step < 0, {_LEVEL}, 0) AS key, step AS step))"""
    sorted_tokens = let_sql(
        "filter(by_level, (mark, i) -> mark.step <> 0 OR get(by_level, i - 1).step > 0)",
        by_level=let_sql(f"sort_array({keyed_tokens})", steps=depth_deltas),
    )
    closing_key = "get(marks, i + if(get(marks, i + 1).step = 0, 2, 1)).key"
    pairs = f"""transform(marks, (mark, i) -> if(
        mark.step > 0 AND shiftright(mark.key, 32) = shiftright({closing_key}, 32),
        struct(int(mark.key & {_LEVEL - 1}) - octet_length({delimiters}.opening) AS start,
               int({closing_key} & {_LEVEL - 1}) AS stop,
               int(marks[i + 1].key & {_LEVEL - 1}) AS divided),
        NULL))"""
    return f"sort_array(filter({let_sql(pairs, marks=sorted_tokens)}, pair -> pair IS NOT NULL))"


def mask_spans_sql(data: str, spans: str, filler: str = "") -> str:
    """Build SQL that decodes binary ``data``, replacing each byte inside a span with ``filler``.

    Spans have ``start`` and ``stop`` fields and must be sorted by ``start``. They may overlap or nest.
    """
    prev_stop = "nvl(get(reach, i - 1), 0)"
    segment = f"string(substring({data}, {prev_stop} + 1, span.start - {prev_stop}))"
    if filler:
        segment += f" || repeat({quote_sql_string(filler)}, reach[i] - greatest(span.start, {prev_stop}))"
    tail = f"string(substring({data}, nvl(array_max(reach), 0) + 1))"
    return let_sql(
        f"array_join(transform(spans, (span, i) -> {segment}), '') || {tail}",
        spans=spans,
        reach=running_aggregate_sql("spans.stop", "greatest(earlier, later)"),
    )
