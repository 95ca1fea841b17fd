"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with ``doc_id`` (integer) and ``text`` columns and share these rules:

- Null text is treated as empty, and texts are never truncated.
- Empty input produces an empty result.
- Additional columns may have any name. Filters pass them through unchanged.
- Row-wise operators return a result for every row, including those with a null or duplicate id.
- Operators that compare documents require unique ids. They drop rows with a null id and, among
  rows that share an id, keep the one with the lexicographically greatest text. Ties are broken
  by the other columns, never by row order.
"""
