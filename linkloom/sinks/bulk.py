"""Bulk-load files for a search index: an action line per page, then its document if it has one.

The page id is used as the document id, so loading is idempotent. An action and its document
share one row, so they are always written to the same file.
"""

from linkloom.functions.parsing import quote_sql_string
from linkloom.sources import schemas


def index_lines(index: str) -> str:
    """Build SQL for the action and source lines that upsert a document."""
    document_sql = (
        f"to_json(struct({', '.join(schemas.parse_field_types(schemas.DOCUMENTS))}))"
    )
    return f"concat({_action_line('index', index)}, '\n', {document_sql})"


def delete_line(index: str) -> str:
    """Build SQL for the action line that deletes the document for ``page_id``."""
    return _action_line("delete", index)


def _action_line(action: str, index: str) -> str:
    metadata_sql = (
        f"named_struct('_index', {quote_sql_string(index)}, '_id', string(page_id))"
    )
    return f"to_json(named_struct('{action}', {metadata_sql}))"
