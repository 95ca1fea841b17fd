"""DDL schema definitions. Column order also defines the field order in TSV files."""

from pyspark.sql import DataFrame

PAGES = "page_id bigint, ns int, title string, wikitext string, edited_at timestamp"
PAGE_TITLES = "page_id bigint, title string, ns int"
TITLES = "page_id bigint, title string"
TEXTS = "page_id bigint, title string, description string"
FEATURES = f"{TEXTS}, pageview bigint, editcount bigint"
LINKS = "from_id bigint, title string, ns int"
EDGES = "src bigint, dst bigint"
SCORES = "page_id bigint, score double"
SORTED_SCORES = "score double, page_id bigint"
VIEW_TOTALS = "title string, pageview bigint"
EDIT_COUNTS = "title string, editcount bigint"
PAGECOUNTS = (
    "site string, title string, view_count bigint, byte_count bigint, "
    "hour_start timestamp, loaded_at timestamp"
)
REVISIONS = "rev_id bigint, title string, editor_id bigint, edited_at timestamp"
HISTORY = (
    "rev_id bigint, page_id bigint, ns int, title string, editor_id bigint, "
    "edited_at timestamp, edit_comment string, text_bytes bigint"
)
NAMESPACES = "ns int, ns_name string"
DOCUMENTS = (
    "page_id bigint, title string, description string, score double, "
    "descriptionsize double, pageview double, editcount double"
)
REJECTED_PAGES = "page_id bigint, score double, reason string"
POSTINGS = "term string, page_id bigint, tf bigint"
SEARCH_QUERIES = "query_id bigint, query_text string"
JUDGMENTS = "query_id bigint, page_id bigint, grade int"


def parse_field_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column name to data type."""
    return dict(field.split() for field in schema.split(","))


def of(df: DataFrame) -> str:
    """Return the DDL schema string for a DataFrame with flat columns."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
