"""Time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from linkloom.functions.parsing import quote_sql_string

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_offset = quote_sql_string(_DATETIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z")
    without_offset = quote_sql_string(_DATETIME_PATTERN + r"\z")
    return expr(f"""
        try_cast(CASE WHEN {text} RLIKE {with_offset} THEN {text}
                      WHEN {text} RLIKE {without_offset} THEN concat({text}, 'Z') END AS timestamp_ltz)
    """)
