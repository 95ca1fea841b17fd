"""Column expressions for titles and plain text."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from linkloom.functions.parsing import quote_sql_string

# Pictographs, miscellaneous symbols, dingbats, and the three code points that form emoji sequences.
EMOJI_PATTERN = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}\x{20E3}]"
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_title(title: str = "title") -> Column:
    """Replace underscores with spaces, the canonical title form across pages, links and logs."""
    return expr(f"replace({title}, '_', ' ')")


def remove_emoji(text: str) -> Column:
    """Remove all emoji code points, leaving the rest of the text unchanged."""
    return expr(f"regexp_replace({text}, {quote_sql_string(EMOJI_PATTERN)}, '')")


def utf16_length(text: str) -> Column:
    """Return the length in UTF-16 code units, which is how JVM search engines measure text."""
    return expr(f"octet_length(encode({text}, 'UTF-16BE')) div 2")


def terms(text: str) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order and duplicates."""
    return expr(
        f"regexp_extract_all(lower({text}), {quote_sql_string(TERM_PATTERN)}, 0)"
    )
