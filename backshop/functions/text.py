"""String and array helpers. Comparisons are exact, and whitespace is any character up to U+0020."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_like,
    replace,
    sha2,
    sort_array,
    when,
)

# HTML special characters and their entities. The ampersand must be replaced first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def is_blank(text: Column | str) -> Column:
    """Return true if the string is null, empty or only whitespace. Never returns null."""
    return ~regexp_like(text, lit(r"[^\x00-\x20]")).eqNullSafe(True)


def null_if_blank(column_name: str) -> Column:
    """Replace blank strings with null."""
    return when(~is_blank(column_name), col(column_name))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(text, r"(?s)[^\x00-\x20](.*[^\x00-\x20])?", 0)


def is_email(text: Column | str) -> Column:
    """Return true if the string has exactly one @, text on both sides and no whitespace. Never returns null."""
    return regexp_like(text, lit(r"\A[^@\x00-\x20]+@[^@\x00-\x20]+\z")).eqNullSafe(True)


def to_sorted_set(items: Column | str) -> Column:
    """Normalize an array by dropping nulls, deduplicating and sorting."""
    return sort_array(array_distinct(array_compact(items)))


def format_set(items: Column | str) -> Column:
    """Format an array's distinct elements as a sorted, comma-separated string."""
    return array_join(to_sorted_set(items), ",")


def length_or_zero(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))


def sha256(value: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of a binary value or UTF-8 string."""
    return sha2(value, 256)


def escape_html(text: Column | str) -> Column:
    """Escape a string for use in HTML content and attribute values."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
