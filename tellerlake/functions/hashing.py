"""Row hashes for change detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

# Control characters used as the field separator and null sentinel in the strict hash.
STRICT_SEPARATOR = "\x1f"
STRICT_NULL = "\x01"


def row_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 of the columns cast to strings and joined with commas, skipping nulls.

    This is the hash stored in history tables. It does not detect a value moving into an adjacent null column.
    """
    return md5(concat_ws(",", *[col(name).cast("string") for name in columns]))


def strict_row_hash(columns: Sequence[str]) -> Column:
    """Return a null-safe MD5 of the columns cast to strings, preserving each value's position."""
    string_cols = [
        coalesce(col(name).cast("string"), lit(STRICT_NULL)) for name in columns
    ]
    return md5(concat_ws(STRICT_SEPARATOR, *string_cols))
