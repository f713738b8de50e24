"""Column expressions for file names, table names and ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    instr,
    left,
    length,
    lit,
    lpad,
    regexp_extract,
    substr,
    when,
)

from tellerlake.functions.parsing import format_compact_date, parse_compact_date

# Landing files are named <table>_<yyyyMMdd>.parquet.
FILE_EXTENSION = ".parquet"
_FILE_SUFFIX_LENGTH = len("_yyyyMMdd" + FILE_EXTENSION)

ID_DIGITS = 9


def build_file_name(table: str, batch_date: Column) -> Column:
    """Build the landing file name for a table and batch date."""
    return concat(
        lit(f"{table}_"), format_compact_date(batch_date), lit(FILE_EXTENSION)
    )


def file_date(filename: Column) -> Column:
    """Extract the date from a landing file name, or null if the name is malformed."""
    has_table_prefix = (length(filename) > _FILE_SUFFIX_LENGTH) & (
        filename.substr(-_FILE_SUFFIX_LENGTH, 1) == "_"
    )
    return when(
        has_table_prefix & filename.endswith(FILE_EXTENSION),
        parse_compact_date(filename.substr(1 - _FILE_SUFFIX_LENGTH, 8)),
    )


def extract_table_name(filename: Column) -> Column:
    """Extract the table name from a landing file name, or null if the name is malformed."""
    return when(
        file_date(filename).isNotNull(),
        left(filename, length(filename) - _FILE_SUFFIX_LENGTH),
    )


def unqualified(name: Column) -> Column:
    """Strip the layer prefix (up to and including the first dot) from a table name, if present."""
    return substr(name, instr(name, ".") + 1)


def format_padded_id(prefix: str, digits: Column) -> Column:
    """Zero-pad the number to nine digits and prepend the prefix. Longer numbers are not truncated."""
    return concat(
        lit(prefix), lpad(digits, greatest(length(digits), lit(ID_DIGITS)), "0")
    )


def canonical_id(prefix: str, text: Column) -> Column:
    """Normalize an id to its padded form, ignoring case, leading zeros and surrounding spaces. Invalid ids become null."""
    digits = regexp_extract(text, rf"\A *(?i:{prefix})0*(0|[1-9][0-9]*) *\z", 1)
    return when(digits != "", format_padded_id(prefix, digits))
