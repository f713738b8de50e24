"""Strict parsers for raw values. Input that does not exactly match the expected format becomes null.

Results are independent of the session's time zone, ANSI mode and parser settings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    replace,
    rint,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

MONEY_TYPE = DecimalType(18, 2)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _to_iso_date_string(digits: Column) -> Column:
    return concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2))


def _parse_utc_timestamp(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a date in ``yyyyMMdd`` or ``yyyy-MM-dd`` format."""
    iso_date = when(octet_length(text) == 8, _to_iso_date_string(text)).otherwise(text)
    return when(
        _is_full_match(text, _YEAR_PATTERN + "(?:[0-9]{4}|-[0-9]{2}-[0-9]{2})"),
        iso_date,
    ).try_cast("date")


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, the format used in file and directory names."""
    return when(
        _is_full_match(text, _YEAR_PATTERN + "[0-9]{4}"), _to_iso_date_string(text)
    ).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return _parse_utc_timestamp(
        when(
            _is_full_match(
                text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
            ),
            text,
        )
    )


def parse_log_time(text: Column) -> Column:
    """Parse a load log timestamp (``yyyyMMdd_HHmmss``) as UTC."""
    time_str = concat_ws(
        ":", text.substr(10, 2), text.substr(12, 2), text.substr(14, 2)
    )
    timestamp_str = concat_ws(" ", _to_iso_date_string(text), time_str)
    return _parse_utc_timestamp(
        when(_is_full_match(text, _YEAR_PATTERN + "[0-9]{4}_[0-9]{6}"), timestamp_str)
    )


def parse_count(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint."""
    return when(_is_full_match(text, "-?[0-9]+"), text).try_cast("bigint")


def parse_money(number: Column) -> Column:
    """Cast a double to a two-place decimal, rounding half away from zero. NaN, infinities and overflows become null."""
    return number.try_cast(MONEY_TYPE)


def parse_stored_value(text: Column, data_type: DataType) -> Column:
    """Cast a value stored as a string to ``data_type``, regardless of its original scalar type.

    For example, ``10.0`` parses as the integer 10, and a date can be parsed from a timestamp or ``yyyyMMdd``.
    """
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        number = text.try_cast("double")
        return coalesce(
            value,
            when((number == rint(number)) & (number < 2.0**63), number).try_cast(
                data_type
            ),
        )
    if isinstance(data_type, DateType):
        return when(text.startswith(value.cast("string")), value).otherwise(
            parse_compact_date(text)
        )
    return value


def equals_ignore_case(text: Column, word: str) -> Column:
    """Check whether ``text`` equals the ASCII ``word``, ignoring case."""
    return _is_full_match(text, f"(?i:{word})")


def format_compact_date(date_col: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(date_col.cast("string"), lit("-"), lit(""))


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_col.cast("string").substr(1, 7)


def utc_date(moment: Column) -> Column:
    """Extract the UTC date from a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(moment: Column) -> Column:
    """Extract the UTC hour from a timestamp."""
    return floor(pmod(unix_seconds(moment), SECONDS_PER_DAY) / SECONDS_PER_HOUR)
