"""Test that raw values are parsed strictly and independently of the session configuration."""

import math
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tellerlake.functions import parsing
from tests.archives import (
    AMOUNTS,
    BAD_DATE_TEXTS,
    BAD_TIME_TEXTS,
    DATE_TEXTS,
    EDGE_CASE_AMOUNTS,
)
from tests.support import configured, evaluate

NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
}


@pytest.fixture(params=[{}, NON_DEFAULT_SESSION_CONF], ids=["usual", "unusual"])
def session(spark, request):
    with configured(spark, request.param):
        yield spark


def generate_corrupted_strings(text: str) -> list[str]:
    """Return variants of ``text`` with one character deleted, replaced or inserted, covering every position."""
    replacements = ["", "0", "9", "-", "+", " ", "T", ":", "\n", "٣"]
    positions = range(len(text) + 1)
    return [
        text[:pos] + char + text[pos + skip :]
        for pos in positions
        for char in replacements
        for skip in (0, 1)
    ]


def parse_datetime_strictly(text: str | None, fmt: str) -> datetime | None:
    """Parse ``text``, requiring one ASCII digit per letter in ``fmt``. Return None if it is invalid."""
    pattern = re.sub(r"([A-Za-z])\1+", lambda field: f"([0-9]{{{len(field[0])}}})", fmt)
    match = re.fullmatch(pattern, text or "")
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def test_date_parsing_accepts_only_compact_and_iso_formats(session):
    inputs = [
        *DATE_TEXTS,
        *BAD_DATE_TEXTS,
        *generate_corrupted_strings("20240229"),
        *generate_corrupted_strings("2024-02-29"),
        "00010101",
        "99991231",
    ]
    expected_compact = [parse_datetime_strictly(text, "yyyyMMdd") for text in inputs]
    expected = [
        dt or parse_datetime_strictly(text, "yyyy-MM-dd")
        for dt, text in zip(expected_compact, inputs)
    ]
    assert evaluate(session, parsing.parse_date, "string", inputs) == [
        dt and dt.date() for dt in expected
    ]
    assert evaluate(session, parsing.parse_compact_date, "string", inputs) == [
        dt and dt.date() for dt in expected_compact
    ]


def test_parse_timestamp_uses_utc(session):
    new_york_dst_gap = "2026-03-08 02:30:00"
    inputs = [
        new_york_dst_gap,
        "1969-12-31 23:59:59",
        *BAD_TIME_TEXTS,
        *generate_corrupted_strings("2026-06-18 23:59:59"),
    ]
    expected = [parse_datetime_strictly(text, "yyyy-MM-dd HH:mm:ss") for text in inputs]
    assert evaluate(session, parsing.parse_timestamp, "string", inputs) == expected


def test_parse_log_time_uses_utc(session):
    inputs = [None, "None", *generate_corrupted_strings("20260618_235959")]
    expected = [parse_datetime_strictly(text, "yyyyMMdd_HHmmss") for text in inputs]
    assert evaluate(session, parsing.parse_log_time, "string", inputs) == expected


def test_parse_count_accepts_only_digits_with_optional_minus(session):
    cases = {
        "007": 7,
        "-1": -1,
        "+3": None,
        " 4": None,
        "1.0": None,
        "": None,
        "9" * 20: None,
    }
    assert evaluate(session, parsing.parse_count, "string", cases) == list(
        cases.values()
    )


def test_date_and_hour_are_extracted_in_utc(session):
    timestamps = [
        datetime(2026, 6, 19, 0, 0, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
    ]
    assert evaluate(session, parsing.utc_date, "timestamp", timestamps) == [
        date(2026, 6, 19),
        date(1969, 12, 31),
    ]
    assert evaluate(session, parsing.utc_hour, "timestamp", timestamps) == [0, 23]


@given(
    st.lists(
        st.floats()
        | st.integers(-(10**9), 10**9).map(lambda thousandths: thousandths / 1000),
        min_size=200,
    )
)
def test_parse_money_rounds_half_away_from_zero(spark, numbers):
    def round_to_cents(number: float | None) -> Decimal | None:
        if number is None or not math.isfinite(number) or abs(number) >= 1e16:
            return None
        return Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    numbers = [*AMOUNTS, *EDGE_CASE_AMOUNTS, *numbers]
    assert evaluate(spark, parsing.parse_money, "double", numbers) == list(
        map(round_to_cents, numbers)
    )
