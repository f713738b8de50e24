"""Running totals, trailing windows and point-in-time joins match pure-Python reference implementations."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tellerlake.operators.joins import point_in_time_join
from tellerlake.operators.scd2 import OPEN_END_DATE
from tellerlake.operators.series import running_total, trailing_totals
from tests.support import assert_same_rows, configured, create_df, june

keys = st.sampled_from(["hot", "hot", "hot", "a", "z", ""])
amounts = st.none() | st.integers(-500, 500).map(lambda cents: Decimal(cents) / 100)
days = st.dates(june(1), june(20))


@given(st.lists(st.tuples(keys, amounts), min_size=150))
def test_running_total_accumulates_across_partitions(spark, entries):
    rows = [(key, position, amount) for position, (key, amount) in enumerate(entries)]
    expected = [
        (
            *row,
            sum(amount or 0 for key, amount in entries[: row[1] + 1] if key == row[0]),
        )
        for row in rows
    ]
    df = create_df(spark, "key string, place int, amount decimal(18,2)", rows)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            running_total(df, "key", ["place"], "amount", "total"), expected
        )


@given(
    st.lists(st.tuples(keys, days, amounts, st.none() | keys), min_size=80),
    st.integers(1, 6),
)
def test_trailing_totals_count_distinct_counterparties_per_window(
    spark, rows, window_days
):
    expected = []
    for key, window_end in {row[:2] for row in rows}:
        window_rows = [
            row
            for row in rows
            if row[0] == key and 0 <= (window_end - row[1]).days < window_days
        ]
        counterparties = {row[3] for row in window_rows} - {None}
        expected.append(
            (
                key,
                window_end,
                len(window_rows),
                sum(row[2] or 0 for row in window_rows),
                len(counterparties),
            )
        )
    df = create_df(
        spark, "key string, day date, amount decimal(18,2), partner string", rows
    )
    assert_same_rows(
        trailing_totals(df, "key", "day", "amount", "partner", window_days), expected
    )


@pytest.mark.parametrize(
    "horizon", [date(2020, 1, 1), date(2026, 3, 1), date(2030, 1, 1)]
)
def test_point_in_time_join_is_independent_of_horizon(spark, horizon):
    versions = [
        ("a", 1, date(2026, 1, 1), date(2026, 1, 1)),
        ("a", 2, date(2026, 1, 2), date(2026, 4, 9)),
        ("a", 3, date(2026, 5, 1), OPEN_END_DATE),
    ]
    fact_dates = [date(2025, 12, 30) + timedelta(days=offset) for offset in range(130)]
    facts = [
        (key, day)
        for key in ("a", "unknown", None)
        for day in (*fact_dates, OPEN_END_DATE, None)
    ]

    def get_version_as_of(key, day):
        return next(
            (
                version
                for version_key, version, start, end in versions
                if version_key == key and start <= day <= end
            ),
            None,
        )

    history_df = create_df(
        spark, "key string, number int, rec_start date, rec_end date", versions
    )
    joined_df = point_in_time_join(
        create_df(spark, "key string, day date", facts),
        history_df,
        ["key"],
        "day",
        horizon,
    )
    assert_same_rows(
        joined_df,
        [(key, day, day and get_version_as_of(key, day)) for key, day in facts],
    )
