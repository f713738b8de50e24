"""Test the row hashing, name normalization, measure and date helpers."""

import hashlib
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql.functions import col, count_distinct

from tellerlake.functions import measures, names
from tellerlake.functions.hashing import row_hash, strict_row_hash
from tellerlake.model.dates import date_range, month_before
from tests.support import evaluate, create_df, june, rows_of

FILE_NAMES = {
    "accounts_20260618.parquet": ("accounts", june(18)),
    "a_20260101_20260618.parquet": ("a_20260101", june(18)),
    "é_20260618.parquet": ("é", june(18)),
    "_20260618.parquet": (None, None),
    "accounts20260618.parquet": (None, None),
    "accounts_20260631.parquet": (None, None),
    "accounts_2026061.parquet": (None, None),
    "accounts_20260618.PARQUET": (None, None),
    "accounts_20260618.parquet\n": (None, None),
    "": (None, None),
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_row_hash_skips_nulls_but_not_empty_strings(spark):
    df = create_df(
        spark,
        "a string, b date, c decimal(18,2)",
        [("é", june(1), Decimal(5)), ("", None, Decimal(0)), ()],
    )
    assert rows_of(df.select(row_hash(df.columns))) == [
        (md5("é,2026-06-01,5.00"),),
        (md5(",0.00"),),
        (md5(""),),
    ]


def test_only_strict_hash_detects_values_shifted_between_columns(spark):
    df = create_df(
        spark, "a string, b string", [("x,y", None), (None, "x,y"), ("x", "y")]
    )
    distinct_counts = [
        count_distinct(hash_fn(df.columns)) for hash_fn in (row_hash, strict_row_hash)
    ]
    assert rows_of(df.agg(*distinct_counts)) == [(1, 3)]


def test_canonical_ids_are_zero_padded_without_truncation(spark):
    cases = {
        " acc7 ": "ACC000000007",
        "ACC000": "ACC000000000",
        "ACC0012345678901": "ACC12345678901",
        "ACC": None,
        "ACC7\n": None,
        "EXT-7": None,
    }
    assert evaluate(spark, partial(names.canonical_id, "ACC"), "string", cases) == list(
        cases.values()
    )


def test_unqualified_strips_only_layer_prefix(spark):
    assert evaluate(
        spark, names.unqualified, "string", ["silver.a.b", "a", "silver."]
    ) == ["a.b", "a", ""]


def test_quotient_rounds_correctly_for_large_counts(spark):
    cases = {
        (Decimal("0.03"), 2): Decimal("0.02"),
        (Decimal("-0.03"), 2): Decimal("-0.02"),
        (Decimal("4999999999.99"), 10**12): Decimal("0.00"),
        (Decimal("5000000000.00"), 10**12): Decimal("0.01"),
        (Decimal(1), 0): None,
        (None, 3): None,
    }
    df = create_df(spark, "total decimal(28,2), n bigint", cases)
    assert rows_of(df.select(measures.quotient(col("total"), col("n")))) == [
        (mean,) for mean in cases.values()
    ]


def test_null_matches_no_label_condition(spark):
    def build_conditions(value):
        return {"large": value > 10, "positive": value > 0}

    values = [11, 1, 0, None]
    first_labels = evaluate(
        spark,
        lambda value: measures.first_matching_label(build_conditions(value), "other"),
        "int",
        values,
    )
    all_labels = evaluate(
        spark,
        lambda value: measures.all_matching_labels(build_conditions(value)),
        "int",
        values,
    )
    assert first_labels == ["large", "positive", "other", "other"]
    assert all_labels == [("large", "positive"), ("positive",), (), ()]


def test_date_helpers_handle_month_boundaries():
    assert month_before(date(2024, 3, 31)) == date(2024, 2, 29)
    assert month_before(date(2026, 1, 15)) == date(2025, 12, 15)
    assert date_range(date(2026, 5, 31), june(1)) == [date(2026, 5, 31), june(1)]
    assert date_range(june(2), june(1)) == []
