"""Integrity checks and repair for SCD Type 2 tables, such as those migrated from another system."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    struct,
    when,
)

from tellerlake.functions.measures import first_matching_label
from tellerlake.operators import scd2
from tellerlake.operators.ranking import first_per_key


def _has_valid_interval() -> Column:
    return coalesce(col("rec_start") <= col("rec_end"), lit(False))


def audit_history(history: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count versions, active rows, invalid intervals, overlaps and gaps per key, and flag keys that pass all checks.

    Rows are pre-aggregated by start date, so each key's window has only one row per date. When several valid
    rows share a start date, all but the first count as overlaps.
    """
    is_valid = _has_valid_interval()
    start_date_stats = history.groupBy(*key_cols, "rec_start").agg(
        count("*").alias("rows"),
        count_if("is_active").alias("active"),
        count_if(is_valid).alias("valid"),
        F.max(when(is_valid, col("rec_end"))).alias("reach"),
    )
    previous_max_end = F.max("reach").over(
        scd2.version_window(key_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_count = col("valid")
    days_since_end = col("days_after")
    violation_count = col("invalid_count") + col("overlap_count") + col("gap_count")
    return (
        start_date_stats.withColumn(
            "days_after", when(valid_count > 0, datediff("rec_start", previous_max_end))
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("rows").alias("version_count"),
            F.sum("active").alias("active_count"),
            F.sum(col("rows") - valid_count).alias("invalid_count"),
            (
                F.sum(valid_count)
                - count_if(valid_count > 0)
                + count_if(days_since_end <= 0)
            ).alias("overlap_count"),
            count_if(days_since_end > 1).alias("gap_count"),
        )
        .withColumn("is_sound", (col("active_count") == 1) & (violation_count == 0))
    )


@dataclass(frozen=True)
class RepairResult:
    """The repaired ``history`` and the distinct ``discarded`` rows, each with a ``copies`` count and a ``reason``."""

    history: DataFrame
    discarded: DataFrame


def repair_history(
    history: DataFrame, key_cols: Sequence[str], attributes: Sequence[str]
) -> RepairResult:
    """Keep one valid row per key and start date, collapse consecutive unchanged versions, and close all gaps.

    Ties on start date are broken by ``rec_end``, then by ``attributes``, all in descending order.
    The repair is idempotent.
    """
    all_attributes_null = coalesce(
        *[col(name).cast("string") for name in attributes]
    ).isNull()
    valid_df = history.filter(_has_valid_interval() & ~all_attributes_null).withColumn(
        "original", struct(*history.columns)
    )
    deduplicated_df = first_per_key(
        valid_df,
        [*key_cols, "rec_start"],
        [desc(name) for name in ("rec_end", *attributes)],
    )
    repaired_df = scd2.build_version_chain(
        deduplicated_df,
        scd2.Scd2Spec(tuple(key_cols), tuple(attributes), scd2.ChangeDetection.VALUES),
    )

    reason = first_matching_label(
        {"bad_interval": ~_has_valid_interval(), "no_attributes": all_attributes_null},
        otherwise="redundant",
    )
    discarded_df = (
        history.withColumn("copies", lit(1))
        .unionByName(repaired_df.select("original.*", lit(-1).alias("copies")))
        .groupBy(*history.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn("reason", reason)
    )
    return RepairResult(repaired_df.select(*history.columns), discarded_df)
