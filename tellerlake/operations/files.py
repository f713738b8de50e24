"""Reports built from the landing area's file listing and the file status events."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
)

from tellerlake.functions.measures import first_matching_label, zero_if_null
from tellerlake.functions.names import file_date, extract_table_name
from tellerlake.functions.parsing import format_compact_date, parse_compact_date
from tellerlake.model.dates import ONE_DAY
from tellerlake.operators.joins import lookup_join
from tellerlake.sources.logs import FAILED, SUCCESS


def _with_parsed_filename(listing: DataFrame) -> DataFrame:
    filename = col("filename")
    return listing.withColumns(
        {"table_name": extract_table_name(filename), "file_date": file_date(filename)}
    )


def classify_files(listing: DataFrame) -> DataFrame:
    """Return each file's table, dates and ``verdict``: 'ok' or the first validation check it fails."""
    failure_conditions = {
        "bad_name": col("file_date").isNull(),
        "bad_folder": col("folder_date").isNull(),
        "misplaced": col("file_date") != col("folder_date"),
        "empty": col("size_bytes") <= 0,
    }
    return (
        _with_parsed_filename(listing)
        .withColumn("folder_date", parse_compact_date(col("folder")))
        .select(
            "file_path",
            "table_name",
            "file_date",
            "folder_date",
            first_matching_label(failure_conditions, "ok").alias("verdict"),
        )
    )


def find_unloaded_files(listing: DataFrame, file_events: DataFrame) -> DataFrame:
    """Return the files that were never loaded successfully, with their total and failed attempt counts."""
    status = col("status")
    attempt_counts = (
        file_events.groupBy("filename", "run_id")
        .agg(
            bool_or(status == SUCCESS).alias("succeeded"),
            bool_or(status == FAILED).alias("failed"),
        )
        .groupBy("filename")
        .agg(
            count("*").alias("tries"),
            count_if("failed").alias("failures"),
            count_if("succeeded").alias("loads"),
        )
    )
    return (
        lookup_join(listing, attempt_counts, ["filename"])
        .filter(zero_if_null("loads") == 0)
        .select(
            "file_path",
            "filename",
            "size_bytes",
            zero_if_null("tries").alias("attempts"),
            zero_if_null("failures").alias("failed_attempts"),
        )
    )


def table_watermarks(listing: DataFrame, file_events: DataFrame) -> DataFrame:
    """Return each table's watermark: the earliest date, from its first file on, with a missing or unloaded file."""
    loaded_files = (
        file_events.filter(col("status") == SUCCESS)
        .groupBy("filename")
        .agg(lit(True).alias("is_done"))
    )
    parsed_files = _with_parsed_filename(listing.select("filename").distinct()).dropna()
    table_window = Window.partitionBy("table_name").orderBy("file_date")
    # Loads are contiguous up to a file if and only if the running count of loaded files equals the days elapsed.
    days_elapsed = datediff("file_date", F.min("file_date").over(table_window)) + 1
    return (
        parsed_files.join(loaded_files, "filename", "left")
        .withColumn("is_unbroken", count("is_done").over(table_window) == days_elapsed)
        .groupBy("table_name")
        .agg(
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
            count_if(col("is_done").isNull()).alias("pending_files"),
            date_add(F.min("file_date"), count_if("is_unbroken").cast("int")).alias(
                "next_run_date"
            ),
        )
        .withColumn("next_folder", format_compact_date(col("next_run_date")))
    )


def find_delivery_gaps(
    listing: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each listed table's date ranges with no file, from ``start_date`` through ``end_date``."""
    lower_bound = lit(start_date - ONE_DAY)
    upper_bound = lit(end_date + ONE_DAY)
    # Add a sentinel date just past the range for every table, so that a trailing gap also falls between two dates.
    dates_with_sentinel = array(
        least(greatest("file_date", lower_bound), upper_bound), upper_bound
    )
    previous_date = coalesce(
        lag("day").over(Window.partitionBy("table_name").orderBy("day")), lower_bound
    )
    return (
        _with_parsed_filename(listing)
        .filter(col("file_date").isNotNull())
        .select("table_name", explode(dates_with_sentinel).alias("day"))
        .distinct()
        .select(
            "table_name",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
        )
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("missing_days") > 0)
    )
