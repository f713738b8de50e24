"""Query entry points for the operational reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.model.dates import FIRST_LOGGED_DATE, RUN_DATE
from tellerlake.operations import files, logs
from tellerlake.sources.archive import Archive
from tellerlake.sources.feed_source import open_source
from tellerlake.sources.tables import overwrite_table
from tellerlake.sources.warehouse import output_warehouse


def run_log(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Write and return the run log: one row per start event, joined to its matching end event."""
    runs = logs.build_run_log(open_source(spark, data_dir).run_events())
    return overwrite_table(runs, output_warehouse(spark, store_in).path("log", "runs"))


def file_status(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Write and return the file status table: one row per started load, with its latest status."""
    loads = logs.build_file_status(open_source(spark, data_dir).file_events())
    return overwrite_table(
        loads, output_warehouse(spark, store_in).path("log", "file_loads")
    )


def load_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes, inserted rows and durations by layer and day."""
    return logs.summarize_load_health(
        logs.build_run_log(open_source(spark, data_dir).run_events())
    )


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's table and date, and whether it can be loaded."""
    return files.classify_files(Archive(spark, data_dir).landing_listing())


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files that were never loaded successfully, across all dates."""
    archive = Archive(spark, data_dir)
    return files.find_unloaded_files(archive.landing_listing(), archive.file_events())


def feed_watermarks(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Write and return the date that each table's watermark can advance to."""
    archive = Archive(spark, data_dir)
    watermarks = files.table_watermarks(
        archive.landing_listing(), archive.file_events()
    )
    return overwrite_table(
        watermarks,
        output_warehouse(spark, store_in).path("control", "table_watermarks"),
    )


def missing_drops(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_LOGGED_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the date ranges in which a table's daily file was not delivered."""
    return files.find_delivery_gaps(
        Archive(spark, data_dir).landing_listing(), start_date, run_date
    )
