"""Build the run log and the file status table from their events.

An end event applies to every earlier start event with the same key, and a later end event overrides it. Only the
latest end event per key matters, so it is found by aggregation instead of a pairwise join of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_seconds, when

from tellerlake.functions.measures import zero_if_null
from tellerlake.functions.names import unqualified
from tellerlake.functions.parsing import (
    equals_ignore_case,
    parse_count,
    parse_log_time,
    utc_date,
)
from tellerlake.operators.joins import lookup_join
from tellerlake.operators.series import reaches_percentile
from tellerlake.sources.logs import FAILED, IN_PROGRESS, SUCCESS

# Placeholder strings that run log writers use for null values.
NULL_STRINGS = ("NULL", "None", "")

RUN_KEY = ("run_id", "schema_name", "object_name", "start_date", "end_date", "filename")


def is_event_type(event_type: str) -> Column:
    """Return whether an event has the given type, ignoring case."""
    return equals_ignore_case(col("event_type"), event_type)


def _with_end_event(
    events: DataFrame,
    key: Sequence[str],
    start_type: str,
    end_type: str,
    detail_cols: Sequence[str],
) -> DataFrame:
    """Return start events with a ``closed`` struct holding ``detail_cols`` of the key's latest subsequent end event."""
    latest_event = F.max(struct("event_id", *detail_cols)).alias("closed")
    end_events = events.filter(is_event_type(end_type)).groupBy(*key).agg(latest_event)
    is_after_start = col("closed.event_id") > col("event_id")
    return lookup_join(
        events.filter(is_event_type(start_type)),
        end_events,
        key,
        where=is_after_start,
        nulls_match=True,
    )


def build_run_log(events: DataFrame) -> DataFrame:
    """Return one row per start event, joined to its matching end event if there is one."""
    cleaned = events.replace(list(NULL_STRINGS), None).withColumn(
        "object_name", unqualified(col("object_name"))
    )
    detail_cols = ["event_time", "inserted_records", "updated_records", "comments"]
    return _with_end_event(cleaned, RUN_KEY, "start", "end", detail_cols).select(
        "event_id",
        "run_id",
        parse_log_time(col("event_time")).alias("run_start_time"),
        parse_log_time(col("closed.event_time")).alias("run_end_time"),
        "schema_name",
        "object_name",
        "start_date",
        "end_date",
        "filename",
        parse_count(col("closed.inserted_records")).alias("inserted_records"),
        parse_count(col("closed.updated_records")).alias("updated_records"),
        "closed.comments",
    )


def build_file_status(events: DataFrame) -> DataFrame:
    """Return one row per started load, with status In-Progress until an update event records its outcome."""
    status = when(col("closed").isNull(), IN_PROGRESS).otherwise(col("closed.status"))
    return _with_end_event(
        events, ["run_id", "filename"], "insert", "update", ["status"]
    ).select(
        "event_id",
        "run_id",
        "filename",
        parse_log_time(col("event_time")).alias("run_start_time"),
        status.alias("run_status"),
    )


def summarize_load_health(runs: DataFrame) -> DataFrame:
    """Summarize run outcomes, inserted rows and durations by layer and day. The median is exact."""
    group_cols = ["schema_name", "run_day"]
    elapsed = unix_seconds("run_end_time") - unix_seconds("run_start_time")
    succeeded = col("comments") == SUCCESS
    inserted = col("inserted_records")
    run_day = utc_date(col("run_start_time")).alias("run_day")
    histogram = runs.groupBy(
        "schema_name", run_day, when(elapsed >= 0, elapsed).alias("seconds")
    ).agg(
        count("*").alias("runs"),
        count_if(succeeded).alias("succeeded"),
        count_if(col("comments") == FAILED).alias("failed"),
        zero_if_null(F.sum(when(succeeded & (inserted > 0), inserted))).alias(
            "rows_inserted"
        ),
    )
    return (
        histogram.withColumn(
            "in_upper_half",
            reaches_percentile(group_cols, "seconds", "runs", percent=50),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("succeeded").alias("succeeded"),
            F.sum("failed").alias("failed"),
            (F.sum("runs") - F.sum("succeeded") - F.sum("failed")).alias("unfinished"),
            F.sum("rows_inserted").alias("rows_inserted"),
            F.min(when(col("in_upper_half"), col("seconds"))).alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
