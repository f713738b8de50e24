"""Track load durations and stuck loads from the stream of file status events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds, when

from tellerlake.functions.measures import first_matching_label
from tellerlake.functions.names import file_date
from tellerlake.functions.parsing import parse_log_time
from tellerlake.model.types import BIGINT, TEXT, schema_of
from tellerlake.operations.logs import is_event_type
from tellerlake.sources.layout import Layout
from tellerlake.sources.tables import Table
from tellerlake.streaming.runner import run_available_now

_KEY = ["run_id", "filename"]
_EVENT_SCHEMA = schema_of(event_id=BIGINT, event_time=TEXT, status=TEXT)


def _get_first_and_last_events(events_df: DataFrame) -> DataFrame:
    first_insert = F.min("first_insert").alias("first_insert")
    last_update = F.max("last_update").alias("last_update")
    return events_df.groupBy(*_KEY).agg(first_insert, last_update)


class LoadAttemptTracker:
    """Stores the first insert and last update event per run and file in ``calls``, regardless of arrival order.

    The streaming query is stateless. The table is partitioned by the date in the filename, so each batch reads and
    rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schema_of(
            run_id=TEXT,
            filename=TEXT,
            first_insert=_EVENT_SCHEMA,
            last_update=_EVENT_SCHEMA,
        )
        self.calls = Table(
            spark,
            path,
            schema,
            _KEY,
            Layout({"day": file_date(col("filename")).cast(TEXT)}),
        )

    def run(self, events_df: DataFrame) -> None:
        insert, update = (
            when(is_event_type(event_type), struct(*_EVENT_SCHEMA.names))
            for event_type in ("insert", "update")
        )
        filtered_df = events_df.filter(
            is_event_type("insert") | is_event_type("update")
        )
        attempt_events_df = filtered_df.select(
            *_KEY, insert.alias("first_insert"), update.alias("last_update")
        )
        run_available_now(
            attempt_events_df, f"{self.calls.path}/_checkpoint", self._apply
        )

    def attempts(self) -> DataFrame:
        """Return each attempt's timings and ``state``: 'ended', 'open' (no update) or 'orphan' (no insert)."""
        state_conditions = {
            "open": col("last_update").isNull(),
            "orphan": col("first_insert").isNull(),
        }
        attempts_df = self.calls.read().select(
            *_KEY,
            first_matching_label(state_conditions, otherwise="ended").alias("state"),
            parse_log_time(col("first_insert.event_time")).alias("started_at"),
            parse_log_time(col("last_update.event_time")).alias("ended_at"),
            col("last_update.status").alias("last_status"),
        )
        return attempts_df.withColumn(
            "duration_seconds", unix_seconds("ended_at") - unix_seconds("started_at")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.calls.fold_in(
            _get_first_and_last_events(batch_df),
            lambda existing_df, new_df: _get_first_and_last_events(
                existing_df.union(new_df)
            ),
            batch_id,
        )
