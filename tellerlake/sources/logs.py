"""The warehouse's operational metadata: run log, file status log and watermarks.

All three are append-only event tables, so concurrent jobs need no locks and recorded events survive a crash.
``tellerlake.operations.logs`` aggregates the events into one row per run or load.
"""

import logging
import threading
import time
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from tellerlake.functions.parsing import parse_date
from tellerlake.model.dates import ONE_DAY
from tellerlake.model.types import BIGINT, DATE, TEXT, schema_of
from tellerlake.operators.constraints import conform_to_schema
from tellerlake.sources.filesystem import HadoopFileSystem
from tellerlake.sources.frames import to_arrow_table, create_empty_df, create_small_df

SUCCESS = "success"
FAILED = "failed"
IN_PROGRESS = "In-Progress"

LANDING, BRONZE, SILVER = WATERMARKED_LAYERS = ("raw_data", "bronze", "silver")
GOLD = "gold"

_logger = logging.getLogger(__name__)

_event_id_lock = threading.Lock()
_last_event_id = 0


def _next_event_id() -> int:
    """Return a nanosecond timestamp that is strictly increasing within this process."""
    global _last_event_id
    with _event_id_lock:
        _last_event_id = max(_last_event_id + 1, time.time_ns())
        return _last_event_id


class EventLog:
    """An append-only Parquet event log, ordered by ``event_id``."""

    schema: StructType

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)

    def create(self) -> None:
        """Create an empty log if it does not exist."""
        if not self._files.exists(self.path):
            self._record([])

    def events(self) -> DataFrame:
        if not self._files.exists(self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def import_events(self, events_df: DataFrame) -> None:
        """Append externally recorded events, preserving their IDs."""
        conform_to_schema(events_df, self.schema).write.mode("append").parquet(
            self.path
        )

    def _record(
        self, events: Iterable[Mapping[str, object]], name: str | None = None
    ) -> None:
        """Append a few events as one file from the driver. No Spark job runs, so this works if the cluster fails."""
        now = f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}"
        rows = [
            {"event_id": _next_event_id(), "event_time": now, **event}
            for event in events
        ]
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table(rows, self.schema), buffer)
        path = f"{self.path}/{name or f'events-{uuid.uuid4().hex}'}.parquet"
        self._files.write_new(path, buffer.getvalue().to_pybytes())

    def _record_next(self, topic: str, event: Mapping[str, object]) -> None:
        """Append to ``topic``, ordered by sequence number rather than time. On a conflict, the second writer fails."""
        latest_path = self._files.last_match(f"{self.path}/{topic}-*.parquet")
        sequence_number = (
            int(latest_path.removesuffix(".parquet").rpartition("-")[2]) + 1
            if latest_path
            else 1
        )
        self._record([event], f"{topic}-{sequence_number:010d}")

    def _last_recorded(self, topic: str) -> dict[str, object]:
        """Return the latest event for ``topic``, or an empty dict if there is none."""
        path = self._files.last_match(f"{self.path}/{topic}-*.parquet")
        return (
            pq.ParquetFile(pa.BufferReader(self._files.read(path)))
            .read()
            .to_pylist()[-1]
            if path
            else {}
        )


@dataclass(frozen=True)
class RunStep:
    """A step of a run that processes one table. Its start and end events share these identifying fields."""

    run_id: str
    layer: str
    table: str
    day: date | None = None
    filename: str | None = None

    def as_event(self, event_type: str) -> dict[str, str | None]:
        day = self.day.isoformat() if self.day else None
        return {
            "event_type": event_type,
            "run_id": self.run_id,
            "schema_name": self.layer,
            "object_name": self.table,
            "start_date": day,
            "end_date": day,
            "filename": self.filename,
        }


@dataclass
class Outcome:
    """A step's final status and row counts."""

    inserted: int = 0
    updated: int = 0
    status: str = SUCCESS

    @classmethod
    def failure(cls) -> "Outcome":
        return cls(inserted=-1, status=FAILED)


class RunLog(EventLog):
    """Log of start and end events for every run step."""

    schema = schema_of(
        event_id=BIGINT,
        event_type=TEXT,
        run_id=TEXT,
        event_time=TEXT,
        schema_name=TEXT,
        object_name=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        filename=TEXT,
        inserted_records=TEXT,
        updated_records=TEXT,
        comments=TEXT,
    )

    def start(self, steps: Iterable[RunStep]) -> None:
        self._record(step.as_event("start") for step in steps)

    def end(self, outcomes: Mapping[RunStep, Outcome]) -> None:
        self._record(
            {
                **step.as_event("end"),
                "inserted_records": str(outcome.inserted),
                "updated_records": str(outcome.updated),
                "comments": outcome.status,
            }
            for step, outcome in outcomes.items()
        )
        for step, outcome in outcomes.items():
            counts = f"{outcome.inserted} inserted, {outcome.updated} updated"
            _logger.info(
                "%s %s: %s, %s",
                step.layer,
                step.filename or step.table,
                outcome.status,
                counts,
            )

    @contextmanager
    def logged(self, step: RunStep) -> Iterator[Outcome]:
        """Log the block as ``step``, with the row counts it sets. Exceptions are logged as failures and re-raised."""
        self.start([step])
        outcome = Outcome()
        try:
            yield outcome
        except Exception:
            self.end({step: Outcome.failure()})
            raise
        self.end({step: outcome})

    def merged_tables(self, day: date, tables: Collection[str]) -> set[str]:
        """Return the ``tables`` whose silver merge for ``day`` succeeded after that day's latest bronze load."""
        return {
            table
            for table, _ in self._last_reached(SILVER, day, day)
            if table in tables
        }

    def unmerged_days(self, first: date, last: date) -> dict[str, list[date]]:
        """Return, per table, the dates in the range whose latest bronze load has not been merged into silver."""
        unmerged: dict[str, list[date]] = {}
        for table, day in self._last_reached(BRONZE, first, last):
            unmerged.setdefault(table, []).append(date.fromisoformat(day))
        return unmerged

    def _last_reached(self, layer: str, first: date, last: date) -> list[Row]:
        successful_df = self.events().filter(
            (col("comments") == SUCCESS)
            & col("end_date").between(first.isoformat(), last.isoformat())
            & col("schema_name").isin(BRONZE, SILVER)
        )
        latest_df = successful_df.groupBy("object_name", "end_date").agg(
            max_by("schema_name", "event_id").alias("layer")
        )
        return sorted(latest_df.filter(col("layer") == layer).drop("layer").collect())


class FileLog(EventLog):
    """Log of every attempt to load a landing file."""

    schema = schema_of(
        event_id=BIGINT,
        event_type=TEXT,
        run_id=TEXT,
        event_time=TEXT,
        filename=TEXT,
        status=TEXT,
    )

    def insert(self, run_id: str, filenames: Iterable[str]) -> None:
        """Record that the run has started loading the files, marking them In-Progress."""
        self._record(
            {"event_type": "insert", "run_id": run_id, "filename": name}
            for name in filenames
        )

    def update(self, run_id: str, statuses: Mapping[str, str]) -> None:
        """Record each file's final load status for the run."""
        self._record(
            {
                "event_type": "update",
                "run_id": run_id,
                "filename": name,
                "status": status,
            }
            for name, status in statuses.items()
        )

    def not_loaded(self, filenames: Sequence[str]) -> set[str]:
        """Return the ``filenames`` that no run has loaded successfully."""
        filenames_df = create_small_df(
            self.spark,
            [{"filename": name} for name in filenames],
            schema_of(filename=TEXT),
        )
        pending_df = filenames_df.join(
            self.events().filter(col("status") == SUCCESS), "filename", "left_anti"
        )
        return {name for (name,) in pending_df.collect()}


class WatermarkStore(EventLog):
    """Stores each layer's watermark, the next date to process. A layer's latest event holds its current value."""

    schema = schema_of(event_id=BIGINT, event_time=TEXT, layer_name=TEXT, run_date=DATE)

    def watermark(self, layer: str) -> date | None:
        """Return the layer's next date to process, or None if it has no watermark yet."""
        return self._last_recorded(topic=layer).get("run_date")

    def move(self, watermarks: Mapping[str, date]) -> None:
        """Set the given layers' watermarks, forwards or backwards."""
        for layer, day in watermarks.items():
            self._record_next(layer, {"layer_name": layer, "run_date": day})

    def seed(self, day: date) -> None:
        """Initialize any missing layer watermarks to ``day``."""
        self.move(
            {
                layer: day
                for layer in WATERMARKED_LAYERS
                if self.watermark(layer) is None
            }
        )

    def advance(self, layer: str, completed_date: date) -> None:
        """Advance the watermark past ``completed_date``, unless that would skip a day or move it backwards."""
        if self.watermark(layer) in (None, completed_date):
            self.move({layer: completed_date + ONE_DAY})

    def import_watermarks(self, control_df: DataFrame) -> None:
        """Import each layer's earliest parseable ``run_date`` from a control table of date strings."""
        dates_df = control_df.select(
            "layer_name", parse_date(col("run_date")).alias("day")
        ).dropna()
        earliest_df = (
            dates_df.filter(col("layer_name").isin(*WATERMARKED_LAYERS))
            .groupBy("layer_name")
            .agg(F.min("day"))
        )
        self.move(dict(earliest_df.collect()))
