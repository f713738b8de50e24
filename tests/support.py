"""Shared test helpers."""

import json
import math
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tellerlake.catalog import Query
from tellerlake.model.feeds import FEEDS
from tellerlake.operations.logs import build_run_log
from tellerlake.sources.frames import create_small_df
from tellerlake.sources.tables import Table, Version
from tellerlake.sources.warehouse import Warehouse
from tellerlake.sql_twins import prepend_dependency_ctes

ARCHIVE_NAMES = ("sample", "awkward", "empty")
CONCURRENT_QUERIES = 6


def june(day: int) -> date:
    return date(2026, 6, day)


def create_df(
    spark: SparkSession, schema_or_ddl: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return create_small_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    data_type: str,
    values: Iterable,
) -> list:
    """Apply a column function to each value, preserving input order. The shuffle prevents constant folding."""
    df = create_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).repartition(2)
    return [
        result
        for _, result in sorted(rows_of(df.select("place", column_fn(col("value")))))
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After the DataFrame is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_logged_steps(warehouse: Warehouse, run_id: str) -> list[tuple]:
    """Return the table name, insert and update counts, and outcome of each step in a run, ordered by table."""
    steps_df = (
        build_run_log(warehouse.run_log.events())
        .filter(col("run_id") == run_id)
        .orderBy("object_name", "event_id")
    )
    return rows_of(
        steps_df.select(
            "object_name", "inserted_records", "updated_records", "comments"
        )
    )


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing_before_publishing(table: Table) -> Iterator[None]:
    """Raise ``Crash`` on any attempt to publish a version of ``table``. Data is still written as usual."""
    original_publish = Table.publish

    def publish_or_crash(self: Table, version: Version, **progress: object) -> None:
        if self.path == table.path:
            raise Crash(table.path)
        original_publish(self, version, **progress)

    with patch.object(Table, "publish", publish_or_crash):
        yield


def sample_archive_path(scale_factor: str) -> str:
    """Return the sample archive directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, queries: Mapping[str, Query]
) -> Iterator[dict[tuple, Future]]:
    """Submit the queries for a module's selected tests, which are parametrized by ``name`` and ``archive``.

    A query on small tables uses only one core, so running several concurrently greatly reduces test time.
    """
    spark = request.getfixturevalue("spark")
    archives = request.getfixturevalue("archives")
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str, archive: str) -> pa.Table:
        return queries[name](spark, archives[archive]).toArrow()

    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    try:
        unique_cases = dict.fromkeys((case["name"], case["archive"]) for case in cases)
        yield {case: pool.submit(run_query, *case) for case in unique_cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(
    data_dir: str, statement: str, overrides: Mapping[str, str] | None = None
) -> pa.Table:
    """Run a statement in DuckDB against the archive's tables.

    ``overrides`` maps table names to replacement queries, which refer to the original table as ``t``.
    """
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern, view_query = path / "*.parquet" if path.is_dir() else path, (
                overrides or {}
            ).get(path.stem, "FROM t")
            connection.execute(
                f"CREATE VIEW {path.stem} AS WITH t AS (FROM read_parquet('{file_pattern}')) {view_query}"
            )
        return connection.sql(statement).to_arrow_table()


def build_feed_filters(condition: str) -> dict[str, str]:
    """Build ``run_sql`` overrides that filter every feed by ``condition``."""
    return {f"raw_{feed.name}": f"FROM t WHERE {condition}" for feed in FEEDS}


@contextmanager
def measuring(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the block's Spark jobs. The yielded counter is populated on exit.

    ``read`` (from files), ``shuffled`` and ``written`` are total row counts. ``most_fetched`` and ``most_sent``
    are the maximum shuffle read and shuffle write row counts of any single task.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
                metrics["most_fetched"] = max(
                    metrics["most_fetched"],
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"],
                )
                metrics["most_sent"] = max(
                    metrics["most_sent"],
                    task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                )
    assert metrics.total(), "No task was measured."


def fetch_sql_rows(data_dir: str, dependencies: str, statement: str) -> list[tuple]:
    """Run a statement and return its rows, exposing the library SQL files named in ``dependencies`` as CTEs."""
    return rows_of(
        run_sql(
            data_dir, prepend_dependency_ctes(f"-- uses: {dependencies}\n{statement}")
        )
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as hashable tuples, with timestamps normalized to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(rows_of(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else rows_of(expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema}\nis not\n{expected_schema}"
    assert_same_rows(actual, expected)
