"""Bucketed Parquet I/O. Spark keeps bucketing metadata only in the catalog, so short-lived external tables are used."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.scratch import PARQUET_OPTIONS, scratch_folder
from tellerlake.sources.filesystem import HadoopFileSystem

BUCKETS_SETTING = "spark.tellerlake.buckets"

# One task sorts a whole bucket, with up to four sorts at once. Each sort takes a few hundred bytes of memory per row.
ROWS_PER_BUCKET = 400_000
# Rebucket a table only when it needs more than this multiple of its bucket count, so that full rewrites are rare.
MAX_LOAD_FACTOR = 2


def initial_bucket_count(rows: DataFrame) -> int:
    """Return a new table's bucket count: the configured value, or a multiple of the core count sized to ``rows``."""
    spark = rows.sparkSession
    if configured_count := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured_count)
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows.count() / (cores * ROWS_PER_BUCKET)))


def bucket_count_after_append(
    rows: DataFrame, existing_df: DataFrame, count: int
) -> int:
    """Return the bucket count needed after appending ``rows``. If a count is configured, keep the current ``count``."""
    if existing_df.sparkSession.conf.get(BUCKETS_SETTING, None):
        return count
    required_count = initial_bucket_count(existing_df.select().union(rows.select()))
    return required_count if required_count > MAX_LOAD_FACTOR * count else count


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. On exit, drop the catalog entry but keep the data files."""
    table_name = f"tellerlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def location_clause(spark: SparkSession, path: str) -> str:
    """Build the SQL ``LOCATION`` clause for an external table at ``path``."""
    escaped = (
        HadoopFileSystem(spark, path)
        .qualified(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"


def write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    column: str,
    count: int,
    sort_by: str | None,
) -> int:
    """Write ``rows`` to a new directory in ``count`` buckets by ``column``, and return the row count."""
    spark = rows.sparkSession
    observation = Observation()
    writer = (
        rows.observe(observation, F.count("*").alias("rows"))
        .write.format("parquet")
        .options(**PARQUET_OPTIONS)
    )
    writer = writer.partitionBy(*partition_by).bucketBy(count, column)
    writer = writer.sortBy(sort_by) if sort_by else writer
    with passing_table(spark) as table_name:
        writer.saveAsTable(
            table_name, path=HadoopFileSystem(spark, path).qualified(path)
        )
    return observation.get["rows"]


def materialized(rows: DataFrame, count: int, column: str) -> DataFrame:
    """Materialize ``rows`` to scratch storage in ``count`` buckets, so grouping by ``column`` needs no shuffle."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "buckets")
    writer = (
        rows.repartition(count, column)
        .write.format("parquet")
        .options(**PARQUET_OPTIONS)
    )
    with passing_table(spark) as table_name:
        writer.bucketBy(count, column).sortBy(column).saveAsTable(
            table_name, path=HadoopFileSystem(spark, path).qualified(path)
        )
        # Once resolved, an unpartitioned table keeps its file listing and bucket spec without the catalog entry.
        return spark.table(table_name).select(rows.columns)


@contextmanager
def opened(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    column: str,
    count: int,
) -> Iterator[DataFrame]:
    """Read the partition ``folders`` that ``write`` created under ``root``. The result is valid only in the block."""
    partition_specs = [
        dict(segment.split("=", 1) for segment in folder.split("/"))
        for folder in folders
    ]
    clauses = [
        ", ".join(f"`{name}` = '{value}'" for name, value in spec.items())
        for spec in partition_specs
    ]
    with passing_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({', '.join(partition_specs[0])}) "
            f"CLUSTERED BY ({column}) INTO {count} BUCKETS {location_clause(spark, root)}"
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(f'PARTITION ({clause})' for clause in clauses)}"
        )
        # A sort-merge join keeps each bucket in one task, regardless of the size of the other side.
        yield spark.table(table_name).hint("merge")
