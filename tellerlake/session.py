"""Spark session creation and the tuning settings that the jobs require in any session."""

import math
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tellerlake.errors import JobError

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A daily run generates more classes than the default codegen cache holds, and catch-up runs reuse all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage; the full one often takes longer than the stage.
    "spark.sql.ui.explainMode": "simple",
    # With isolation enabled, every streaming run recompiles all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Stop Hadoop from writing a checksum file next to each of a partitioned table's many files on local disk.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

# Joining and then aggregating narrow rows takes about 30 times their shuffle size in memory.
SHUFFLE_BYTES_PER_TASK = "8m"

TUNING_SETTINGS = {
    # Lookup joins rely on adaptive query execution (AQE) to split skewed keys. Rows with the same key compress to
    # about 60,000 per megabyte, so split a skewed partition as soon as it exceeds the normal task size.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": SHUFFLE_BYTES_PER_TASK,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Spark sizes tasks by compressed bytes, but sorts and aggregates uncompressed rows, which here are 15 to 30 times
    # their Parquet size. With the default limits, a task would hold gigabytes and spill to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
}

# By default, Spark starts one listing task per directory. One per core is enough.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Roughly 250,000 transactions in Parquet.
BYTES_PER_PARTITION = 4 << 20
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Roughly one million transactions in Parquet, which take about 250 MB of memory during a shuffle write.
BYTES_PER_SPLIT = 16 << 20
MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# Config keys that track the last auto-tuned values, to distinguish them from user overrides.
_AUTO_TUNED_SETTINGS = {
    INITIAL_PARTITIONS_SETTING: "spark.tellerlake.chosenPartitions",
    MIN_PARTITIONS_SETTING: "spark.tellerlake.chosenSplits",
}
_TUNING_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("tellerlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_session(spark)
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply the tuning settings that are not already set. None of them affects query results.

    This runs whenever a warehouse, archive or landing area is opened, so externally created sessions get the
    same skew handling.

    Raises:
        JobError: AQE is disabled, so a skewed key would be processed by a single task.
    """
    if spark.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        raise JobError(
            "Set spark.sql.adaptive.enabled to true: the jobs count on it to split hot keys."
        )
    for name, value in {
        **TUNING_SETTINGS,
        LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism,
    }.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def scale_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Scale the session's shuffle and scan partition counts to a newly read ``df``, and return it unchanged.

    AQE coalesces small partitions but never splits those of a window or aggregation, so with a fixed partition
    count each task would grow with the data. A task that writes to more than 200 shuffle partitions also buffers its
    whole file split in memory, so scans get enough splits regardless of the session's maximum split size.

    Both counts only ever increase, and user overrides of ``INITIAL_PARTITIONS_SETTING`` or
    ``MIN_PARTITIONS_SETTING`` are preserved. The size comes from the file listing, so no Spark job is triggered.
    """
    spark = df.sparkSession
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    default_splits = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    _increase_setting(
        spark,
        INITIAL_PARTITIONS_SETTING,
        math.ceil(size_bytes / BYTES_PER_PARTITION),
        int(default_partitions),
    )
    _increase_setting(
        spark,
        MIN_PARTITIONS_SETTING,
        math.ceil(size_bytes / BYTES_PER_SPLIT),
        int(default_splits),
    )
    return df


def _increase_setting(
    spark: SparkSession, setting: str, required: int, default: int
) -> None:
    with _TUNING_LOCK:
        current = spark.conf.get(setting, None)
        is_tunable = current in (
            None,
            spark.conf.get(_AUTO_TUNED_SETTINGS[setting], None),
        )
        if is_tunable and required > int(current or default):
            spark.conf.set(setting, required)
            spark.conf.set(_AUTO_TUNED_SETTINGS[setting], required)
