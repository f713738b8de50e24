"""Write intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Writes as fast as Spark's default codec, but also compresses the hex hashes that make up half of a history table.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        root = _local_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tellerlake-")).as_uri()


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict[str, Any]:
    """Write ``rows`` to a new Parquet directory and return the row count (key ``rows``) and the given metrics.

    The metrics are observed during the write, so they need no second pass over the data.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed = rows.observe(observation, count("*").alias("rows"), *metric_columns)
    observed.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result along with the metrics from ``write_with_metrics``."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    metric_values = write_with_metrics(rows, path, **metrics)
    return spark.read.schema(rows.schema).parquet(path), metric_values


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage.

    Unlike a checkpoint, the written table gives the optimizer accurate size statistics and supports column pruning.
    """
    return materialize_with_metrics(rows)[0]
