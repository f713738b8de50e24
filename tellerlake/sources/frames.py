"""Helpers for building small DataFrames from driver-side data, such as log entries or model weights."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_arrow_table(
    rows: Sequence[Mapping[str, object]], schema: StructType
) -> pa.Table:
    """Convert ``rows`` to an Arrow table, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    return (
        spark.createDataFrame(to_arrow_table(rows, schema), schema)
        if rows
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so that joins with it are optimized away."""
    return spark.range(0).select().limit(0).to(schema.toNullable())
