"""Enforce unique keys, column defaults and schemas, which Parquet itself does not."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc
from pyspark.sql.types import StructType

from tellerlake.errors import DuplicateKeyError

MAX_ERROR_EXAMPLES = 3


def require_unique(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``DuplicateKeyError``, listing the most frequent duplicates, if any key occurs more than once."""
    duplicate_keys = df.groupBy(*key).count().filter(col("count") > 1)
    if examples := duplicate_keys.orderBy(desc("count")).take(MAX_ERROR_EXAMPLES):
        examples_text = ", ".join(str(example.asDict()) for example in examples)
        raise DuplicateKeyError(
            f"({', '.join(key)}) is not unique in {table_name}, for example {examples_text}"
        )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls in each named column with its default, adding the column if it is missing."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: coalesce(name, value) if name in existing_cols else value
            for name, value in defaults.items()
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    # Building a cast takes several JVM calls, so skip it for columns that already have the target type.
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = {field.name: field.dataType for field in schema}
    return df.select(
        [
            name if source_types.get(name) == dtype else col(name).cast(dtype)
            for name, dtype in target_types.items()
        ]
    )
