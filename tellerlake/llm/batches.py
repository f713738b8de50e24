"""Helpers for vectorized text processing in Arrow batches limited by byte size rather than row count."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tellerlake.llm.rows import unique_column_name

# Small enough for the arrays derived from one batch to fit in the CPU cache.
BATCH_BYTES = 1 << 19
KEYS_PER_FLUSH = 1 << 22

# Maps a batch of UTF-8 texts to one array per output column.
TextMetricFn = Callable[[pa.Array], Sequence[np.ndarray | pa.Array | list]]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def split_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``limit`` bytes. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield texts[start:stop]
        start = stop


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets: the start of each text, then the end of the last."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        data_buffer[int(offsets[0]) : int(offsets[-1])].to_pybytes(),
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between adjacent ``offsets``. An empty segment sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def with_text_metrics(
    documents: DataFrame,
    schema_ddl: str,
    metric_factory: Callable[[], TextMetricFn],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying a metric function to each row's ``text``.

    ``metric_factory`` runs once per task and returns the metric function. Only the texts leave the JVM and nothing
    is shuffled. Existing columns with the same names are replaced; all others are preserved.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metric_fn = metric_factory()
        for batch in batches:
            yield pa.concat_arrays(
                [
                    _to_struct_array(metric_fn(texts), fields)
                    for texts in split_by_bytes(batch, batch_bytes)
                ]
            )

    temp_column = unique_column_name(documents, "_measures")
    metrics_df = documents.withColumn(temp_column, compute_metrics(text_bytes()))
    return metrics_df.withColumns(
        {name: col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def _to_struct_array(columns: Sequence, fields: Sequence[pa.Field]) -> pa.StructArray:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=fields)


def compute_partial_key_counts(
    documents: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count the texts' 64-bit keys map-side, returning partial ``key`` and ``count`` rows for a final aggregation.

    Each task buffers a bounded number of keys and emits one row per distinct key on each flush, regardless of
    the key's frequency.
    """

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(
            np.concatenate(buffer).view(np.int64), return_counts=True
        )
        return pa.record_batch({"key": keys, "count": counts})

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_keys = [], 0
        for batch in batches:
            for texts in split_by_bytes(batch.column(0)):
                buffer.append(extract_keys(texts))
                num_keys += len(buffer[-1])
                if num_keys >= KEYS_PER_FLUSH:
                    yield aggregate_buffer(buffer)
                    buffer, num_keys = [], 0
        if buffer:
            yield aggregate_buffer(buffer)

    return documents.select(text_bytes().alias("text")).mapInArrow(
        count_keys, "key long, count long"
    )
