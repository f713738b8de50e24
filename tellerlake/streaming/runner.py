"""Helpers for running streaming queries and replaying stored data as a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tellerlake.scratch import scratch_folder


def run_available_now(
    stream: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all input available since the last checkpoint with ``write_batch``, blocking until it finishes."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    writer.foreachBatch(write_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(batches: Sequence[DataFrame], job: Callable[[DataFrame], None]) -> None:
    """Replay stored data through a streaming ``job``, for example to backfill its state before it goes live.

    Each batch is appended to an input folder in turn, and the job is run on that folder after each append.
    """
    spark = batches[0].sparkSession
    input_dir = scratch_folder(spark, "inbox")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        job(spark.readStream.schema(batch_df.schema).parquet(input_dir))
