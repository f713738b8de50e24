"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tellerlake.errors import RunFailedError
from tellerlake.model.feeds import Feed
from tellerlake.plans.bronze import try_files
from tellerlake.scratch import materialize
from tellerlake.sources.landing import LandingArea
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.runner import run_available_now


def ingest_landing(
    warehouse: Warehouse, landing: LandingArea, feed: Feed, run_id: str
) -> None:
    """Load the feed's new landing files into bronze as strings, and log them so that batch runs skip them.

    The stream only discovers new part files. Each drop containing one is validated and loaded in full, as in a
    batch run, overwriting that day's partition. A drop can therefore arrive in parts or be republished, and a
    micro-batch replayed after a crash creates no duplicates. The file source never revisits a path, so files
    that previously failed or have since been overwritten are loaded after the stream finishes.

    Raises:
        RunFailedError: Some files failed to load. The rest were loaded, and the next run retries the failed ones.
    """
    bronze_path = warehouse.bronze(feed).path
    stream = landing.parts(feed, streaming=True)
    ingestion_log = Table(
        warehouse.spark, warehouse.path("log", f"ingested_{feed.name}"), stream.schema
    )
    attempted_drops: set[str] = set()
    failures: dict[str, BaseException] = {}

    def load_batch(files_df: DataFrame, _batch_id: int | None = None) -> None:
        files_df = materialize(files_df)
        if drops := sorted(
            drop for (drop,) in files_df.select("drop").distinct().collect()
        ):
            attempted_drops.update(drops)
            batch_failures = {
                file.path: error
                for file, error in try_files(warehouse, run_id, drops, [feed]).items()
            }
            failures.update(batch_failures)
            ingestion_log.append(files_df.filter(~col("drop").isin(*batch_failures)))

    run_available_now(stream, f"{bronze_path}/_checkpoint", load_batch)
    load_batch(
        landing.parts(feed)
        .subtract(ingestion_log.read())
        .filter(~col("drop").isin(*attempted_drops))
    )
    if failures:
        raise RunFailedError(failures)


def keep_history(warehouse: Warehouse, feed: Feed, drops: DataFrame) -> None:
    """Merge a date-ordered stream of the feed's drops into its SCD Type 2 history.

    The result is independent of micro-batch boundaries, even within a drop. The exception is a full snapshot
    that expires missing keys, which must arrive in a single batch.
    """
    silver = warehouse.silver(feed)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_date, max_date = batch_df.agg(
            F.min("drop_date"), F.max("drop_date")
        ).first()
        if min_date:
            silver.extend(feed.deliveries(batch_df), min_date, max_date, batch_id)

    run_available_now(drops, f"{silver.path}/_checkpoint", merge_batch)
