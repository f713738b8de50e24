"""Access to warehouse tables, stored as ``<root>/<layer>/<table>``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.functions.parsing import parse_stored_value
from tellerlake.model.dates import FIRST_RUN_DATE
from tellerlake.model.feeds import FEEDS, Feed
from tellerlake.model.gold import DAILY_ACCOUNT_SUMMARY, GOLD_TABLES, GoldTable
from tellerlake.scratch import scratch_folder
from tellerlake.session import tune_session
from tellerlake.sources.archive import REVIEWS_SCHEMA
from tellerlake.sources.feed_registry import FeedRegistry
from tellerlake.sources.filesystem import HadoopFileSystem
from tellerlake.sources.history_table import HistoryTable, is_active_partition
from tellerlake.sources.layout import Layout, daily_layout, days
from tellerlake.sources.logs import WatermarkStore, FileLog, RunLog
from tellerlake.sources.tables import Table


class Warehouse:
    """Provides access to the tables and logs under ``root``. Stateless: all state lives in storage."""

    def __init__(self, spark: SparkSession, root: str):
        tune_session(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_log = RunLog(spark, self.path("log", "run_log"))
        self.file_log = FileLog(spark, self.path("log", "file_status"))
        self.control = WatermarkStore(spark, self.path("control", "layer_watermarks"))
        self.registry = FeedRegistry(spark, self.path("control", "feeds"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def exists(self) -> bool:
        """Return whether a warehouse has been initialized or loaded at ``root``."""
        return HadoopFileSystem(self.spark, self.root).exists(f"{self.root}/bronze")

    def create(
        self, feeds: Sequence[Feed] = FEEDS, first_run_date: date = FIRST_RUN_DATE
    ) -> None:
        """Create any missing tables, logs and watermarks, leaving existing ones unchanged."""
        for feed in feeds:
            self._create_tables(feed)
        for table_def in GOLD_TABLES:
            self.gold(table_def).create()
        self.run_log.create()
        self.file_log.create()
        self.control.seed(first_run_date)

    def register(self, feed: Feed) -> None:
        """Store a feed's definition for subsequent jobs and create its bronze, staging and silver tables.

        Raises:
            UnfitFeed: The feed definition is invalid. Nothing is stored.
        """
        self.registry.add(feed)
        self._create_tables(feed)

    def _create_tables(self, feed: Feed) -> None:
        for table in (self.bronze(feed), self.staging(feed), self.silver(feed)):
            table.create()

    def feeds(self) -> list[Feed]:
        """Return the built-in and registered feeds."""
        return [*FEEDS, *self.registry.feeds()]

    def tables(self) -> dict[str, Table]:
        """Return the bronze, staging, silver and gold tables, keyed by ``<layer>_<table>``."""
        layers = {"bronze": self.bronze, "staging": self.staging, "silver": self.silver}
        feeds = self.feeds()
        feed_tables = {
            f"{layer}_{feed.name}": get_table(feed)
            for layer, get_table in layers.items()
            for feed in feeds
        }
        return feed_tables | {
            f"gold_{table_def.name}": self.gold(table_def) for table_def in GOLD_TABLES
        }

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def bronze(self, feed: Feed) -> Table:
        """Return the bronze table: all raw rows as strings, with their source file and ingestion run."""
        return Table(
            self.spark,
            self.path("bronze", feed.name),
            feed.bronze_schema,
            layout=daily_layout("src_date"),
        )

    def staging(self, feed: Feed) -> Table:
        """Return the staging table: the rows of the latest merge, with their hashes."""
        return Table(self.spark, self.path("staging", feed.name), feed.staging_schema)

    def silver(self, feed: Feed) -> HistoryTable:
        """Return the silver table: the feed's typed SCD Type 2 history."""
        return HistoryTable(self.spark, self.path("silver", feed.name), feed)

    def gold(self, table_def: GoldTable) -> Table:
        return Table(
            self.spark,
            self.path("gold", table_def.name),
            table_def.schema,
            table_def.key,
        )

    def daily_summaries(self) -> Table:
        """Return the table of daily account summaries for all dates, not just the previous day."""
        table_def = DAILY_ACCOUNT_SUMMARY
        path = self.path("gold", "daily_account_summaries")
        return Table(
            self.spark,
            path,
            table_def.schema,
            table_def.key,
            daily_layout("transaction_date"),
        )

    def review_table(self) -> Table:
        """Return the table of investigator reviews, unique by ``review_id``."""
        return Table(
            self.spark,
            self.path("silver", "reviews"),
            REVIEWS_SCHEMA,
            ["review_id"],
            Layout(bucket_by="review_id"),
        )

    def reviews(self) -> DataFrame:
        """Read the investigator reviews of transactions."""
        return self.review_table().read()

    def drops(
        self, feed: Feed, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Read the bronze rows from ``first`` to ``last`` inclusive, cast back to their source types."""
        typed_columns = [
            parse_stored_value(col(name), data_type).alias(name)
            for name, data_type in feed.columns.items()
        ]
        return (
            self.bronze(feed)
            .read(days(first, last))
            .select(*typed_columns, col("src_date").alias("drop_date"))
        )

    def history(self, feed: Feed) -> DataFrame:
        """Read the feed's full history from silver."""
        return self.silver(feed).read().select(feed.silver_schema.names)

    def current(
        self, feed: Feed, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Read the active silver records. An optional date range filters by booking date and prunes monthly partitions."""
        if (first, last) == (date.min, date.max):
            return self.silver(feed).read(is_active_partition).select(*feed.columns)
        pruned_df = self.silver(feed).read(
            lambda path: is_active_partition(path) and days(first, last)(path)
        )
        return pruned_df.filter(feed.is_booked(first, last)).select(*feed.columns)

    def file_events(self) -> DataFrame:
        """Read the file status log events."""
        return self.file_log.events()

    def run_events(self) -> DataFrame:
        """Read the run log events."""
        return self.run_log.events()


def output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse for a query's output: the one at ``output_dir`` if given, otherwise a temporary one."""
    return Warehouse(spark, output_dir) if output_dir else Warehouse.temporary(spark)
