"""Reader for an archive: a directory of Parquet tables containing all of the bank's delivered data and logs."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import DataType, StructType

from tellerlake.model.dates import ONE_DAY
from tellerlake.model.feeds import FEEDS, Feed
from tellerlake.model.types import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from tellerlake.operators.joins import lookup_join, union_all
from tellerlake.operators.ranking import first_per_key, sifted_first_per_key
from tellerlake.session import tune_session, scale_shuffle_partitions
from tellerlake.sources.logs import FileLog, RunLog

REVIEWS_SCHEMA = schema_of(
    review_id=BIGINT,
    transaction_id=TEXT,
    reviewed_at=TIMESTAMP,
    status=TEXT,
    is_suspicious_flag=INT,
)
LEGACY_CUSTOMER_HISTORY_SCHEMA = schema_of(
    customer_id=TEXT,
    nationality=TEXT,
    occupation=TEXT,
    risk_score=BIGINT,
    rec_start=DATE,
    rec_end=DATE,
    is_active=BOOLEAN,
)
LANDING_LISTING_SCHEMA = schema_of(
    file_path=TEXT, folder=TEXT, filename=TEXT, size_bytes=BIGINT, modified_at=TIMESTAMP
)
LAYER_CONTROL_SCHEMA = schema_of(layer_name=TEXT, run_date=TEXT)


@dataclass(frozen=True)
class Archive:
    """The tables under ``root``. ``raw_<feed>.parquet`` holds all of a feed's drops, identified by ``drop_date``.

    Only the five built-in feeds use the ``raw_`` prefix. With ``sifted``, ``current`` first runs a job to find
    bookings with duplicate keys, and then shuffles only those rows for deduplication.
    """

    spark: SparkSession
    root: str
    known_through: date = date.max
    sifted: bool = False

    def __post_init__(self) -> None:
        tune_session(self.spark)

    def before(self, cutoff_date: date) -> "Archive":
        """Return a point-in-time view of the archive that excludes drops on or after ``cutoff_date``."""
        return replace(
            self, known_through=min(self.known_through, cutoff_date - ONE_DAY)
        )

    def drops(
        self, feed: Feed, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Return the raw rows delivered from ``first`` through ``last``."""
        df = self._table(_table_name(feed), feed.drops_schema)
        last = min(last, self.known_through)
        if first > date.min:
            df = df.filter(col("drop_date") >= first)
        return df.filter(col("drop_date") <= last) if last < date.max else df

    def current(
        self, feed: Feed, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Return the latest typed record for each key, optionally filtered to a booking date range."""
        df = self.drops(feed)
        order_by = [desc("drop_date")]
        if feed.may_conflict:
            order_by += [
                feed.versioning.hash_diff().desc(),
                *map(desc, feed.attributes),
            ]
        if (first, last) == (date.min, date.max):
            deduplicate = (
                sifted_first_per_key
                if self.sifted and feed.booked_on
                else first_per_key
            )
            return feed.typed(deduplicate(df, feed.key, order_by)).drop("drop_date")
        # Out-of-range rows matter only as corrections that move a key out of range, so read just their key and drop date.
        date_digits = F.replace(col(feed.booked_on).cast(TEXT), lit("-"))
        is_in_range = date_digits.between(
            *[day.isoformat().replace("-", "") for day in (first, last)]
        ).eqNullSafe(True)
        in_range_df = df.filter(is_in_range)
        out_of_range_df = df.filter(~is_in_range).select(*feed.key, "drop_date")
        corrections_df = lookup_join(
            out_of_range_df,
            in_range_df.select(*feed.key),
            feed.key,
            "left_semi",
            nulls_match=True,
        )
        latest_df = first_per_key(
            in_range_df.unionByName(corrections_df, allowMissingColumns=True),
            feed.key,
            order_by,
        )
        return (
            feed.typed(latest_df).filter(feed.is_booked(first, last)).drop("drop_date")
        )

    def history(self, feed: Feed) -> DataFrame:
        """Build the feed's SCD Type 2 history from its drops."""
        return feed.history(self.drops(feed))

    def last_drop_date(self, *feeds: Feed) -> date | None:
        """Return the latest drop date across the given feeds."""
        drop_dates_df = union_all(
            [self.drops(feed).select("drop_date") for feed in feeds]
        )
        return drop_dates_df.agg(F.max("drop_date")).first()[0]

    def delivered_columns(self, feed: Feed) -> dict[str, DataType]:
        """Return the feed's column names and types as stored in the archive's files."""
        schema = self.spark.read.parquet(
            f"{self.root}/{_table_name(feed)}.parquet"
        ).schema
        return {
            field.name: field.dataType for field in schema if field.name != "drop_date"
        }

    def reviews(self) -> DataFrame:
        """Read the investigators' transaction reviews."""
        return self._table("txn_reviews", REVIEWS_SCHEMA)

    def legacy_customer_history(self) -> DataFrame:
        """Read the legacy system's customer history, which predates the first drop."""
        return self._table("legacy_customer_history", LEGACY_CUSTOMER_HISTORY_SCHEMA)

    def landing_listing(self) -> DataFrame:
        """Read the file listing of the landing area."""
        return self._table("landing_files", LANDING_LISTING_SCHEMA)

    def file_events(self) -> DataFrame:
        """Read the file status log events."""
        return self._table("file_status_events", FileLog.schema)

    def run_events(self) -> DataFrame:
        """Read the run log events."""
        return self._table("run_log_events", RunLog.schema)

    def layer_control(self) -> DataFrame:
        """Read the control table, which stores each layer's watermark as a string."""
        return self._table("layer_control", LAYER_CONTROL_SCHEMA)

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return scale_shuffle_partitions(
            self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")
        )


def _table_name(feed: Feed) -> str:
    return (
        f"raw_{feed.name}"
        if any(feed.name == builtin_feed.name for builtin_feed in FEEDS)
        else feed.name
    )
