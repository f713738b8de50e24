"""Feed configurations that define the tables, keys and columns used by every layer."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from tellerlake.functions.hashing import row_hash
from tellerlake.functions.parsing import (
    MONEY_TYPE,
    parse_date,
    parse_money,
    parse_timestamp,
)
from tellerlake.model.dates import FULL_SNAPSHOT_DATES
from tellerlake.model.types import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from tellerlake.operators import scd2
from tellerlake.operators.placement import deduplicate_hot_keys
from tellerlake.operators.scd2 import ChangeDetection, Scd2Spec

LINEAGE_COLUMNS = {"src_file": TEXT, "src_date": DATE, "run_id": TEXT}
HISTORY_COLUMNS = {
    "hash_pk": TEXT,
    "hash_diff": TEXT,
    "rec_start": DATE,
    "rec_end": DATE,
    "is_active": BOOLEAN,
}


@dataclass(frozen=True)
class Feed:
    """Schema and SCD2 configuration for a table that the bank delivers in daily file drops.

    Attributes:
        name: Name used in landing files and in the bronze, staging and silver layers.
        columns: Landing file columns and their source types.
        key: Business key columns. All other columns are attributes.
        amounts: Double columns stored with cent precision from staging onward.
        dates: String columns parsed to dates in silver.
        times: String columns parsed to timestamps in silver.
        may_conflict: Whether the source is known to send conflicting rows for a key within one drop.
        ignored: Attributes excluded from change detection.
        comparison: Change detection strategy.
        close_missing_on: Full snapshot dates on which records with missing keys are closed.
        booked_on: Date column used to partition silver by month, for feeds queried by date range.
        snapshot_days: Dates on which the feed is a full snapshot rather than incremental.
        volume_factor: Factor above or below the usual key count at which a drop is considered anomalous.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    may_conflict: bool = False
    ignored: tuple[str, ...] = ()
    comparison: ChangeDetection = ChangeDetection.HASH
    close_missing_on: tuple[date, ...] = ()
    booked_on: str | None = None
    snapshot_days: tuple[date, ...] = ()
    volume_factor: float = 2.0

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def versioning(self) -> Scd2Spec:
        tracked_columns = tuple(
            name for name in self.attributes if name not in self.ignored
        )
        return Scd2Spec(self.key, tracked_columns, self.comparison)

    @property
    def stores_key_as_hashed(self) -> bool:
        """Whether ``hash_pk`` can be recomputed from the silver key, i.e. no key column is parsed from a string."""
        return {*self.dates, *self.times}.isdisjoint(self.key)

    @property
    def landing_schema(self) -> StructType:
        return schema_of(**self.columns)

    @property
    def drops_schema(self) -> StructType:
        return schema_of(**self.columns, drop_date=DATE)

    @property
    def bronze_schema(self) -> StructType:
        return schema_of(**dict.fromkeys(self.columns, TEXT), **LINEAGE_COLUMNS)

    @property
    def staging_schema(self) -> StructType:
        return schema_of(
            **{**self.columns, **dict.fromkeys(self.amounts, MONEY_TYPE)},
            **HISTORY_COLUMNS
        )

    @property
    def silver_schema(self) -> StructType:
        staging_types = {field.name: field.dataType for field in self.staging_schema}
        return schema_of(
            **staging_types
            | dict.fromkeys(self.dates, DATE)
            | dict.fromkeys(self.times, TIMESTAMP)
        )

    def tracking(self, *attributes: str) -> "Feed":
        """Return a copy with only the key and the given attributes, using value-based change detection."""
        columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name in (*self.key, *attributes)
        }
        amounts, dates, times = (
            tuple(name for name in names if name in columns)
            for names in (self.amounts, self.dates, self.times)
        )
        projected = replace(
            self,
            columns=columns,
            amounts=amounts,
            dates=dates,
            times=times,
            comparison=ChangeDetection.VALUES,
        )
        return (
            projected
            if self.booked_on in columns
            else replace(projected, booked_on=None)
        )

    def is_booked(self, start_date: date, end_date: date) -> Column:
        """Return a predicate for typed rows booked between ``start_date`` and ``end_date``, inclusive."""
        return col(self.booked_on).between(start_date.isoformat(), end_date.isoformat())

    def typed_values(self) -> dict[str, Column]:
        """Return a parsing expression for each column that needs type conversion. Invalid values become null."""
        return self._read_texts() | self._read_amounts()

    def typed(self, df: DataFrame) -> DataFrame:
        """Convert source dates, timestamps and amounts to their target types."""
        return df.withColumns(self.typed_values())

    def staged(self, df: DataFrame, valid_from: Column) -> DataFrame:
        """Convert source rows to the staging format. Hashes use cent-precision amounts and unparsed strings."""
        return scd2.with_scd2_columns(
            df.withColumns(self._read_amounts()), self.versioning, valid_from
        )

    def for_silver(self, staged_df: DataFrame) -> DataFrame:
        """Conform staged rows to the silver schema."""
        return staged_df.withColumns(self._read_texts()).select(
            *self.columns, *HISTORY_COLUMNS
        )

    def deliveries(self, drops: DataFrame) -> DataFrame:
        """Convert rows from any number of drops to open silver versions, each valid from its ``drop_date``."""
        return self.for_silver(self.staged(drops, col("drop_date")))

    def snapshots_among(self, dates_df: DataFrame) -> list[date]:
        """Return the full snapshot dates in ``dates_df``. An empty drop is a failed delivery and closes no records."""
        if not self.close_missing_on:
            return []
        snapshot_dates = (
            dates_df.toDF("day")
            .filter(col("day").isin(*self.close_missing_on))
            .distinct()
        )
        return [day for (day,) in snapshot_dates.collect()]

    def gathered(self, drops: DataFrame) -> DataFrame:
        """Deduplicate and repartition drops by key before adding hashes, which would double the shuffle size.

        After deduplication, a key has one row per drop. Feeds that may conflict have no such bound and are left as is.
        """
        return drops if self.may_conflict else drops.distinct().repartition(*self.key)

    def history(self, drops: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Build the SCD2 history in one pass, with the same result as merging the drops day by day.

        Pass the target table's ``num_buckets`` to match its bucketing and avoid another shuffle on write.
        Rows are then shuffled once, and the hash columns are added after the shuffle.
        """
        snapshot_dates = self.snapshots_among(drops.select("drop_date"))
        if num_buckets is None or self.may_conflict:
            return scd2.versions(
                self.deliveries(self.gathered(drops)), self.versioning, snapshot_dates
            )
        bucketed_drops = deduplicate_hot_keys(
            drops, [*self.key, "drop_date"]
        ).repartition(num_buckets, row_hash(self.key))
        hash_key_spec = replace(self.versioning, key=("hash_pk", *self.key))
        return scd2.versions(
            self.deliveries(bucketed_drops), hash_key_spec, snapshot_dates
        )

    def _read_amounts(self) -> dict[str, Column]:
        return {name: parse_money(col(name)) for name in self.amounts}

    def _read_texts(self) -> dict[str, Column]:
        date_exprs = {name: parse_date(col(name)) for name in self.dates}
        return date_exprs | {name: parse_timestamp(col(name)) for name in self.times}


CUSTOMERS = Feed(
    name="customers",
    columns={
        "customer_id": TEXT,
        "full_name": TEXT,
        "date_of_birth": DATE,
        "nationality": TEXT,
        "occupation": TEXT,
        "risk_score": BIGINT,
        "record_date": TEXT,
    },
    key=("customer_id",),
    dates=("record_date",),
    snapshot_days=FULL_SNAPSHOT_DATES,
)

ACCOUNTS = Feed(
    name="accounts",
    columns={
        "account_id": TEXT,
        "account_type": TEXT,
        "currency": TEXT,
        "open_date": DATE,
        "status": TEXT,
        "balance": DOUBLE,
        "record_date": TEXT,
    },
    key=("account_id",),
    amounts=("balance",),
    dates=("record_date",),
    snapshot_days=FULL_SNAPSHOT_DATES,
)

ACCOUNT_CUSTOMER = Feed(
    name="account_customer",
    columns={
        "account_id": TEXT,
        "customer_id": TEXT,
        "relationship_type": TEXT,
        "start_date": TEXT,
    },
    key=("account_id", "customer_id"),
    dates=("start_date",),
    snapshot_days=FULL_SNAPSHOT_DATES,
)

CUSTOMER_CUSTOMER = Feed(
    name="customer_customer",
    columns={
        "customer_id1": TEXT,
        "customer_id2": TEXT,
        "relationship_type": TEXT,
        "start_date": TEXT,
    },
    key=("customer_id1", "customer_id2"),
    dates=("start_date",),
    snapshot_days=FULL_SNAPSHOT_DATES,
    may_conflict=True,
)

TRANSACTIONS = Feed(
    name="transactions",
    columns={
        "transaction_id": TEXT,
        "transaction_date": TEXT,
        "transaction_timestamp": TEXT,
        "account_from": TEXT,
        "account_to": TEXT,
        "amount": DOUBLE,
        "currency": TEXT,
        "transaction_type": TEXT,
        "description": TEXT,
        "channel": TEXT,
    },
    key=("transaction_id",),
    amounts=("amount",),
    dates=("transaction_date",),
    times=("transaction_timestamp",),
    booked_on="transaction_date",
)

# Core feeds present in every warehouse.
FEEDS = (CUSTOMERS, ACCOUNTS, ACCOUNT_CUSTOMER, CUSTOMER_CUSTOMER, TRANSACTIONS)

# Payment gateway transactions on the same accounts. This feed is optional and must be registered per warehouse.
GATEWAY_PAYMENTS = Feed(
    name="gateway_payments",
    columns={
        "payment_id": BIGINT,
        "transaction_date": TEXT,
        "transaction_timestamp": TEXT,
        "account_from": TEXT,
        "account_to": TEXT,
        "amount": DOUBLE,
        "currency": TEXT,
        "is_instant": BOOLEAN,
        "settled_on": DATE,
    },
    key=("payment_id",),
    amounts=("amount",),
    dates=("transaction_date",),
    times=("transaction_timestamp",),
    booked_on="transaction_date",
)
