"""Streaming transaction monitoring. Input rows must include their ``drop_date``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from tellerlake.functions.measures import MONEY_TOTAL_TYPE, sum_money
from tellerlake.functions.parsing import (
    MONEY_TYPE,
    parse_money,
    parse_timestamp,
    utc_date,
)
from tellerlake.marts.gold_tables import explode_rule_hits
from tellerlake.marts.parties import senders
from tellerlake.marts.totals import AccountTotals
from tellerlake.model.feeds import ACCOUNT_CUSTOMER, CUSTOMERS, TRANSACTIONS
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.model.types import BIGINT, DATE, TEXT, TIMESTAMP, schema_of
from tellerlake.operators.joins import lookup_join, union_all
from tellerlake.operators.placement import (
    deduplicate_hot_keys_and_repartition,
    split_for_aggregation,
)
from tellerlake.operators.ranking import first_per_key
from tellerlake.sources.landing import LandingArea, read_as_declared
from tellerlake.sources.layout import Layout
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.runner import run_available_now

_ALERTS_SCHEMA = schema_of(
    transaction_id=TEXT,
    alert_type=TEXT,
    severity=TEXT,
    raised_on=DATE,
    account_id=TEXT,
    customer_id=TEXT,
    amount=MONEY_TYPE,
)
_PAYMENT_COLUMNS = ("transaction_id", "drop_date", "account_from", "amount")
_IDS_SCHEMA = schema_of(transaction_id=TEXT)
_WINDOW_COLUMNS = {
    "account_id": TEXT,
    "window_start": TIMESTAMP,
    "window_end": TIMESTAMP,
}
_TRANSACTION_LAYOUT = Layout(bucket_by="transaction_id")


def run_landing_streams(
    warehouse: Warehouse,
    landing: LandingArea,
    rules: Rules = DEFAULT_RULES,
    compact: bool = False,
) -> dict[str, DataFrame]:
    """Run the alert, velocity and account totals streams on new transaction files and return their output tables.

    Only the sender lookup depends on silver, so this can run as soon as a file lands, ahead of the daily job.
    Each run adds a folder to the tables keyed by transaction ID; set ``compact`` to compact them afterwards.
    """
    spark = warehouse.spark
    senders_df = senders(
        warehouse.current(ACCOUNT_CUSTOMER), warehouse.current(CUSTOMERS)
    )
    alerts = AlertStream(spark, warehouse.path("live", "alerts"), senders_df, rules)
    velocity = VelocityMonitor(spark, warehouse.path("live", "velocity"))
    totals = AccountTotals(spark, warehouse.path("live", "account_totals"), rules)

    def run_stream(job: AlertStream | VelocityMonitor | AccountTotals) -> None:
        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            if paths := [path for (path,) in files_df.select("path").collect()]:
                job.apply(read_as_declared(spark, TRANSACTIONS, paths), batch_id)

        # Stream file paths: a row stream has a fixed schema and would be permanently blocked by a mismatched file.
        run_available_now(
            landing.parts(TRANSACTIONS, streaming=True),
            f"{job.path}/_checkpoint",
            process_batch,
        )

    for job in (alerts, velocity, totals):
        run_stream(job)
    for table in (alerts.alerts, velocity.counted, totals.postings) if compact else ():
        table.compact()
    return {
        "alerts": alerts.alerts.read(),
        "bursts": velocity.bursts(),
        "totals": totals.read(),
    }


def keep_totals(totals: AccountTotals, drops: DataFrame) -> None:
    """Apply each micro-batch to the stored daily account totals, retracting amounts superseded by corrections."""
    run_available_now(drops, f"{totals.path}/_checkpoint", totals.apply)


class AlertStream:
    """Emits one alert per transaction and rule, on the first delivery that triggers the rule.

    ``senders_df`` is a static lookup of each account's owner and their risk score. Drops must arrive in date order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        senders_df: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        self.path = path
        self.alerts = Table(
            spark,
            path,
            _ALERTS_SCHEMA,
            ["transaction_id", "alert_type"],
            _TRANSACTION_LAYOUT,
        )
        self.senders = senders_df
        self.rules = rules

    def run(self, drops: DataFrame) -> None:
        run_available_now(
            drops.select(*_PAYMENT_COLUMNS), f"{self.path}/_checkpoint", self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the new alerts triggered by a micro-batch. Batches that are already committed are skipped."""
        if self.alerts.has_batch(batch_id):
            return
        payments_df = batch_df.select(*_PAYMENT_COLUMNS).withColumn(
            "amount", parse_money(col("amount"))
        )
        candidates_df = payments_df.filter(self.rules.triggers_any())
        hits_df = explode_rule_hits(
            lookup_join(candidates_df, self.senders, ["account_from"]), self.rules
        )
        first_hits_df = first_per_key(
            hits_df, self.alerts.key, ["drop_date"]
        ).withColumnsRenamed(
            {
                "drop_date": "raised_on",
                "account_from": "account_id",
                "customer_from": "customer_id",
            }
        )
        self.alerts.append(self.alerts.unseen(first_hits_df), batch_id=batch_id)


class VelocityMonitor:
    """Flags one-hour windows, sliding every 30 minutes, in which an account sent at least ``min_payments`` payments.

    Only a transaction's first delivery is counted. Drops must arrive in date order.

    Attributes:
        counted: IDs of processed transactions. Batches are deduplicated against this table without shuffling it.
        windows: Payment count and total per account and window. A batch rewrites only the affected daily partitions.
    """

    def __init__(self, spark: SparkSession, path: str, min_payments: int = 5):
        window_layout = Layout({"day": utc_date(col("window_start")).cast(TEXT)})
        window_schema = schema_of(
            **_WINDOW_COLUMNS, txn_count=BIGINT, total_amount=MONEY_TOTAL_TYPE
        )
        self.path = path
        self.counted = Table(
            spark,
            f"{path}/counted",
            _IDS_SCHEMA,
            _IDS_SCHEMA.names,
            _TRANSACTION_LAYOUT,
        )
        self.windows = Table(
            spark,
            f"{path}/windows",
            window_schema,
            list(_WINDOW_COLUMNS),
            window_layout,
        )
        self.least_payments = min_payments

    def run(self, drops: DataFrame) -> None:
        run_available_now(
            drops.select(*_PAYMENT_COLUMNS, "transaction_timestamp"),
            f"{self.path}/_checkpoint",
            self.apply,
        )

    def bursts(self) -> DataFrame:
        """Return the windows whose payment count meets the threshold."""
        return self.windows.read().filter(col("txn_count") >= self.least_payments)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add new payments to the windows. IDs are committed last, so a retry after a crash finds the same payments."""
        if not self.counted.has_batch(batch_id):
            payments_df = batch_df.select(
                "transaction_id",
                "drop_date",
                col("account_from").alias("account_id"),
                parse_timestamp(col("transaction_timestamp")).alias("sent_at"),
                parse_money(col("amount")).alias("amount"),
            )
            repartitioned_df = deduplicate_hot_keys_and_repartition(
                payments_df, ["transaction_id"]
            )
            new_payments_df = self.counted.unseen(
                first_per_key(repartitioned_df, ["transaction_id"], ["drop_date"])
            )
            self.windows.fold_in(
                _assign_sliding_windows(new_payments_df),
                lambda existing_df, new_df: _aggregate_windows(
                    existing_df.union(new_df)
                ),
                batch_id,
            )
            self.counted.append(new_payments_df, batch_id=batch_id)


def _aggregate_windows(windows_df: DataFrame) -> DataFrame:
    """Aggregate by account and window. Most windows hold one payment, so only hot keys are summed before the shuffle."""
    agg_exprs = F.sum("txn_count").alias("txn_count"), sum_money("total_amount").alias(
        "total_amount"
    )
    return union_all(
        [
            df.groupBy(*_WINDOW_COLUMNS).agg(*agg_exprs)
            for df in split_for_aggregation(windows_df, ["account_id"])
        ]
    )


def _assign_sliding_windows(payments_df: DataFrame) -> DataFrame:
    """Assign each payment to its two overlapping windows, dropping rows with a null account or timestamp."""
    windowed_df = payments_df.dropna(subset=["account_id", "sent_at"]).withColumn(
        "window", window("sent_at", "1 hour", "30 minutes")
    )
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return windowed_df.select(
        "account_id",
        *bounds,
        lit(1).alias("txn_count"),
        col("amount").alias("total_amount"),
    )
