"""Data quality checks for the transaction feed. ``drops`` holds its raw rows, with a ``drop_date`` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    nullif,
    size,
    struct,
    when,
)

from tellerlake.concurrency import run_concurrently
from tellerlake.functions.measures import (
    all_matching_labels,
    first_matching_label,
    sum_money,
)
from tellerlake.functions.names import canonical_id
from tellerlake.model.feeds import TRANSACTIONS
from tellerlake.operators.joins import lookup_join
from tellerlake.operators.placement import deduplicate_hot_keys_and_repartition
from tellerlake.operators.ranking import first_per_key
from tellerlake.operators.series import reaches_percentile
from tellerlake.quality.expectations import is_too_long
from tellerlake.sources.logs import RunStep
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import Warehouse

DELIVERY_KEY = ("transaction_id", "drop_date")
ACCOUNT_PREFIX = "ACC"


def _deduplicate_deliveries(drops: DataFrame) -> DataFrame:
    return first_per_key(drops, DELIVERY_KEY, ["drop_date"])


def _known(accounts: DataFrame, join_key: str) -> DataFrame:
    return accounts.groupBy(col("account_id").alias(join_key)).agg(
        lit(True).alias("is_known")
    )


def with_failed_casts(drops: DataFrame) -> DataFrame:
    """Deduplicate and cast the deliveries, listing in ``failed_casts`` the columns that could not be parsed."""
    casts = TRANSACTIONS.typed_values()
    failed = all_matching_labels(
        {name: col(name).isNotNull() & value.isNull() for name, value in casts.items()}
    )
    return _deduplicate_deliveries(
        deduplicate_hot_keys_and_repartition(drops, DELIVERY_KEY)
    ).withColumns({**casts, "failed_casts": failed})


def rejection_reasons() -> Column:
    """Return an array of a transaction's rejection reasons. Negative amounts and unparseable times are allowed."""
    casts = TRANSACTIONS.typed_values()
    sender, receiver = (
        nullif(col(name), lit("")) for name in ("account_from", "account_to")
    )
    return all_matching_labels(
        {
            "bad_date": casts["transaction_date"].isNull(),
            "bad_amount": casts["amount"].isNull(),
            "no_sender": sender.isNull(),
            "no_receiver": receiver.isNull(),
            "self_transfer": sender == receiver,
            "too_long": is_too_long(col("description")),
        }
    )


def validate_and_quarantine(
    warehouse: Warehouse, drops: DataFrame, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Cast and stage valid deliveries, and quarantine invalid ones in raw form with their ``reasons``.

    Both row counts are logged. Returns the written tables as ``(accepted, rejected)``.
    """
    validated = deduplicate_hot_keys_and_repartition(drops, DELIVERY_KEY).withColumn(
        "reasons", rejection_reasons()
    )
    is_valid = size("reasons") == 0

    def write_table(layer: str, name: str, df: DataFrame) -> DataFrame:
        table = Table(warehouse.spark, warehouse.path(layer, name), df.schema)
        with warehouse.run_log.logged(RunStep(run_id, layer, name)) as outcome:
            outcome.inserted = table.replace(df)
        return table.read()

    # Duplicates have the same validation result, so split before deduplicating to shuffle each row only once.
    accepted = TRANSACTIONS.typed(
        _deduplicate_deliveries(validated.filter(is_valid).drop("reasons"))
    )
    rejected = _deduplicate_deliveries(validated.filter(~is_valid))
    results = run_concurrently(
        warehouse.spark,
        {
            "accepted": lambda: write_table(
                "staging", "accepted_transactions", accepted
            ),
            "rejected": lambda: write_table("quarantine", "transactions", rejected),
        },
    )
    return results["accepted"], results["rejected"]


def canonical_account_ids(drops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each raw account ID with its canonical ID, its usage count and whether it exists in ``accounts``."""
    id_mapping = (
        drops.select(explode(array("account_from", "account_to")).alias("raw_id"))
        .dropna()
        .groupBy("raw_id")
        .agg(count("*").alias("uses"))
        .select(
            "raw_id",
            canonical_id(ACCOUNT_PREFIX, col("raw_id")).alias("canonical_id"),
            "uses",
        )
    )
    return lookup_join(
        id_mapping, _known(accounts, "canonical_id"), ["canonical_id"]
    ).fillna({"is_known": False})


def reconcile_drops(drops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Break down each drop's row count and amount by outcome (``fate``). The totals per drop match bronze."""
    deliveries = (
        TRANSACTIONS.typed(drops)
        .groupBy(*DELIVERY_KEY, "transaction_date", "account_from", "amount")
        .agg(count("*").alias("copies"))
        .withColumn(
            "last_drop_date",
            F.max("drop_date").over(Window.partitionBy("transaction_id")),
        )
    )
    exclusions = {
        "superseded": col("drop_date") < col("last_drop_date"),
        "bad_date": col("transaction_date").isNull(),
        "unknown_account": col("is_known").isNull(),
    }
    outcomes = array(
        struct(
            first_matching_label(exclusions, "reportable").alias("fate"),
            lit(1).cast("bigint").alias("rows"),
        ),
        struct(lit("repeat").alias("fate"), (col("copies") - 1).alias("rows")),
    )
    return (
        lookup_join(deliveries, _known(accounts, "account_from"), ["account_from"])
        .select("drop_date", "amount", inline(outcomes))
        .filter(col("rows") > 0)
        .groupBy("drop_date", "fate")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_money(col("amount") * col("rows")).alias("amount_total"),
        )
    )


def compute_arrival_delays(drops: DataFrame) -> DataFrame:
    """Compute arrival delays in days and the last delivery date, including resends, for each transaction date."""
    arrivals = (
        TRANSACTIONS.typed(drops)
        .groupBy("transaction_id")
        .agg(
            max_by("transaction_date", "drop_date").alias("transaction_date"),
            F.min("drop_date").alias("first_drop"),
            F.max("drop_date").alias("last_drop"),
        )
    )
    histogram = (
        arrivals.filter(col("transaction_date").isNotNull())
        .groupBy(
            "transaction_date",
            datediff("first_drop", "transaction_date").alias("delay"),
        )
        .agg(
            count("*").alias("n"),
            count_if(col("first_drop") < col("last_drop")).alias("resent"),
            F.max("last_drop").alias("last_drop"),
        )
    )
    delay, txn_count = col("delay"), col("n")
    return (
        histogram.withColumn(
            "covers_most",
            reaches_percentile(["transaction_date"], "delay", "n", percent=99),
        )
        .groupBy("transaction_date")
        .agg(
            F.sum(txn_count).alias("txn_count"),
            F.sum(when(delay > 0, txn_count).otherwise(0)).alias("late_count"),
            F.sum(when(delay < 0, txn_count).otherwise(0)).alias("early_count"),
            F.sum("resent").alias("resent_count"),
            F.min(when(col("covers_most"), delay)).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
            F.max("last_drop").alias("settled_on"),
        )
    )
