"""Maintain daily account totals incrementally, without full rebuilds."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, when

from tellerlake.functions.measures import (
    MONEY_TOTAL_TYPE,
    first_matching_label,
    zero_if_null,
)
from tellerlake.functions.parsing import MONEY_TYPE
from tellerlake.model.feeds import TRANSACTIONS
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.model.types import BIGINT, DATE, TEXT, schema_of
from tellerlake.operators.ranking import first_per_key
from tellerlake.sources.layout import Layout, daily_layout
from tellerlake.sources.tables import Table

# The transactions feed, restricted to the columns that affect the totals.
POSTINGS_FEED = TRANSACTIONS.tracking("transaction_date", "account_from", "amount")

KEY = ("account_id", "transaction_date")
MEASURES = {
    "txn_count": BIGINT,
    "total_amount": MONEY_TOTAL_TYPE,
    "high_value_count": BIGINT,
}

_TOTALS_SCHEMA = schema_of(
    account_id=TEXT,
    transaction_date=DATE,
    old=schema_of(**MEASURES),
    new=schema_of(**MEASURES),
    batch_id=BIGINT,
)
_POSTINGS_SCHEMA = schema_of(
    transaction_id=TEXT,
    drop_date=DATE,
    batch_id=BIGINT,
    account_id=TEXT,
    transaction_date=DATE,
    amount=MONEY_TYPE,
)


class AccountTotals:
    """Daily outgoing totals per account, based on the latest version of each transaction.

    A batch reads and rewrites totals only for the affected dates. Postings are append-only.

    Attributes:
        totals: Measures per account and day, before (``old``) and after (``new``) the last batch that
            changed them. If corrections leave no transactions, the row is soft-deleted by setting ``new`` to null.
        postings: A log of applied transaction versions, used to reverse them when a correction arrives.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self.path = path
        self.totals = Table(
            spark,
            f"{path}/totals",
            _TOTALS_SCHEMA,
            KEY,
            daily_layout("transaction_date"),
        )
        self.postings = Table(
            spark,
            f"{path}/postings",
            _POSTINGS_SCHEMA,
            layout=Layout(bucket_by="transaction_id"),
        )
        self.rules = rules

    def read(self) -> DataFrame:
        """Return the current totals, equivalent to a full rebuild from all applied batches."""
        return self.totals.read().filter(col("new").isNotNull()).select(*KEY, "new.*")

    def apply(self, drops: DataFrame, batch_id: int) -> None:
        """Apply a batch of transactions. Drop dates may arrive out of order, but batch IDs must increase.

        Postings are published last to keep retries idempotent. Before that, a retry computes the same deltas and
        skips the merge if the totals already include the batch; afterwards, the whole batch is skipped.
        """
        published_version = self.postings.version()
        if batch_id <= published_version.batch_id:
            return
        latest_txns = POSTINGS_FEED.typed(
            first_per_key(drops, POSTINGS_FEED.key, [desc("drop_date")])
        )
        postings = latest_txns.withColumns(
            {"account_id": col("account_from"), "batch_id": lit(batch_id)}
        )
        staged_version, _ = self.postings.write(
            postings, replace(published_version, folders=())
        )
        with self.postings.bucketed(published_version) as existing_postings:
            differences = self._differences(
                self.postings.read(version=staged_version), existing_postings
            )
            self.totals.fold_in(differences, partial(_apply_deltas, batch_id), batch_id)
        self.postings.publish(
            staged_version,
            folders=[*published_version.folders, *staged_version.folders],
            batch_id=batch_id,
        )

    def last_changes(self) -> DataFrame:
        """Return the counts and sums changed by the last batch, with ``action`` 'insert', 'update' or 'delete'."""
        action = first_matching_label(
            {"insert": col("old").isNull(), "delete": col("new").isNull()},
            otherwise="update",
        )
        return (
            self.totals.read()
            .filter(col("batch_id") == self.totals.version().batch_id)
            .select(
                *KEY,
                action.alias("action"),
                col("old.txn_count").alias("old_count"),
                col("old.total_amount").alias("old_amount"),
                col("new.txn_count").alias("new_count"),
                col("new.total_amount").alias("new_amount"),
            )
            .filter(
                ~(
                    col("old_count").eqNullSafe(col("new_count"))
                    & (col("old_amount") == col("new_amount"))
                )
            )
        )

    def _differences(
        self, incoming_postings: DataFrame, existing_postings: DataFrame
    ) -> DataFrame:
        """Compute net deltas per account and day: incoming postings minus the postings they supersede."""
        matched_postings = existing_postings.join(
            incoming_postings, "transaction_id", "left_semi"
        )
        latest_applied = first_per_key(
            matched_postings, POSTINGS_FEED.key, [desc("drop_date"), desc("batch_id")]
        )

        def build_entry(sign: int) -> Column:
            return struct(*KEY, "amount", lit(sign).alias("sign"))

        reversals = latest_applied.select(
            "transaction_id",
            col("drop_date").alias("counted_on"),
            build_entry(-1).alias("reversal"),
        )
        sign = col("sign")
        return (
            incoming_postings.join(reversals, "transaction_id", "left")
            .filter(
                col("counted_on").isNull() | (col("drop_date") >= col("counted_on"))
            )
            .select(inline(array(build_entry(1), "reversal")))
            .dropna(subset=KEY)
            .groupBy(*KEY)
            .agg(
                F.sum(sign).alias("txn_count"),
                F.sum(when(sign > 0, col("amount")).otherwise(-col("amount"))).alias(
                    "total_amount"
                ),
                F.sum(when(self.rules.is_high_value(), sign)).alias("high_value_count"),
            )
        )


def _apply_deltas(
    batch_id: int, stored: DataFrame, differences: DataFrame
) -> DataFrame:
    """Merge deltas into the stored totals, updating ``old``, ``new`` and ``batch_id`` only on changed rows."""
    summed_measures = struct(
        *[
            (zero_if_null(f"new.{name}") + zero_if_null(name)).cast(dtype).alias(name)
            for name, dtype in MEASURES.items()
        ]
    )
    new_measures = when(summed_measures["txn_count"] > 0, summed_measures)
    updates = {"old": col("new"), "new": new_measures, "batch_id": lit(batch_id)}
    is_changed = ~new_measures.eqNullSafe(col("new"))
    return stored.join(differences, list(KEY), "full").select(
        *KEY,
        *[
            when(is_changed, value).otherwise(col(name)).alias(name)
            for name, value in updates.items()
        ],
    )
