"""Queries that train a model, save it to the ``store_in`` warehouse (temporary by default), and apply it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.learning import anomalies
from tellerlake.learning.segments import SegmentModel, build_sender_features
from tellerlake.learning.suspicion import SuspicionModel, quality, with_sender_risk
from tellerlake.marts.gold_tables import RECENT_DAYS
from tellerlake.model.dates import TODAY
from tellerlake.model.feeds import ACCOUNT_CUSTOMER, ACCOUNTS, TRANSACTIONS
from tellerlake.scratch import materialize
from tellerlake.sources.feed_source import open_source
from tellerlake.sources.tables import overwrite_table
from tellerlake.sources.warehouse import output_warehouse


def customer_segments(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Train and save a five-segment model, and return each sending customer's features and segment."""
    source = open_source(spark, data_dir)
    sender_features = materialize(
        build_sender_features(
            source.current(TRANSACTIONS), source.current(ACCOUNT_CUSTOMER)
        )
    )
    model = SegmentModel.train(sender_features)
    model.save(output_warehouse(spark, store_in))
    return model.assign(sender_features)


def account_anomaly_scores(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Fit and save account baselines, and return anomaly scores for the account days that triggered no rule."""
    source = open_source(spark, data_dir)
    warehouse = output_warehouse(spark, store_in)
    account_days = materialize(
        anomalies.get_unflagged_account_days(source.current(TRANSACTIONS))
    )
    baselines = anomalies.fit_baselines(account_days, source.current(ACCOUNTS))
    return anomalies.score_account_days(
        account_days,
        overwrite_table(baselines, warehouse.path("models", "account_baselines")),
    )
