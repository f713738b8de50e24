"""Logistic regression trained on investigators' review outcomes, with interpretable weights for auditing."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    when,
)

from tellerlake.errors import ModelNotTrainedError
from tellerlake.functions.parsing import utc_hour
from tellerlake.marts.parties import senders
from tellerlake.model.codes import CHANNELS, TRANSACTION_TYPES
from tellerlake.model.feeds import ACCOUNT_CUSTOMER, CUSTOMERS, TRANSACTIONS
from tellerlake.model.rules import DEFAULT_RULES
from tellerlake.model.types import BIGINT, DOUBLE, TEXT, schema_of
from tellerlake.operators.joins import lookup_join
from tellerlake.scratch import materialize_with_metrics
from tellerlake.sources.feed_source import FeedSource
from tellerlake.sources.frames import create_small_df
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import Warehouse

INTERCEPT = "intercept"
NIGHT_END_HOUR = 6
REGULARIZATION = 0.005

# Further digits depend on the floating-point summation order across tasks and would differ between runs.
WEIGHT_DECIMALS = 4

_WEIGHTS_SCHEMA = schema_of(feature=TEXT, weight=DOUBLE)
_METRICS_SCHEMA = schema_of(
    labelled=BIGINT, confirmed=BIGINT, brier_score=DOUBLE, area_under_roc=DOUBLE
)


def features() -> dict[str, Column]:
    """Return non-null numeric features for a transaction and its sender's ``risk_score``. No review data is used."""
    amount = col("amount")
    risk = col("risk_score")
    has_valid_risk = risk.between(0, 100)
    raw_features = {
        "log_amount": log1p(F.abs(amount)),
        "amount_missing": amount.isNull(),
        "under_threshold": amount.between(
            DEFAULT_RULES.high_value // 2, DEFAULT_RULES.high_value
        ),
        "high_value": DEFAULT_RULES.is_high_value(),
        "very_high_value": DEFAULT_RULES.is_very_high_value(),
        "at_night": utc_hour(col("transaction_timestamp")) < NIGHT_END_HOUR,
        "risk": when(has_valid_risk, risk / 100),
        "risk_known": has_valid_risk,
        **{
            f"type={txn_type}": col("transaction_type") == txn_type
            for txn_type in TRANSACTION_TYPES
        },
        **{f"channel={channel}": col("channel") == channel for channel in CHANNELS},
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in raw_features.items()
    }


@dataclass(frozen=True)
class SuspicionModel:
    """Intercept and feature weights for the log-odds that a transaction is confirmed as suspicious."""

    weights: dict[str, float]

    @classmethod
    def train(cls, labelled_df: DataFrame) -> "SuspicionModel":
        """Train on transactions with ``risk_score`` and ``label``. Fit only an intercept if either class is missing."""
        feature_columns = features()
        training_df, counts = materialize_with_metrics(
            labelled_df.select(
                "label", array(*feature_columns.values()).alias("features")
            ),
            confirmed=count_if(col("label") == 1),
        )
        num_confirmed = counts["confirmed"]
        num_cleared = counts["rows"] - counts["confirmed"]
        if not (num_confirmed and num_cleared):
            return cls({INTERCEPT: math.log((num_confirmed + 1) / (num_cleared + 1))})
        estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-5)
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_columns, model.coefficients.toArray().tolist())),
        }
        return cls(
            {name: round(weight, WEIGHT_DECIMALS) for name, weight in weights.items()}
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "SuspicionModel":
        if weights := dict(_get_weights_table(warehouse).read().collect()):
            return cls(weights)
        raise ModelNotTrainedError(f"{warehouse.root} holds no suspicion model")

    def save(self, warehouse: Warehouse) -> None:
        rows = [
            {"feature": feature, "weight": weight}
            for feature, weight in self.weights.items()
        ]
        _get_weights_table(warehouse).replace(
            create_small_df(warehouse.spark, rows, _WEIGHTS_SCHEMA)
        )

    def score(self) -> Column:
        """Return the predicted probability that investigators would confirm the transaction as suspicious."""
        terms = [
            value * self.weights[name]
            for name, value in features().items()
            if name in self.weights
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.weights[INTERCEPT]))))


def _get_weights_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.spark, warehouse.path("models", "suspicion"), _WEIGHTS_SCHEMA
    )


def with_sender_risk(transactions: DataFrame, source: FeedSource) -> DataFrame:
    """Add the current ``risk_score`` of the sending account's owner, which the model requires."""
    return lookup_join(
        transactions,
        senders(source.current(ACCOUNT_CUSTOMER), source.current(CUSTOMERS)),
        ["account_from"],
    )


def score_daily_batch(warehouse: Warehouse, batch_date: date) -> DataFrame:
    """Apply the saved model to the silver transactions inserted or updated by the batch for ``batch_date``."""
    transactions = warehouse.history(TRANSACTIONS).filter(
        col("rec_start") == batch_date
    )
    score = SuspicionModel.load(warehouse).score().alias("score")
    return with_sender_risk(transactions, warehouse).select(
        "transaction_id", "transaction_date", score
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics evaluating ``score`` against ``label``. ROC AUC requires both classes."""
    label = col("label")
    metrics = (
        predictions.agg(
            count("*").alias("labelled"),
            count_if(label == 1).alias("confirmed"),
            avg((col("score") - label) ** 2).alias("brier_score"),
        )
        .first()
        .asDict()
    )
    if 0 < metrics["confirmed"] < metrics["labelled"]:
        metrics["area_under_roc"] = BinaryClassificationEvaluator(
            rawPredictionCol="score"
        ).evaluate(predictions)
    return create_small_df(predictions.sparkSession, [metrics], _METRICS_SCHEMA)
