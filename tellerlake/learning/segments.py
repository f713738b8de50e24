"""Customer segmentation by outgoing transaction behaviour, using k-means."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tellerlake.concurrency import run_concurrently
from tellerlake.errors import ModelNotTrainedError
from tellerlake.functions.measures import sum_money
from tellerlake.marts.parties import with_owner
from tellerlake.model.types import DOUBLE, schema_of
from tellerlake.sources.frames import create_small_df
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import Warehouse

FEATURE_COLUMNS = ("txn_count", "total_volume", "counterparty_count")

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3

_MODEL_SCHEMA = schema_of(
    means=ArrayType(DOUBLE),
    spreads=ArrayType(DOUBLE),
    centres=ArrayType(ArrayType(DOUBLE)),
)


def build_sender_features(transactions: DataFrame, links: DataFrame) -> DataFrame:
    """Compute transaction count, total volume and counterparty count per sending customer, for positive amounts."""
    return (
        with_owner(
            transactions.filter(col("amount") > 0),
            links,
            "account_from",
            "customer_id",
            "inner",
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("txn_count"),
            sum_money("amount").alias("total_volume"),
            count_distinct("account_to").alias("counterparty_count"),
        )
    )


def _get_model_table(warehouse: Warehouse) -> Table:
    return Table(warehouse.spark, warehouse.path("models", "segments"), _MODEL_SCHEMA)


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    """Return z-scores of the log-transformed features. A constant feature carries no information and maps to 0."""
    return [
        (log1p(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and standardized segment centroids, ordered from least to most active."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def train(cls, sender_features: DataFrame, num_segments: int = 5) -> "SegmentModel":
        """Train on the output of ``build_sender_features``, which is read several times and should be materialized."""
        log_features = [log1p(feature) for feature in FEATURE_COLUMNS]
        means, stddevs = sender_features.agg(
            array(*map(avg, log_features)),
            array(
                *[
                    when(F.min(column) < F.max(column), stddev_pop(column))
                    for column in log_features
                ]
            ),
        ).first()
        if not any(stddevs):
            return cls(means, stddevs, [[0.0] * len(FEATURE_COLUMNS)])
        vectors = sender_features.select(
            array_to_vector(array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005)
            for seed in range(NUM_INITIALIZATIONS)
        ]
        models = run_concurrently(
            sender_features.sparkSession,
            {kmeans.uid: partial(kmeans.fit, vectors) for kmeans in estimators},
        )
        best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            stddevs,
            sorted(
                (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
            ),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "SegmentModel":
        if row := _get_model_table(warehouse).read().first():
            return cls(*row)
        raise ModelNotTrainedError(f"{warehouse.root} holds no segment model")

    def save(self, warehouse: Warehouse) -> None:
        _get_model_table(warehouse).replace(
            create_small_df(warehouse.spark, [vars(self)], _MODEL_SCHEMA)
        )

    def assign(self, sender_features: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        scaled_features = _standardize_features(self.means, self.spreads)
        distances = [
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in self.centres
        ]
        candidates = [
            struct(distance.alias("gap"), lit(i).alias("number"))
            for i, distance in enumerate(distances)
        ]
        return sender_features.withColumn(
            "segment", array_min(array(*candidates))["number"]
        )
