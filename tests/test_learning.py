"""Evaluate the models on unseen data or against brute-force reference implementations."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from tellerlake.learning import anomalies, queries
from tellerlake.learning.segments import SegmentModel
from tellerlake.learning.suspicion import SuspicionModel, quality
from tests.support import (
    assert_same_rows,
    create_df,
    rows_of,
    sample_archive_path,
    fetch_sql_rows,
)

TRAINING_EXAMPLE_SCHEMA = (
    "label int, amount decimal(18,2), risk_score bigint, transaction_timestamp timestamp, "
    "transaction_type string, channel string"
)
BEHAVIOUR_SCHEMA = (
    "txn_count bigint, total_volume decimal(28,2), counterparty_count bigint"
)


def get_recent_labels(data_dir: str) -> dict[str, int | None]:
    query = (
        "SELECT transaction_id, label FROM current_transactions LEFT JOIN transaction_labels USING (transaction_id) "
        "WHERE transaction_date >= '2026-05-20'"
    )
    return dict(
        fetch_sql_rows(data_dir, "current_transactions, transaction_labels", query)
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels):
    model = SuspicionModel.train(create_df(spark, TRAINING_EXAMPLE_SCHEMA, zip(labels)))
    test_df = create_df(
        spark, TRAINING_EXAMPLE_SCHEMA, [(), (None, Decimal(10**6), 90)]
    )
    assert test_df.select(model.score()).distinct().count() == 1


def test_suspicion_model_is_unchanged_after_save_and_load(spark, warehouse):
    train_df = create_df(
        spark,
        TRAINING_EXAMPLE_SCHEMA,
        [(0, Decimal(5), 10), (1, Decimal(10**6), 90)] * 5,
    )
    model = SuspicionModel.train(train_df)
    model.save(warehouse)
    assert SuspicionModel.load(warehouse) == model
    metrics_df = quality(train_df.withColumn("score", model.score())).drop(
        "brier_score"
    )
    assert rows_of(metrics_df) == [(10, 5, 1.0)]


def compute_squared_centroid_distances(
    points: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to the centroid of each non-empty segment."""
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_min_clustering_cost(points: np.ndarray, starts: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        squared_distances = (
            (points[:, None] - rng.choice(points, 5, replace=False)) ** 2
        ).sum(axis=2)
        for _ in range(40):
            squared_distances = compute_squared_centroid_distances(
                points, squared_distances.argmin(axis=1)
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_best_kmeans_restart(spark):
    rows = rows_of(queries.customer_segments(spark, sample_archive_path("sf0.01")))
    log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    segments = np.array([row[4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    squared_distances = compute_squared_centroid_distances(points, segments)
    assert set(segments) == set(range(5))
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert squared_distances[
        np.arange(len(rows)), segments
    ].sum() <= 1.1 * compute_min_clustering_cost(points, starts=50)


@pytest.mark.parametrize("archive", ["awkward", "empty"])
def test_every_sending_customer_gets_a_segment(spark, archives, archive):
    query = (
        "SELECT customer_from, count(*), sum(amount), count(DISTINCT account_to), true FROM enrich_transactions "
        "WHERE amount > 0 AND customer_from IS NOT NULL GROUP BY customer_from"
    )
    actual_df = queries.customer_segments(spark, archives[archive]).withColumn(
        "segment", col("segment").between(0, 4)
    )
    assert_same_rows(
        actual_df, fetch_sql_rows(archives[archive], "enrich_transactions", query)
    )


def test_saved_segment_model_assigns_new_customers(spark, warehouse):
    train_df = create_df(
        spark, BEHAVIOUR_SCHEMA, [(1, Decimal(10), 1), (900, Decimal(10**6), 1)] * 3
    )
    SegmentModel.train(train_df).save(warehouse)
    test_df = create_df(
        spark, BEHAVIOUR_SCHEMA, [(2, Decimal(30), 2), (500, Decimal(10**7), 0)]
    )
    assert rows_of(SegmentModel.load(warehouse).assign(test_df).select("segment")) == [
        (0,),
        (1,),
    ]


def test_injected_anomalies_are_flagged_against_account_or_peer_baselines(spark):
    """Use synthetic payments in which households send about 50 a day and firms about 20000."""
    rng = random.Random(0)
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(62)]
    base_amounts = {
        f"{kind}{i}": amount
        for kind, amount in (("home", 50), ("firm", 20_000))
        for i in range(20)
    }
    normal_rows = [
        (account, day, "shop", Decimal(round(amount * rng.uniform(0.6, 1.6))))
        for account, amount in base_amounts.items()
        for day in days[:60]
    ]
    anomalous_rows = [
        ("home0", days[60], "shop", Decimal(20_000)),
        ("home newcomer", days[60], "shop", Decimal(45_000)),
        *[("firm0", days[60], f"mule{i}", Decimal(700)) for i in range(30)],
        ("home1", days[61], "already alerted", Decimal(60_000)),
    ]
    schema = "account_from string, transaction_date date, account_to string, amount decimal(18,2)"
    account_types = [
        (account, account[:4]) for account in (*base_amounts, "home newcomer")
    ]

    unflagged_df = anomalies.get_unflagged_account_days(
        create_df(spark, schema, normal_rows + anomalous_rows)
    )
    baselines = anomalies.fit_baselines(
        unflagged_df,
        create_df(spark, "account_id string, account_type string", account_types),
    )
    anomalous_df = (
        anomalies.score_account_days(unflagged_df, baselines)
        .filter("is_anomalous")
        .select("account_id", "transaction_date")
    )
    assert_same_rows(
        anomalous_df,
        [("home0", days[60]), ("home newcomer", days[60]), ("firm0", days[60])],
    )


@pytest.mark.parametrize("archive", ["awkward", "empty"])
def test_every_unflagged_account_day_gets_a_finite_score(spark, archives, archive):
    query = (
        "SELECT account_from, transaction_date, true FROM current_transactions "
        "WHERE amount > 0 AND account_from IS NOT NULL AND transaction_date IS NOT NULL "
        "GROUP BY account_from, transaction_date HAVING max(amount) <= 50000"
    )
    scores_df = queries.account_anomaly_scores(spark, archives[archive])
    actual_df = scores_df.select(
        "account_id", "transaction_date", col("anomaly_score").between(0, 1000)
    )
    assert_same_rows(
        actual_df, fetch_sql_rows(archives[archive], "current_transactions", query)
    )
