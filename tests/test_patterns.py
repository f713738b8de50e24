"""Test round-trip and pass-through detection against a brute-force search over synthetic transfers."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from tellerlake.monitoring import circuits, patterns
from tests.support import assert_same_rows, create_df, rows_of

TRANSFER_SCHEMA = "transaction_id int, account_from string, account_to string, transaction_timestamp timestamp, amount decimal(18,2)"
HOUR = timedelta(hours=1)


def generate_random_transfers(seed: int) -> list[tuple]:
    """Generate transfers, about half from a to b. Many are simultaneous, 1s apart, or 1h +/- 1s apart."""
    rng = random.Random(seed)
    return [
        (
            txn_id,
            *(rng.sample("abcde", 2) if txn_id % 2 else "ab"),
            datetime(1969, 12, 31, 22)
            + timedelta(minutes=20 * rng.randrange(12), seconds=rng.randrange(-1, 2)),
            Decimal(rng.choice([60_000, 400_000])),
        )
        for txn_id in range(240)
    ]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("ratio", [1, 1000], ids=["condensed", "copied"])
def test_round_trips_match_brute_force(spark, monkeypatch, ratio, seed):
    monkeypatch.setattr(circuits, "BUSY_LEG_RATIO", ratio)
    transfers = generate_random_transfers(seed)
    expected = []
    for txn_id, a, b, first_ts, amount in transfers:
        return_times = [
            third_ts
            for _, second_from, c, second_ts, _ in transfers
            if second_from == b and second_ts > first_ts
            for _, third_from, third_to, third_ts, _ in transfers
            if (third_from, third_to) == (c, a)
            and second_ts < third_ts <= first_ts + HOUR
        ]
        if return_times:
            expected.append(
                (txn_id, a, first_ts, amount, len(return_times), min(return_times))
            )
    assert {row[1] for row in expected} == set("abcde")
    assert_same_rows(
        circuits.detect_round_trips(
            create_df(spark, TRANSFER_SCHEMA, transfers), hours=1
        ),
        expected,
    )


def test_hub_to_hub_edge_is_not_replicated_per_cycle(spark):
    """Replicating the edge's transfers for each cycle would produce over a billion rows."""
    num_cycles = 15_000
    legs_expr = """inline(array(
        struct('a' account_from, 'b' account_to, id second),
        struct('b' account_from, string(id) account_to, 100000 + id second),
        struct(string(id) account_from, 'a' account_to, 200000 + id second)))"""
    transfers_df = spark.range(num_cycles).selectExpr(
        "id transaction_id", "60000 amount", legs_expr
    )
    round_trips_df = circuits.detect_round_trips(
        transfers_df.withColumn("transaction_timestamp", timestamp_seconds("second"))
    )
    summary_df = round_trips_df.groupBy(
        "account_id", "trip_count", unix_seconds("first_return_at")
    ).count()
    assert rows_of(summary_df) == [("a", num_cycles, 200_000, num_cycles)]


def test_pass_throughs_match_brute_force(spark):
    transfers = generate_random_transfers(0)
    expected = []
    for txn_id, _, account, received_at, amount in transfers:
        outflows = [
            row[4]
            for row in transfers
            if row[1] == account and received_at < row[3] <= received_at + HOUR
        ]
        if sum(outflows) >= amount * Decimal("0.9"):
            expected.append(
                (txn_id, account, received_at, amount, len(outflows), sum(outflows))
            )
    assert 0 < len(expected) < len(transfers)
    assert_same_rows(
        patterns.detect_pass_throughs(
            create_df(spark, TRANSFER_SCHEMA, transfers), hours=1
        ),
        expected,
    )
