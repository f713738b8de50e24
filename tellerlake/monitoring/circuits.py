"""Round-trip detection: funds that move from account ``a`` to ``b`` to ``c`` and back to ``a``.

Three high-volume accounts can produce too many round trips to enumerate, so trips are only counted:

1. Count transfers per edge and second. Bucket time into periods of the maximum trip duration, each of which
   also includes the next period's rows, so every window partition covers a bounded number of seconds.
2. Find three-account cycles among the distinct edges of each period.
3. Join each cycle to the per-second counts of its three legs. A leg between two hubs can belong to many cycles,
   so a skewed leg (one much busier than the other two) is merged into intervals instead of replicated.
4. Count trips with cumulative sums per cycle, then aggregate them with cumulative sums per edge.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline,
    lead,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from tellerlake.functions.parsing import SECONDS_PER_HOUR
from tellerlake.marts.parties import build_transfer_edges
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.graph import find_directed_triangles
from tellerlake.operators.joins import lookup_join
from tellerlake.operators.series import (
    period_index,
    explode_start_periods,
    sum_following,
    cumulative_sum,
)
from tellerlake.scratch import materialize, materialize_with_metrics

# A leg is merged into intervals if its per-second row count exceeds this multiple of the other two legs' total.
# Results do not depend on the value, as long as it is at least 1.
BUSY_LEG_RATIO = 16

_CYCLE_KEY = ["period", "a", "b", "c"]
_EDGE_KEY = ["period", "src", "dst"]
_EDGE_TIME_KEY = [*_EDGE_KEY, "time"]


def detect_round_trips(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES, hours: int = 168
) -> DataFrame:
    """Find high-value transfers that return to the sender via a third account in two more hops within ``hours``."""
    window_seconds = hours * SECONDS_PER_HOUR
    transfers = materialize(
        build_transfer_edges(transactions).filter(rules.is_high_value())
    )
    counts_per_second = (
        transfers.groupBy("src", "dst", "time")
        .count()
        .withColumn("period", explode_start_periods(window_seconds))
    )

    legs, metrics = materialize_with_metrics(
        _explode_cycle_legs(counts_per_second), busy=count_if("is_busy")
    )
    leg_counts = lookup_join(
        legs.filter(~col("is_busy")), counts_per_second, _EDGE_KEY, "inner"
    ).withColumn("until", col("time") + 1)
    if metrics["busy"]:
        leg_counts = leg_counts.unionByName(
            _merge_busy_leg_intervals(
                legs.filter("is_busy"), leg_counts, counts_per_second, window_seconds
            )
        )

    candidates = transfers.withColumn("period", period_index(window_seconds))
    return lookup_join(
        candidates,
        _aggregate_candidate_trips(
            candidates, _count_first_leg_trips(leg_counts, window_seconds)
        ),
        _EDGE_TIME_KEY,
        "inner",
    ).select(
        "transaction_id",
        col("src").alias("account_id"),
        timestamp_seconds("time").alias("started_at"),
        "amount",
        "trip_count",
        timestamp_seconds("first_return").alias("first_return_at"),
    )


def _min_following(
    value: Column | str, partition_cols: list[str], delay: int
) -> Column:
    """Return the minimum ``value`` among the partition's rows at least ``delay`` seconds after the current row."""
    descending_window = Window.partitionBy(*partition_cols).orderBy(desc("time"))
    return F.min(value).over(
        descending_window.rangeBetween(Window.unboundedPreceding, -delay)
    )


def _explode_cycle_legs(counts_per_second: DataFrame) -> DataFrame:
    """Return three rows per cycle, each with the ``leg`` number, its edge and the ``is_busy`` skew flag."""
    edges = counts_per_second.groupBy(*_EDGE_KEY).agg(F.count("*").alias("size"))
    leg_structs = [
        struct(
            lit(leg_number).alias("leg"), col(src).alias("src"), col(dst).alias("dst")
        )
        for leg_number, (src, dst) in enumerate(("ab", "bc", "ca"), start=1)
    ]
    cycle_legs = find_directed_triangles(
        edges.select(*_EDGE_KEY), scope="period"
    ).select("*", inline(array(*leg_structs)))
    other_legs_size = F.sum("size").over(Window.partitionBy(*_CYCLE_KEY)) - col("size")
    return lookup_join(cycle_legs, edges, _EDGE_KEY, "inner").withColumn(
        "is_busy", col("size") > other_legs_size * BUSY_LEG_RATIO
    )


def _merge_busy_leg_intervals(
    skewed_legs: DataFrame,
    unskewed_leg_counts: DataFrame,
    counts_per_second: DataFrame,
    window_seconds: int,
) -> DataFrame:
    """Merge the per-second counts of skewed legs into half-open intervals ``[time, until)``.

    Whether a transfer forms a trip with one on another leg changes only at, just after, or one window length
    away from that other transfer. All transfers between two such boundaries are equivalent, so their ``count``
    is derived from the edge's cumulative sum.
    """
    time, count = col("time"), col("count")
    boundary = explode(
        array(time - window_seconds, time, time + 1, time + window_seconds + 1)
    ).alias("time")
    boundaries = materialize(
        lookup_join(
            unskewed_leg_counts.select(*_CYCLE_KEY, boundary),
            skewed_legs,
            _CYCLE_KEY,
            "inner",
        ).distinct()
    )
    cumulative_counts = (
        boundaries.select(*_EDGE_TIME_KEY)
        .unionByName(counts_per_second, allowMissingColumns=True)
        .groupBy(*_EDGE_TIME_KEY)
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "earlier",
            cumulative_sum(count, Window.partitionBy(*_EDGE_KEY).orderBy(time), -1),
        )
        .withColumn(
            "next_time", _min_following(when(count > 0, time), _EDGE_KEY, delay=0)
        )
    )
    cycle_window = Window.partitionBy(*_CYCLE_KEY).orderBy(time)
    interval_exprs = {
        "until": lead(time).over(cycle_window),
        "count": lead("earlier").over(cycle_window) - col("earlier"),
    }
    return (
        lookup_join(boundaries, cumulative_counts, _EDGE_TIME_KEY, "inner")
        .withColumns(interval_exprs)
        .filter(count > 0)
        .withColumn("time", col("next_time"))
        .select(*unskewed_leg_counts.columns)
    )


def _count_first_leg_trips(leg_counts: DataFrame, window_seconds: int) -> DataFrame:
    """Return first-leg rows that start a round trip in their cycle, with the ``trips`` count and ``first_return``.

    Each third-leg transfer pairs with all earlier second-leg transfers. Summing these pairs over the time window
    overcounts, so second legs at or before the trip's start are subtracted once per third leg in the window.
    """

    def value_for_leg(leg: int, column: str) -> Column:
        return when(col("leg") == leg, col(column))

    cycle_window = Window.partitionBy(*_CYCLE_KEY).orderBy("time")
    second_leg_count = value_for_leg(2, "count")
    third_leg_count = value_for_leg(3, "count")
    overcount = cumulative_sum(second_leg_count, cycle_window) * sum_following(
        third_leg_count, cycle_window, window_seconds
    )
    return (
        leg_counts.withColumn(
            "pairs",
            third_leg_count * cumulative_sum(second_leg_count, cycle_window, -1),
        )
        .withColumn(
            "trips", sum_following("pairs", cycle_window, window_seconds) - overcount
        )
        .withColumn(
            "next_third_leg",
            _min_following(value_for_leg(3, "time"), _CYCLE_KEY, delay=1),
        )
        .withColumn(
            "first_return",
            _min_following(value_for_leg(2, "next_third_leg"), _CYCLE_KEY, delay=1),
        )
        .filter((col("leg") == 1) & (col("trips") > 0))
    )


def _aggregate_candidate_trips(
    candidates: DataFrame, first_leg_trips: DataFrame
) -> DataFrame:
    """Aggregate ``trip_count`` and ``first_return`` across cycles for each candidate edge and time that starts a trip.

    Each interval's trips are added at ``time`` and subtracted at ``until``. Its return time also applies to all
    earlier transfers on the edge, so the first return is the minimum over the intervals that end later.
    """
    start_event = struct("time", "trips", lit(None).alias("first_return"))
    end_event = struct(
        col("until").alias("time"), (-col("trips")).alias("trips"), "first_return"
    )
    return (
        first_leg_trips.select(*_EDGE_KEY, inline(array(start_event, end_event)))
        .unionByName(candidates.select(*_EDGE_TIME_KEY), allowMissingColumns=True)
        .groupBy(*_EDGE_TIME_KEY)
        .agg(F.sum("trips").alias("trips"), F.min("first_return").alias("first_return"))
        .withColumn(
            "trip_count",
            cumulative_sum("trips", Window.partitionBy(*_EDGE_KEY).orderBy("time")),
        )
        .withColumn("first_return", _min_following("first_return", _EDGE_KEY, delay=1))
        .filter(col("trip_count") > 0)
    )
