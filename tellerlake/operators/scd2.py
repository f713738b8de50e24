"""SCD Type 2 history tables: one row per version of a key, valid from ``rec_start`` through ``rec_end``.

Full rebuilds and incremental merges share the same logic, so their results always match. Windows run over each
key's records after deduplication, so a window partition holds at most one row per day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tellerlake.functions.hashing import row_hash, strict_row_hash
from tellerlake.operators.constraints import with_defaults
from tellerlake.operators.ranking import first_per_key, top_n_per_key

OPEN_END_DATE = date(9999, 12, 31)
INSERT = "insert"
EXPIRE = "expire"


class ChangeDetection(Enum):
    """Strategy for detecting changes between consecutive records of a key."""

    HASH = "hash"
    STRICT_HASH = "strict_hash"
    VALUES = "values"


@dataclass(frozen=True)
class Scd2Spec:
    """A table's business key and the tracked columns whose changes create a new version."""

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    comparison: ChangeDetection = ChangeDetection.HASH

    @property
    def compared(self) -> tuple[str, ...]:
        """The columns that must match for two records to belong to the same version."""
        return (
            self.tracked
            if self.comparison is ChangeDetection.VALUES
            else ("hash_diff",)
        )

    def hash_diff(self) -> Column:
        """Return the hash of a record's tracked columns."""
        return (
            strict_row_hash
            if self.comparison is ChangeDetection.STRICT_HASH
            else row_hash
        )(self.tracked)


def version_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``rec_start``."""
    return Window.partitionBy(*key).orderBy("rec_start")


def with_scd2_columns(df: DataFrame, spec: Scd2Spec, valid_from: Column) -> DataFrame:
    """Fill in the five SCD2 columns where they are missing or null, defaulting each row to an active version."""
    return with_defaults(
        df,
        {
            "hash_pk": row_hash(spec.key),
            "hash_diff": spec.hash_diff(),
            "rec_start": valid_from,
            "rec_end": lit(OPEN_END_DATE),
            "is_active": lit(True),
        },
    )


def deduplicate_per_drop(staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Keep one row per key and day, breaking ties by the highest hash, then the highest tracked values."""
    return first_per_key(staged, [*spec.key, "rec_start"], _tiebreak_order(spec))


def _tiebreak_order(spec: Scd2Spec) -> list[Column]:
    return [desc(name) for name in dict.fromkeys([*spec.compared, *spec.tracked])]


def versions(
    staged: DataFrame, spec: Scd2Spec, snapshot_dates: Sequence[date] = ()
) -> DataFrame:
    """Build an SCD2 history from staged records covering any number of days.

    A key missing from a drop stays active, unless that drop is a full snapshot listed in ``snapshot_dates``.
    """
    return build_version_chain(deduplicate_per_drop(staged, spec), spec, snapshot_dates)


def build_version_chain(
    records: DataFrame, spec: Scd2Spec, snapshot_dates: Sequence[date] = ()
) -> DataFrame:
    """Build the same history as ``versions`` from records that are already unique by key and ``rec_start``."""
    window = version_window(spec.key)
    state = struct("_absent", *spec.compared)
    next_start = lead("rec_start").over(window)
    return (
        _with_tombstones(records, spec, snapshot_dates)
        .withColumn("_opens", ~state.eqNullSafe(lag(state).over(window)))
        .filter("_opens")
        .withColumn("_next_start", next_start)
        .withColumns(
            {
                "rec_end": coalesce(date_sub("_next_start", 1), lit(OPEN_END_DATE)),
                "is_active": col("_next_start").isNull(),
            }
        )
        .filter(~col("_absent"))
        .drop("_absent", "_opens", "_next_start")
    )


def _with_tombstones(
    records: DataFrame, spec: Scd2Spec, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Add a tombstone row (``_absent``) after a record if a full snapshot precedes the key's next record."""
    if not snapshot_dates:
        return records.withColumn("_absent", lit(False))
    start = col("rec_start")
    next_snapshot = array_min(
        F.filter(lit(list(snapshot_dates)), lambda day: day > start)
    )
    next_start = lead(start).over(version_window(spec.key))
    tombstone_date = when(
        next_start.isNull() | (next_snapshot < next_start), next_snapshot
    )
    tombstone_flags = when(col("_missed_on").isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    return (
        records.withColumn("_missed_on", tombstone_date)
        .withColumn("_absent", explode(tombstone_flags))
        .withColumn(
            "rec_start", when(col("_absent"), col("_missed_on")).otherwise(start)
        )
        .drop("_missed_on")
    )


def compute_merge_changes(
    history: DataFrame,
    staged: DataFrame,
    spec: Scd2Spec,
    snapshot_dates: Sequence[date] = (),
    one_day: bool = False,
) -> DataFrame:
    """Return the change set for merging newer records into a history, with ``action`` 'insert' or 'expire'.

    ``history`` needs only its key, the compared columns, ``rec_start`` and ``is_active``; any missing columns are
    null in the expired rows. Without ``snapshot_dates``, it only needs the versions of the staged keys. A drop may
    arrive in several batches: a version created by an earlier batch takes precedence. Set ``one_day`` when all
    staged records share one date to shuffle them once instead of twice.
    """
    key = spec.key
    is_insert = col("action") == INSERT
    order = [is_insert, *_tiebreak_order(spec)]
    incoming = (staged if one_day else deduplicate_per_drop(staged, spec)).withColumn(
        "action", lit(INSERT)
    )
    active = current(history).withColumn("action", lit(EXPIRE))
    candidates = incoming.unionByName(active, allowMissingColumns=True)
    # For a single day, only the active version and top-ranked record matter, so tasks emit at most two rows per key.
    by_key = (
        top_n_per_key(candidates, key, order, 2, "_rank").drop("_rank")
        if one_day
        else candidates.repartition(*key)
    )
    deduplicated = first_per_key(by_key, [*key, "rec_start"], order)
    return build_version_chain(deduplicated, spec, snapshot_dates).filter(
        is_insert | ~col("is_active")
    )


def expire(history: DataFrame, expired: DataFrame, key: Sequence[str]) -> DataFrame:
    """Expire the active version of each key in ``expired``, using the ``rec_end`` given there."""
    end_dates = expired.select("hash_pk", array(struct(*key)), "rec_end").toDF(
        "_hash", "_key", "_expired_on"
    )
    # Guard against hash collisions with array_contains: equality would add join keys and make Spark ignore bucketing.
    key_matches = (col("hash_pk") == col("_hash")) & array_contains(
        "_key", struct(*key)
    )
    is_active = col("is_active")
    updates = {
        "rec_end": coalesce("_expired_on", "rec_end"),
        "is_active": is_active & col("_expired_on").isNull(),
    }
    return (
        history.join(end_dates, key_matches & is_active, "left")
        .withColumns(updates)
        .drop(*end_dates.columns)
    )


def changed_since(history: DataFrame, drop_date: date) -> DataFrame:
    """Return the versions inserted or expired by drops on or after ``drop_date``."""
    was_expired = ~col("is_active") & (
        col("rec_end") >= lit(drop_date - timedelta(days=1))
    )
    return history.filter((col("rec_start") >= lit(drop_date)) | was_expired)


def roll_back_history(history: DataFrame, drop_date: date) -> DataFrame:
    """Return the history as it was before the drop for ``drop_date`` was merged."""
    was_active = col("rec_end") >= lit(drop_date - timedelta(days=1))
    rec_end = when(was_active, lit(OPEN_END_DATE)).otherwise(col("rec_end"))
    prior_versions = history.filter(col("rec_start") < lit(drop_date))
    return prior_versions.withColumns({"rec_end": rec_end, "is_active": was_active})


def current(history: DataFrame) -> DataFrame:
    """Return the active version of each key."""
    return history.filter("is_active")


def as_of(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the versions valid on each of ``dates`` in a single pass, with the date in an ``as_of`` column."""
    start, end = col("rec_start"), col("rec_end")
    valid_dates = F.filter(
        lit(list(dates)).cast("array<date>"), lambda day: day.between(start, end)
    )
    return history.select(explode(valid_dates).alias("as_of"), "*")


def count_rows_as_of(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the history's ``active_rows`` and ``total_rows`` as of each ``day``, omitting dates with no rows."""
    period_counts = history.groupBy("rec_start", "rec_end").count()
    was_active = col("rec_end") >= col("day")
    return (
        period_counts.withColumn("day", explode(lit(list(dates)).cast("array<date>")))
        .filter(col("rec_start") <= col("day"))
        .groupBy("day")
        .agg(
            F.sum(col("count") * was_active.cast("int")).alias("active_rows"),
            F.sum("count").alias("total_rows"),
        )
    )


def with_version_numbers(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``version_no``, which numbers each key's versions from 1."""
    return history.withColumn("version_no", row_number().over(version_window(key)))


def with_end_reasons(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``end_reason``: 'changed' if another version starts the next day, else 'missing'; null while active."""
    has_adjacent_version = (
        datediff(lead("rec_start").over(version_window(key)), "rec_end") == 1
    )
    reason = when(has_adjacent_version, "changed").when(~col("is_active"), "missing")
    return history.withColumn("end_reason", reason)
