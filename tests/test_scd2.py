"""SCD2 history matches a day-by-day reference implementation, regardless of how the data is loaded."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tellerlake.errors import LateBatchError
from tellerlake.history import integrity
from tellerlake.model.dates import ONE_DAY
from tellerlake.model.feeds import ACCOUNT_CUSTOMER, CUSTOMERS, Feed
from tellerlake.model.types import TEXT
from tellerlake.operators import scd2
from tellerlake.operators.scd2 import OPEN_END_DATE, ChangeDetection
from tellerlake.plans.silver import backfill_late_drop
from tellerlake.sources.archive import Archive
from tellerlake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, create_df, june, rows_of

CARDS_FEED = Feed("cards", {"card_id": TEXT, "status": TEXT}, key=("card_id",))
DAYS = [june(day) for day in (1, 2, 4, 5)]

deliveries = st.dictionaries(
    st.tuples(st.sampled_from([*"abcdefghij", "", None]), st.sampled_from(DAYS)),
    st.sampled_from(["open", "blocked", None]),
    min_size=25,
).map(
    lambda statuses: [(card, status, day) for (card, day), status in statuses.items()]
)

feeds = pytest.mark.parametrize(
    "feed",
    [CARDS_FEED, replace(CARDS_FEED, close_missing_on=(june(2), june(3), june(5)))],
    ids=["deltas", "snapshots"],
)


def compute_expected_history(
    rows: list[tuple], snapshot_dates: tuple = ()
) -> list[tuple]:
    expired, active = [], {}
    for day in sorted({day for *_, day in rows}):
        status_by_card = {
            card: status for card, status, drop_date in rows if drop_date == day
        }
        for card, (status, start) in list(active.items()):
            if (
                status_by_card[card] != status
                if card in status_by_card
                else day in snapshot_dates
            ):
                expired.append((card, status, start, day - ONE_DAY, False))
                del active[card]
        for card, status in status_by_card.items():
            active.setdefault(card, (status, day))
    return expired + [
        (card, status, start, OPEN_END_DATE, True)
        for card, (status, start) in active.items()
    ]


def drop_hash_columns(history_df):
    return history_df.drop("hash_pk", "hash_diff")


def staged(spark, rows, feed=CARDS_FEED):
    return feed.deliveries(create_df(spark, feed.drops_schema, rows))


@feeds
@given(rows=deliveries)
def test_full_rebuild_matches_reference(spark, feed, rows):
    history_df = feed.history(create_df(spark, feed.drops_schema, rows + rows[:9]))
    assert_same_rows(
        drop_hash_columns(history_df),
        compute_expected_history(rows, feed.close_missing_on),
    )


@feeds
@given(rows=deliveries)
def test_incremental_merge_matches_reference(spark, feed, rows):
    table = Warehouse.temporary(spark).silver(feed)
    merges = [
        table.merge(staged(spark, [row for row in rows if row[2] == day], feed), day)
        for day in DAYS
    ]
    expected = compute_expected_history(rows, feed.close_missing_on)
    assert_same_rows(drop_hash_columns(table.read()), expected)
    assert sum(merge.inserted for merge in merges) == len(expected)
    assert sum(merge.expired for merge in merges) == sum(
        not is_active for *_, is_active in expected
    )


@feeds
@given(rows=deliveries)
def test_late_correction_backfill_matches_reference(spark, feed, rows):
    warehouse = Warehouse.temporary(spark)
    faulty_rows = [row for row in rows if row[2] != june(2)] + [
        ("a", "faulty", june(2)),
        ("z", "faulty", june(2)),
    ]
    warehouse.silver(feed).rebuild(
        feed.history(create_df(spark, feed.drops_schema, faulty_rows)), DAYS[-1]
    )
    backfill_late_drop(
        warehouse, feed, create_df(spark, feed.drops_schema, rows), "late", june(2)
    )
    assert_same_rows(
        drop_hash_columns(warehouse.history(feed)),
        compute_expected_history(rows, feed.close_missing_on),
    )


@pytest.mark.parametrize("came_by", ["merge", "rebuild", "stream"])
def test_rerun_fully_replaces_previous_load_for_same_date(spark, warehouse, came_by):
    table = warehouse.silver(CARDS_FEED)
    initial_rows = [(card, "open", june(1)) for card in "abc"]
    faulty_rows = [(card, "faulty", june(2)) for card in "abz"]
    corrected_rows = [("a", "blocked", june(2)), ("c", "blocked", june(2))]
    if came_by == "merge":
        table.merge(staged(spark, initial_rows), june(1))
        table.merge(staged(spark, faulty_rows), june(2))
    elif came_by == "rebuild":
        table.rebuild(
            CARDS_FEED.history(
                create_df(spark, CARDS_FEED.drops_schema, initial_rows + faulty_rows)
            ),
            june(2),
        )
    else:
        table.extend(
            staged(spark, initial_rows + faulty_rows), june(1), june(2), batch_id=0
        )
    for _ in range(2):
        merge = table.merge(staged(spark, corrected_rows), june(2))
        assert (merge.inserted, merge.expired) == (2, 2)
        assert_same_rows(
            drop_hash_columns(table.read()),
            compute_expected_history(initial_rows + corrected_rows),
        )


def test_merge_rejects_late_batch(spark, warehouse):
    table = warehouse.silver(CARDS_FEED)
    table.merge(staged(spark, []), june(2))
    with pytest.raises(LateBatchError):
        table.merge(staged(spark, [("a", "open", june(1))]), june(1))


def test_null_and_hash_colliding_keys_expire_independently(spark, warehouse):
    feed = ACCOUNT_CUSTOMER.tracking("relationship_type")
    keys = [("a,b", "c"), ("a", "b,c"), ("a", None), (None, "a")]
    table = warehouse.silver(feed)
    rows = [(*key, "old", june(1)) for key in keys] + [
        (*key, "new", june(2)) for key in keys[::2]
    ]
    for day in (june(1), june(2)):
        table.merge(staged(spark, [row for row in rows if row[-1] == day], feed), day)
    assert_same_rows(
        table.read(), feed.history(create_df(spark, feed.drops_schema, rows))
    )


@pytest.mark.parametrize("may_conflict", [False, True])
def test_conflicting_rows_resolve_to_max_hash_diff(spark, may_conflict):
    feed = replace(CARDS_FEED, may_conflict=may_conflict)
    drops_df = create_df(
        spark,
        feed.drops_schema,
        [("a", status, june(1)) for status in ("open", "blocked", "lost", None)],
    )
    assert_same_rows(
        feed.history(drops_df).select("hash_diff"),
        feed.deliveries(drops_df).agg(F.max("hash_diff")),
    )


@pytest.mark.parametrize(
    ("options", "versions"),
    [
        ({}, 2),
        ({"comparison": ChangeDetection.STRICT_HASH}, 3),
        ({"comparison": ChangeDetection.VALUES}, 3),
        ({"ignored": ("record_date",)}, 1),
    ],
)
def test_change_detection_respects_feed_config(spark, warehouse, options, versions):
    feed = replace(CUSTOMERS, **options)
    initial_row = ("c", "Ada", None, "US", None, 10, "20260601", june(1))
    shifted_row = ("c", "Ada", None, None, "US", 10, "20260601", june(2))
    reextracted_row = ("c", "Ada", None, None, "US", 10, "20260603", june(3))
    warehouse.silver(feed).extend(
        staged(spark, [initial_row, shifted_row, reextracted_row], feed),
        june(1),
        june(3),
        0,
    )
    assert warehouse.history(feed).count() == versions


def test_staging_preserves_populated_scd2_columns(spark):
    df = create_df(
        spark,
        "card_id string, status string, hash_diff string",
        [("a", "open", "given")],
    )
    result_df = scd2.with_scd2_columns(df, CARDS_FEED.versioning, lit(june(1))).select(
        "hash_diff", "rec_start", "rec_end", "is_active"
    )
    assert rows_of(result_df) == [("given", june(1), OPEN_END_DATE, True)]


def test_as_of_includes_version_start_and_end_dates(spark):
    history_df = CARDS_FEED.history(
        create_df(
            spark,
            CARDS_FEED.drops_schema,
            [("a", "open", june(2)), ("a", "blocked", june(4))],
        )
    )
    snapshots_df = scd2.as_of(history_df, [june(day) for day in (1, 2, 3, 4)]).select(
        "as_of", "status"
    )
    assert_same_rows(
        snapshots_df, [(june(2), "open"), (june(3), "open"), (june(4), "blocked")]
    )


def test_repair_is_valid_idempotent_and_reconciles_row_counts(spark, archives):
    legacy_df = Archive(spark, archives["awkward"]).legacy_customer_history()
    attributes = ["risk_score", "nationality", "occupation"]
    repair = integrity.repair_history(legacy_df, CUSTOMERS.key, attributes)
    assert rows_of(
        integrity.audit_history(repair.history, CUSTOMERS.key)
        .select("is_sound")
        .distinct()
    ) == [(True,)]
    assert_same_rows(
        integrity.repair_history(repair.history, CUSTOMERS.key, attributes).history,
        repair.history,
    )
    assert (
        repair.history.count() + repair.discarded.agg(F.sum("copies")).first()[0]
        == legacy_df.count()
    )
