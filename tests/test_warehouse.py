"""Tests for warehouse setup, logs, watermarks and maintenance statements."""

from dataclasses import replace
from datetime import date

import pytest

from tellerlake.errors import (
    StatementFailedError,
    StatementNotAllowedError,
    InvalidFeedError,
)
from tellerlake.model.feeds import ACCOUNTS, FEEDS, GATEWAY_PAYMENTS, HISTORY_COLUMNS
from tellerlake.model.gold import CUSTOMER_RISK_PROFILE, GOLD_TABLES
from tellerlake.operations.logs import build_file_status
from tellerlake.plans import maintenance, queries, silver
from tellerlake.sources import logs
from tellerlake.sources.logs import BRONZE, LANDING, SILVER, WATERMARKED_LAYERS, RunStep
from tests.support import (
    Crash,
    assert_same_rows,
    create_df,
    june,
    get_logged_steps,
    rows_of,
)


def test_warehouse_creation_is_idempotent(spark, warehouse):
    assert not warehouse.exists()
    warehouse.create()
    warehouse.staging(ACCOUNTS).replace(
        create_df(spark, ACCOUNTS.staging_schema, [("a",)])
    )
    warehouse.control.advance(BRONZE, june(16))
    warehouse.create(first_run_date=june(1))

    assert warehouse.exists()
    assert [warehouse.control.watermark(layer) for layer in WATERMARKED_LAYERS] == [
        june(16),
        june(17),
        june(16),
    ]
    assert warehouse.staging(ACCOUNTS).read().count() == 1
    assert [warehouse.gold(table).stored_schema() for table in GOLD_TABLES] == [
        table.schema for table in GOLD_TABLES
    ]
    assert (
        warehouse.run_log.events().isEmpty() and warehouse.file_log.events().isEmpty()
    )


def test_created_tables_match_feed_schemas(spark, archives):
    columns = rows_of(queries.create_layers(spark, archives["sample"]))
    assert [column[:4] for column in columns] == [
        (layer, feed.name, name, ordinal)
        for layer, extra_columns in (
            ("bronze", ()),
            ("staging", HISTORY_COLUMNS),
            ("silver", HISTORY_COLUMNS),
        )
        for feed in FEEDS
        for ordinal, name in enumerate([*feed.columns, *extra_columns], start=1)
    ]
    assert {data_type for layer, *_, data_type in columns if layer == "bronze"} == {
        "string"
    }
    assert ("silver", "transactions", "amount", 6, "decimal(18,2)") in columns


def test_watermark_does_not_skip_days_or_move_backward(warehouse):
    warehouse.control.seed(june(30))
    for processed_date in (june(28), date(2026, 7, 2), june(30), june(30)):
        warehouse.control.advance(SILVER, processed_date)
    assert warehouse.control.watermark(SILVER) == date(2026, 7, 1)
    assert warehouse.control.events().count() == len(WATERMARKED_LAYERS) + 1


def test_watermark_advances_despite_clock_skew(warehouse, monkeypatch):
    warehouse.control.seed(june(1))
    monkeypatch.setattr(logs, "_next_event_id", lambda: 10**18)
    warehouse.control.advance(SILVER, june(1))
    assert warehouse.control.watermark(SILVER) == june(2)


def test_registered_feed_definition_round_trips(warehouse):
    feed = replace(GATEWAY_PAYMENTS, ignored=("settled_on",), snapshot_days=(june(1),))
    for _ in range(2):
        warehouse.register(feed)
    for invalid_fields in (
        {"key": ()},
        {"key": ("nothing",)},
        {"dates": ("nothing",)},
        {"name": "../x"},
        {"name": "accounts"},
    ):
        with pytest.raises(InvalidFeedError):
            warehouse.register(replace(feed, **{"name": "other"} | invalid_fields))
    assert warehouse.feeds() == [*FEEDS, feed]
    created_tables = {
        name for name, table in warehouse.tables().items() if table.stored_schema()
    }
    assert created_tables == {
        f"{layer}_{feed.name}" for layer in ("bronze", "staging", "silver")
    }


def test_import_watermarks_uses_earliest_parseable_date(spark, warehouse):
    rows = [
        (BRONZE, "20260617"),
        (BRONZE, "2026-06-16"),
        (BRONZE, "2026-6-1"),
        (SILVER, None),
        ("other", "20260601"),
    ]
    warehouse.control.import_watermarks(
        create_df(spark, "layer_name string, run_date string", rows)
    )
    assert [
        warehouse.control.watermark(layer) for layer in (LANDING, BRONZE, SILVER)
    ] == [None, june(16), None]


def test_run_log_distinguishes_successful_failed_and_unfinished_steps(warehouse):
    with warehouse.run_log.logged(RunStep("run", SILVER, "a")) as outcome:
        outcome.inserted, outcome.updated = 3, 2
    with pytest.raises(Crash), warehouse.run_log.logged(RunStep("run", SILVER, "b")):
        raise Crash
    warehouse.run_log.start([RunStep("run", SILVER, "c")])
    assert get_logged_steps(warehouse, "run") == [
        ("a", 3, 2, "success"),
        ("b", -1, 0, "failed"),
        ("c", None, None, None),
    ]


def test_file_stays_in_progress_until_updated_by_same_run(warehouse):
    warehouse.file_log.insert("1", ["a", "b"])
    warehouse.file_log.insert("2", ["a"])
    warehouse.file_log.update("1", {"a": "success", "b": "failed"})
    status_df = build_file_status(warehouse.file_log.events()).select(
        "run_id", "filename", "run_status"
    )
    assert_same_rows(
        status_df,
        [("1", "a", "success"), ("1", "b", "failed"), ("2", "a", "In-Progress")],
    )
    assert warehouse.file_log.not_loaded(["a", "b", "c"]) == {"b", "c"}


@pytest.mark.parametrize(
    "statement",
    ["", " ", "DELETE FROM t", "TRUNCATE TABLE t", "SELECT 1", "-- x\nDROP TABLE t"],
)
def test_disallowed_statements_are_rejected(spark, statement):
    with pytest.raises(StatementNotAllowedError):
        maintenance.run_statement(spark, statement)


def test_allowed_statements_run_and_can_read_warehouse_views(spark, warehouse):
    warehouse.staging(ACCOUNTS).replace(
        create_df(spark, ACCOUNTS.staging_schema, [("a",)])
    )
    maintenance.register_views(warehouse)
    maintenance.run_statement(
        spark,
        "CREATE TABLE watchlist USING parquet AS SELECT account_id FROM staging_accounts",
    )
    maintenance.run_statement(
        spark, " \n insert into watchlist values (:account)", {"account": "it's b"}
    )
    for statement in (
        "UPDATE watchlist SET account_id = ''",
        "DROP TABLE nothing; TRUNCATE TABLE watchlist",
    ):
        with pytest.raises(StatementFailedError, match="could not be run"):
            maintenance.run_statement(spark, statement)
    assert_same_rows(spark.table("watchlist"), [("a",), ("it's b",)])
