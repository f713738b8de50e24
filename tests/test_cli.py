"""End-to-end tests of the daily job through the CLI."""

import re

import pytest
from tellerlake.cli import main
from tellerlake.marts import queries as marts
from tellerlake.model.feeds import ACCOUNTS
from tellerlake.model.gold import GOLD_TABLES, TRANSACTION_ALERTS
from tellerlake.sources.logs import SILVER, RunStep
from tellerlake.sql_twins import get_equivalent_sql
from tests.support import assert_same_rows, june, run_sql


@pytest.fixture
def run(warehouse):
    """Return a helper that runs a subcommand against the warehouse and checks its exit code.

    Extra keyword arguments are passed as CLI options.
    """

    def run_command(
        command: str, *args: str, status: int = 0, **options: object
    ) -> None:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([command, warehouse.root, *args, *flags]) == status

    return run_command


def test_status_lists_every_unfinished_step(spark, warehouse, run, capsys, tmp_path):
    warehouse.run_log.start(
        RunStep("run", SILVER, f"table{index}") for index in range(45)
    )
    run("status")
    assert capsys.readouterr().out.count("not successful") == 45
    run("status", output=tmp_path / "steps")
    assert spark.read.parquet(str(tmp_path / "steps")).count() == 45


def test_rejected_commands_exit_with_code_one(run):
    run("init", start=june(19))
    run("rebuild", feed=ACCOUNTS.name)
    run("merge", run_date=june(17), feed=ACCOUNTS.name, status=1)
    run("merge", "--backfill", run_date=june(17), feed=ACCOUNTS.name)
    run("sql", "TRUNCATE TABLE silver_accounts", status=1)


def test_query_writes_full_result(spark, archives, tmp_path):
    output_path = str(tmp_path / "owners")
    assert (
        main(["query", "owner_of_account", archives["sample"], "--output", output_path])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(archives["sample"], get_equivalent_sql(marts.owner_of_account)),
    )


def test_query_accepts_only_supported_date_options(spark, archives, capsys):
    assert (
        main(
            [
                "query",
                "daily_account_summary",
                archives["sample"],
                "--today",
                "2026-06-10",
            ]
        )
        == 0
    )
    assert "2026-06-09" in capsys.readouterr().out
    assert (
        main(["query", "owner_of_account", archives["sample"], "--today", "2026-06-10"])
        == 1
    )
