"""Test the side effects of the data quality checks: table writes, log entries and exceptions."""

from dataclasses import replace

import pytest

from tellerlake.errors import DuplicateKeyError
from tellerlake.model.feeds import TRANSACTIONS
from tellerlake.quality import queries
from tellerlake.quality.transactions import DELIVERY_KEY, validate_and_quarantine
from tellerlake.sources.archive import Archive
from tests.support import assert_same_rows, get_logged_steps, rows_of


def test_every_delivered_record_is_accepted_or_quarantined(spark, archives, warehouse):
    drops_df = Archive(spark, archives["awkward"]).drops(TRANSACTIONS)
    accepted_df, rejected_df = validate_and_quarantine(warehouse, drops_df, "run")

    assert_same_rows(
        accepted_df.select(*DELIVERY_KEY).union(rejected_df.select(*DELIVERY_KEY)),
        drops_df.select(*DELIVERY_KEY).distinct(),
    )
    assert [dict(df.dtypes)["amount"] for df in (accepted_df, rejected_df)] == [
        "decimal(18,2)",
        "double",
    ]
    assert [step[1] for step in get_logged_steps(warehouse, "run")] == [
        accepted_df.count(),
        rejected_df.count(),
    ]


def test_assert_unique_with_fail_enabled_raises_only_on_duplicate_keys(spark, archives):
    assert queries.assert_unique(spark, archives["empty"], fail=True).isEmpty()
    with pytest.raises(DuplicateKeyError):
        queries.assert_unique(spark, archives["awkward"], fail=True)
