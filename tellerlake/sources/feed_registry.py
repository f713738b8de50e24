"""Registry of a warehouse's custom feed definitions, persisted so that later runs need not define them in code."""

import re
from dataclasses import fields

from pyspark.sql.types import ArrayType, AtomicType, StructType

from tellerlake.errors import InvalidFeedError
from tellerlake.model.feeds import FEEDS, HISTORY_COLUMNS, LINEAGE_COLUMNS, Feed
from tellerlake.model.types import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    TEXT,
    TEXT_ARRAY,
    schema_of,
)
from tellerlake.operators.scd2 import ChangeDetection
from tellerlake.sources.logs import EventLog

_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_RESERVED_COLUMNS = {
    *HISTORY_COLUMNS,
    *LINEAGE_COLUMNS,
    "drop_date",
    "booking_month",
    "write",
    "action",
}
# The ``Feed`` fields that hold lists of column names.
COLUMN_LIST_FIELDS = ("key", "amounts", "dates", "times", "ignored")


class FeedRegistry(EventLog):
    """One row per registered feed, with a column for each field of ``Feed``."""

    schema = schema_of(
        event_id=BIGINT,
        event_time=TEXT,
        name=TEXT,
        columns=TEXT,
        **dict.fromkeys(COLUMN_LIST_FIELDS, TEXT_ARRAY),
        may_conflict=BOOLEAN,
        comparison=TEXT,
        close_missing_on=ArrayType(DATE),
        booked_on=TEXT,
        snapshot_days=ArrayType(DATE),
        volume_factor=DOUBLE,
    )

    def feeds(self) -> list[Feed]:
        """Return the registered feeds, sorted by name."""
        names = [
            path.rpartition("/")[2].partition("-")[0]
            for path in self._files.glob(f"{self.path}/*-*.parquet")
        ]
        return [_feed_from_row(self._last_recorded(name)) for name in names]

    def add(self, feed: Feed) -> None:
        """Register the feed. This is a no-op if an identical definition already exists.

        Raises:
            InvalidFeedError: The feed has no key, references a missing column, or conflicts with one of the same name.
        """
        feeds_by_name = {
            existing.name: existing for existing in (*FEEDS, *self.feeds())
        }
        if feeds_by_name.get(feed.name) == feed:
            return
        if error := (
            "another feed has that name"
            if feed.name in feeds_by_name
            else _get_validation_error(feed)
        ):
            raise InvalidFeedError(f"{feed.name} cannot be registered: {error}")
        serialized_fields = {
            "columns": feed.landing_schema.toDDL(),
            "comparison": feed.comparison.value,
        }
        self._record_next(feed.name, vars(feed) | serialized_fields)


def _get_validation_error(feed: Feed) -> str | None:
    referenced_columns = {
        name for field in COLUMN_LIST_FIELDS for name in getattr(feed, field)
    } | {feed.booked_on} - {None}
    if not feed.key:
        return "it has no key"
    if missing_columns := referenced_columns - set(feed.columns):
        return f"it has no column {', '.join(sorted(missing_columns))}"
    if invalid_names := [
        name
        for name in (feed.name, *feed.columns)
        if name in _RESERVED_COLUMNS or not _NAME_PATTERN.fullmatch(name)
    ]:
        return f"{', '.join(invalid_names)} is reserved or not a plain lower-case name"
    if not all(
        isinstance(data_type, AtomicType) for data_type in feed.columns.values()
    ):
        return "not all its columns are scalar"
    if feed.booked_on and feed.silver_schema[feed.booked_on].dataType != DATE:
        return f"{feed.booked_on} is not a date"
    return None


def _feed_from_row(row: dict[str, object]) -> Feed:
    values = {field.name: row[field.name] for field in fields(Feed)}
    values |= {
        name: tuple(value) for name, value in values.items() if isinstance(value, list)
    }
    columns = {
        field.name: field.dataType for field in StructType.fromDDL(values["columns"])
    }
    return Feed(
        **values
        | {"columns": columns, "comparison": ChangeDetection(values["comparison"])}
    )
