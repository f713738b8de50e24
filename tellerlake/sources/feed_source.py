"""Protocols that jobs use to read feeds, implemented by both ``Warehouse`` and ``Archive``."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tellerlake.model.feeds import Feed
from tellerlake.sources.archive import Archive
from tellerlake.sources.warehouse import Warehouse


class DropSource(Protocol):
    def drops(
        self, feed: Feed, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Return the rows delivered from ``first`` through ``last``, in their source types, with ``drop_date``."""


class FeedSource(DropSource, Protocol):
    def current(
        self, feed: Feed, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Return the current typed record for each key, optionally filtered to a booking date range."""

    def history(self, feed: Feed) -> DataFrame:
        """Return the feed's typed SCD Type 2 history, with ``rec_start``, ``rec_end`` and ``is_active``."""


def open_source(spark: SparkSession, root: str) -> Warehouse | Archive:
    """Open the warehouse or archive at ``root`` to read its feeds and load logs.

    A warehouse is faster: it reads silver tables, whereas an archive recomputes the same data from all drops.
    """
    warehouse = Warehouse(spark, root)
    return warehouse if warehouse.exists() else Archive(spark, root)
