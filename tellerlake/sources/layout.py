"""Table partitioning and bucketing layouts, and filters for partition pruning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from tellerlake.model.types import TEXT

# A predicate on a partition path, such as ``src_date=2026-06-18``.
PartitionFilter = Callable[[str], bool]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and sort order. Partition columns outside its schema must be strings."""

    partitions: Mapping[str, Column] = field(default_factory=dict)
    bucket_by: str | None = None
    sort_by: str | None = None

    def path(self) -> Column:
        """Return an expression for each row's partition path. The partition columns must be present."""
        values = {
            name: coalesce(col(name).cast(TEXT), lit(_NULL_PARTITION))
            for name in self.partitions
        }
        return concat_ws(
            "/", *[concat(lit(f"{name}="), value) for name, value in values.items()]
        )


def daily_layout(column: str) -> Layout:
    """Return a layout partitioned by the given date column."""
    return Layout({column: col(column)})


def days(first: date = date.min, last: date = date.max) -> PartitionFilter:
    """Return a filter for daily or monthly partitions that overlap the range ``first`` through ``last``."""
    return (
        lambda path: str(first)[: len(value := path.rpartition("=")[2])]
        <= value
        <= str(last)
    )


def everything(_path: str) -> bool:
    return True
