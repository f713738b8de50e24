"""Parquet tables with atomic commits.

Overwriting a Parquet folder exposes a missing or partially written table to readers. Instead, Spark writes new folders
using its native partitioning and bucketing, and they become visible only when a numbered version file lists them.
Until then they can be validated or discarded. Readers get snapshot isolation, and no data is ever deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import DataType, StructType

from tellerlake.model.types import TEXT, schema_of
from tellerlake.operators.constraints import (
    conform_to_schema,
    require_unique,
    with_defaults,
)
from tellerlake.operators.placement import repartition_by_range
from tellerlake.scratch import materialize, materialize_with_metrics, write_with_metrics
from tellerlake.session import scale_shuffle_partitions
from tellerlake.sources import buckets
from tellerlake.sources.filesystem import HadoopFileSystem
from tellerlake.sources.frames import create_empty_df
from tellerlake.sources.layout import PartitionFilter, Layout, days, everything


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders, the columns ``added`` to the declared schema, and its ingestion progress."""

    number: int = 0
    folders: Sequence[str] = ()
    schema: dict | None = None
    added: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 0
    batch_id: int = -1
    merged_through: str = str(date.min)

    @property
    def partitions(self) -> set[str]:
        return {folder.partition("/")[2] for folder in self.folders}

    def only(self, predicate: PartitionFilter) -> "Version":
        return replace(
            self,
            folders=[
                folder for folder in self.folders if predicate(folder.partition("/")[2])
            ],
        )

    def without(self, predicate: PartitionFilter) -> "Version":
        return self.only(lambda path: not predicate(path))


class Table:
    """A versioned Parquet table. If a ``key`` is declared, ``replace`` rejects data with duplicate keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.key = list(key)
        self.layout = layout
        self._files = HadoopFileSystem(spark, path)

    def version(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        path = self._files.last_match(f"{self.path}/_versions/*.json")
        return Version(**json.loads(self._files.read(path))) if path else Version()

    def stored_schema(self) -> StructType | None:
        """Return the latest published schema, or None if the table does not exist."""
        schema = self.version().schema
        return StructType.fromJson(schema) if schema else None

    def stored_days(self) -> list[date]:
        """Return the sorted partition dates of a table partitioned by day."""
        return sorted(
            date.fromisoformat(path.rpartition("=")[2])
            for path in self.version().only(days()).partitions
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not (version := self.version()).schema:
            self.publish(version)

    def drop(self) -> None:
        """Drop the table, leaving its data folders in storage unreferenced."""
        self._write_version(Version(self.version().number + 1))

    def read(
        self,
        partition_filter: PartitionFilter = everything,
        version: Version | None = None,
    ) -> DataFrame:
        """Read the matching partitions of ``version`` (default: latest). Other partitions are not listed or opened."""
        version = (version or self.version()).only(partition_filter)
        if not version.folders:
            return create_empty_df(self.spark, self._columns(version))
        reader = self.spark.read.schema(self._columns(version, hidden=True)).option(
            "basePath", self.path
        )
        df = scale_shuffle_partitions(
            reader.parquet(*[f"{self.path}/{folder}" for folder in version.folders])
        )
        return df.select(self._columns(version).names)

    @contextmanager
    def bucketed(self, version: Version) -> Iterator[DataFrame]:
        """Yield a bucketed DataFrame that joins on ``bucket_by`` without being shuffled. Valid only inside the block."""
        if not version.folders:
            yield self.read(version=version)
            return
        schema = self._columns(version, hidden=True)
        bucket_column = self.layout.bucket_by
        with buckets.opened(
            self.spark,
            self.path,
            version.folders,
            schema,
            bucket_column,
            version.buckets,
        ) as df:
            yield df.select(self._columns(version).names)

    def with_room_for(self, rows: DataFrame, version: Version) -> Version:
        """Return ``version``, or an unpublished rebucketed copy if appending ``rows`` requires more buckets."""
        if not version.buckets:
            return version
        existing_df = self.read(version=version)
        num_buckets = buckets.bucket_count_after_append(
            rows, existing_df, version.buckets
        )
        if num_buckets == version.buckets:
            return version
        resized_version = replace(version, folders=(), buckets=num_buckets)
        return (
            self.write(existing_df, resized_version)[0]
            if version.folders
            else resized_version
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in this bucketed table. ``rows`` must be unique by key.

        The join uses the table's buckets, so if ``rows`` would overfill them, a rebucketed version is published first.
        """
        rows = materialize(rows)
        published_version = self.version()
        version = self.with_room_for(rows, published_version)
        if version != published_version:
            self.publish(version)
        with self.bucketed(version) as existing_df:
            candidates_df = existing_df.join(
                rows.select(self.layout.bucket_by), self.layout.bucket_by, "left_semi"
            )
            return (
                materialize(rows.join(candidates_df, self.key, "left_anti"))
                if version.folders
                else rows
            )

    def write(
        self, rows: DataFrame, version: Version, own_rows: DataFrame | None = None
    ) -> tuple[Version, int]:
        """Write rows, matching columns by name. Return ``version`` with them added (unpublished) and the row count.

        ``own_rows`` must be read directly from the table's buckets. They are written with ``rows`` without a shuffle.
        """
        folder = f"write={uuid.uuid4().hex}"
        layout = self.layout

        def align_columns(df: DataFrame) -> DataFrame:
            filled_df = with_defaults(df, dict.fromkeys(version.added, lit(None)))
            return conform_to_schema(filled_df, self._columns(version)).withColumns(
                dict(layout.partitions)
            )

        rows = align_columns(rows)
        target = f"{self.path}/{folder}"
        if layout.bucket_by:
            version = replace(
                version, buckets=version.buckets or buckets.initial_bucket_count(rows)
            )
            rows = rows.repartition(version.buckets, layout.bucket_by)
            rows = rows if own_rows is None else align_columns(own_rows).union(rows)
            count = buckets.write(
                rows,
                target,
                list(layout.partitions),
                layout.bucket_by,
                version.buckets,
                layout.sort_by,
            )
        else:
            rows = (
                rows.sortWithinPartitions(*layout.partitions, layout.sort_by)
                if layout.sort_by
                else rows
            )
            count = write_with_metrics(rows, target, list(layout.partitions))["rows"]
        leaf_dirs = (
            self._files.glob(target + "/*=*" * len(layout.partitions)) if count else []
        )
        return (
            replace(
                version,
                folders=[
                    *version.folders,
                    *[path[path.rindex(folder) :] for path in leaf_dirs],
                ],
            ),
            count,
        )

    def check(self, version: Version) -> None:
        """Raise ``DuplicateKeyError`` if ``version`` contains duplicate keys."""
        if self.key:
            require_unique(self.read(version=version), self.key, self.path)

    def publish(self, version: Version, **updates: object) -> None:
        """Commit ``version``, making it visible to readers. Fails if another writer has committed since it was read."""
        schema = self._columns(version).jsonValue()
        self._write_version(
            replace(version, number=version.number + 1, schema=schema, **updates)
        )

    def replace(
        self, rows: DataFrame, partition_filter: PartitionFilter = everything
    ) -> int:
        """Overwrite only the matching partitions, even those absent from ``rows``. Return the number of rows written."""
        version = self.version()
        staged, count = self.write(rows, replace(version, folders=()))
        self.check(staged.only(partition_filter))
        self.publish(
            staged,
            folders=[
                *version.without(partition_filter).folders,
                *staged.only(partition_filter).folders,
            ],
        )
        return count

    def append(self, rows: DataFrame, **updates: object) -> None:
        """Append rows. A ``batch_id``, if given, is recorded in the same commit for use by ``has_batch``."""
        self.publish(self.write(rows, self.version())[0], **updates)

    def fold_in(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Merge a batch idempotently, rewriting only the affected partitions as ``merge_fn(existing_df, rows)``."""
        version = self.version()
        if batch_id > version.batch_id:
            batch_df = rows.withColumns(dict(self.layout.partitions))
            batch_df, metrics = materialize_with_metrics(
                batch_df, paths=collect_set(self.layout.path())
            )
            is_affected = set(metrics["paths"]).__contains__
            existing_df = self.read(is_affected, version)
            merged_df = merge_fn(
                existing_df, batch_df.select(rows.columns)
            ).withColumns(dict(self.layout.partitions))
            # Range partitioning keeps small partitions in few files and splits large ones regardless of compression.
            output_df = repartition_by_range(
                merged_df,
                [*self.layout.partitions, *self.key],
                existing_df.count() + metrics["rows"],
            )
            self.publish(
                self.write(output_df, version.without(is_affected))[0],
                batch_id=batch_id,
            )

    def compact(self) -> None:
        """Rewrite the table in one write, with a bucket count suited to its current size. Never runs automatically."""
        version = self.version()
        self.publish(
            self.write(
                self.read(version=version), replace(version, folders=(), buckets=0)
            )[0]
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed. Batch IDs are assumed to increase."""
        return batch_id <= self.version().batch_id

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest version, which the storage retention policy can expire."""
        leaf_dirs = self._files.glob(
            f"{self.path}/write=*" + "/*=*" * len(self.layout.partitions)
        )
        referenced = {
            "/".join(folder.split("/")[: 1 + len(self.layout.partitions)])
            for folder in self.version().folders
        }
        return [
            path
            for path in leaf_dirs
            if path[path.rindex("write=") :] not in referenced
        ]

    def _columns(self, version: Version, hidden: bool = False) -> StructType:
        columns = {column.name: column.dataType for column in self.schema}
        columns |= {
            name: DataType.fromDDL(ddl_type) for name, ddl_type in version.added.items()
        }
        partition_columns = {
            name: TEXT
            for name in ("write", *self.layout.partitions)
            if hidden and name not in columns
        }
        return schema_of(**columns, **partition_columns)

    def _write_version(self, version: Version) -> None:
        self._files.write_new(
            f"{self.path}/_versions/{version.number:010d}.json",
            json.dumps(asdict(version)).encode(),
        )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path`` using its stored schema."""
    schema = Table(spark, path, StructType()).stored_schema()
    if schema is None:
        raise FileNotFoundError(f"No table has been published at {path}")
    return Table(spark, path, schema).read()
