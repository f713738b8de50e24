"""An SCD Type 2 history table, bucketed so that neither merges nor reads have to shuffle it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count_if, lit, when

from tellerlake.errors import LateBatchError
from tellerlake.functions.hashing import row_hash
from tellerlake.functions.parsing import year_month
from tellerlake.model.feeds import Feed
from tellerlake.operators import scd2
from tellerlake.operators.constraints import require_unique
from tellerlake.scratch import materialize_with_metrics
from tellerlake.sources.layout import Layout
from tellerlake.sources.tables import Table, Version


@dataclass(frozen=True)
class PendingMerge:
    """The result of a staged merge: the table version to publish and its row counts."""

    version: Version
    inserted: int
    expired: int


class HistoryTable(Table):
    """A feed's history, bucketed by key. Active records are partitioned separately, by booking month if there is one.

    A merge shuffles only the incoming drop, to match the buckets of the active records. It appends new records and
    rewrites only the active partitions in which a record expires. The history itself is shuffled only for rebucketing.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        partitions = {"is_active": col("is_active")}
        if feed.booked_on:
            month = when(col("is_active"), year_month(col(feed.booked_on)))
            partitions["booking_month"] = coalesce(month, lit("none"))
        layout = Layout(partitions, bucket_by="hash_pk", sort_by=feed.booked_on)
        super().__init__(
            spark, path, feed.silver_schema, [*feed.key, "rec_start"], layout
        )
        self.feed = feed

    def merged_through(self) -> date:
        """Return the date of the last merged drop, or ``date.min`` if nothing has been merged."""
        return date.fromisoformat(self.version().merged_through)

    def check(self, version: Version) -> None:
        require_unique(
            scd2.current(self.read(version=version)),
            self.feed.key,
            f"the active versions of {self.path}",
        )
        super().check(version)

    def rebuild(
        self, history_df: DataFrame, merged_through: date, num_buckets: int = 0
    ) -> int:
        """Overwrite the table with a history covering drops up to ``merged_through``, and return the row count.

        If ``num_buckets`` is omitted, the rows are counted first to choose a bucket count.
        """
        version, row_count = self.write(
            history_df, replace(self.version(), folders=(), buckets=num_buckets)
        )
        self.publish(version, merged_through=str(merged_through))
        return row_count

    def merge(self, source_df: DataFrame, drop_date: date) -> PendingMerge:
        """Merge and publish the complete drop for ``drop_date``. Rerunning the last merged date replaces that merge.

        Raises:
            LateBatchError: A later date has already been merged.
        """
        pending_merge = self.write_merge(source_df, drop_date)
        self.publish(pending_merge.version)
        return pending_merge

    def write_merge(self, source_df: DataFrame, drop_date: date) -> PendingMerge:
        """Stage the output of ``merge`` without publishing it."""
        version = self._version_open_to(drop_date)
        rollback_paths = (
            self._changed_on(version, drop_date)
            if version.merged_through == str(drop_date)
            else ()
        )
        return self._write_changes(
            version, source_df, drop_date, drop_date, rollback_paths
        )

    def extend(
        self, source_df: DataFrame, first: date, last: date, batch_id: int
    ) -> None:
        """Merge a streaming micro-batch covering ``first`` through ``last``, skipping it if already merged.

        Unlike in ``merge``, new rows for the last merged date add to that date's data instead of replacing it.

        Raises:
            LateBatchError: A date after ``first`` has already been merged.
        """
        if not self.has_batch(batch_id):
            pending_merge = self._write_changes(
                self._version_open_to(first), source_df, first, last
            )
            self.publish(pending_merge.version, batch_id=batch_id)

    def replace_keys(
        self, key_hashes_df: DataFrame, replacement_df: DataFrame, merged_through: date
    ) -> DataFrame:
        """Replace all records for the given ``hash_pk`` values, and return the old records' validity periods."""
        version = self.with_room_for(replacement_df, self.version())
        with self.bucketed(version) as target_df:
            periods_df = self._placed(
                target_df.join(key_hashes_df, "hash_pk", "left_semi")
            ).select(*self.key, "rec_end", "_path")
            periods_df, metrics = materialize_with_metrics(
                periods_df, paths=collect_set("_path")
            )
        is_affected = set(metrics["paths"]).__contains__
        with self.bucketed(version.only(is_affected)) as target_df:
            version, _ = self.write(
                replacement_df,
                version.without(is_affected),
                target_df.join(key_hashes_df, "hash_pk", "left_anti"),
            )
        self.publish(version, merged_through=str(merged_through))
        return periods_df.drop("_path")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(self.layout.partitions)).withColumn(
            "_path", self.layout.path()
        )

    def _hashed(self, df: DataFrame, version: Version) -> DataFrame:
        """Add ``hash_pk`` if it is missing. Hashes do not compress, so it is added after the shuffle into buckets."""
        if "hash_pk" in df.columns:
            return df
        key_hash = row_hash(self.feed.key)
        repartitioned_df = (
            df.repartition(version.buckets, key_hash) if version.buckets else df
        )
        return repartitioned_df.withColumn("hash_pk", key_hash)

    def _changed_on(self, version: Version, drop_date: date) -> list[str]:
        """Return the partitions with records inserted or expired on ``drop_date``, the last merged date."""
        changed_df = self._placed(
            scd2.changed_since(self.read(version=version), drop_date)
        )
        return changed_df.agg(collect_set("_path")).first()[0]

    def _version_open_to(self, drop_date: date) -> Version:
        version = self.version()
        if version.merged_through > str(drop_date):
            raise LateBatchError(
                f"{self.feed.name} is merged through {version.merged_through}; {drop_date} needs a backfill"
            )
        return version

    def _write_changes(
        self,
        version: Version,
        source_df: DataFrame,
        first: date,
        last: date,
        rollback_paths: Sequence[str] = (),
    ) -> PendingMerge:
        """Stage a merge. The same write rolls back an earlier merge of ``first`` in the ``rollback_paths`` partitions."""

        def apply_rollback(df: DataFrame) -> DataFrame:
            return scd2.roll_back_history(df, first) if rollback_paths else df

        version = self.with_room_for(source_df, version)
        versioning = self.feed.versioning
        snapshots = self.feed.snapshots_among(source_df.select("rec_start"))
        is_expiration = col("action") == scd2.EXPIRE
        with self.bucketed(
            version.only(
                lambda path: is_active_partition(path) or path in rollback_paths
            )
        ) as target_df:
            active_df = scd2.current(apply_rollback(target_df))
            candidates_df = (
                active_df
                if snapshots
                else active_df.join(source_df.select("hash_pk"), "hash_pk", "left_semi")
            )
            with_paths_df = self._placed(candidates_df)
            existing_df = with_paths_df.select(
                *versioning.key,
                *versioning.compared,
                "hash_pk",
                "rec_start",
                "is_active",
                "_path",
            )
            changes_df = scd2.compute_merge_changes(
                existing_df, source_df, versioning, snapshots, one_day=first == last
            )
            changes_df, metrics = materialize_with_metrics(
                (
                    changes_df.drop("hash_pk")
                    if self.feed.stores_key_as_hashed
                    else changes_df
                ),
                expired=count_if(is_expiration),
                paths=collect_set("_path"),
            )
        is_affected = {*metrics["paths"], *rollback_paths}.__contains__
        if metrics["rows"] or rollback_paths:
            expired_df, inserted_df = (
                self._hashed(changes_df.filter(condition), version)
                for condition in (is_expiration, ~is_expiration)
            )
            with self.bucketed(version.only(is_affected)) as target_df:
                updated_df = scd2.expire(
                    apply_rollback(target_df), expired_df, versioning.key
                )
                version, _ = self.write(
                    inserted_df, version.without(is_affected), own_rows=updated_df
                )
        return PendingMerge(
            replace(version, merged_through=str(last)),
            metrics["rows"] - metrics["expired"],
            metrics["expired"],
        )


def is_active_partition(path: str) -> bool:
    return path.startswith("is_active=true")
