"""Table writes are published atomically."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tellerlake.errors import DuplicateKeyError
from tellerlake.scratch import CHECKPOINT_DIR_SETTING, materialize, scratch_folder
from tellerlake.sources.layout import Layout, daily_layout, days
from tellerlake.sources.tables import Table, read_table, overwrite_table
from tests.support import assert_same_rows, create_df, june, measuring

TABLE_SCHEMA = "id bigint, day date, note string"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), StructType.fromDDL(TABLE_SCHEMA), key=["id"])
    table.replace(create_df(spark, TABLE_SCHEMA, [(1, june(1), "old")]))
    return table


@pytest.fixture
def daily(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        StructType.fromDDL(TABLE_SCHEMA),
        ["id", "day"],
        daily_layout("day"),
    )
    table.replace(
        create_df(spark, TABLE_SCHEMA, [(1, june(day), "old") for day in (1, 2, 3, 4)])
    )
    return table


def test_write_resolves_columns_by_name(spark, table):
    assert (
        table.replace(
            create_df(
                spark,
                "note string, extra int, day date, id int",
                [("new", 0, june(2), 2)],
            )
        )
        == 1
    )
    assert_same_rows(table.read(), [(2, june(2), "new")])


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(table.read().withColumn("note", lit("new")))
    assert_same_rows(snapshot_df, [(1, june(1), "old")])
    assert_same_rows(table.read(), [(1, june(1), "new")])


@pytest.mark.parametrize("key", [7, None])
def test_duplicate_key_raises_and_preserves_existing_rows(spark, table, key):
    with pytest.raises(DuplicateKeyError, match=f"'id': {key}"):
        table.replace(create_df(spark, TABLE_SCHEMA, [(key,), (key,), (8,)]))
    assert_same_rows(table.read(), [(1, june(1), "old")])
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, table):
    failing_col = when(col("id") == 99, raise_error("made-up failure")).cast("string")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).withColumns({"day": lit(june(2)), "note": failing_col})
        )
    assert_same_rows(table.read(), [(1, june(1), "old")])


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert (
        table.replace(df.withColumns({"day": lit(june(2)), "note": lit("new")}))
        == 50_000
    )
    assert table.read().count() == 50_000


def test_concurrent_writer_with_stale_version_fails(spark, table):
    base_version = table.version()
    table.append(create_df(spark, TABLE_SCHEMA, [(2, june(2), "first")]))
    with pytest.raises(FileExistsError):
        table.publish(base_version)
    assert table.read().count() == 2


def test_batch_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, daily):
    unaffected_files = daily.read(days(june(2), june(4))).inputFiles()
    new_rows = [(2, june(1), "new"), (2, None, "new")]
    for _ in range(2):
        daily.fold_in(
            create_df(spark, TABLE_SCHEMA, new_rows),
            lambda existing_df, new_df: existing_df.union(new_df),
            4,
        )
    assert_same_rows(
        daily.read(), [(1, june(day), "old") for day in (1, 2, 3, 4)] + new_rows
    )
    assert set(daily.read(days(june(2), june(4))).inputFiles()) == set(unaffected_files)
    assert daily.has_batch(4) and not daily.has_batch(5)
    assert [folder.rpartition("/")[2] for folder in daily.unused_folders()] == [
        "day=2026-06-01"
    ]


def test_date_range_overwrite_preserves_other_partitions(spark, daily):
    daily.replace(
        create_df(spark, TABLE_SCHEMA, [(2, june(2), "new"), (2, june(4), "outside")]),
        days(june(2), june(3)),
    )
    assert_same_rows(
        daily.read(), [(1, june(1), "old"), (2, june(2), "new"), (1, june(4), "old")]
    )
    assert_same_rows(daily.read(days(june(3), june(4))), [(1, june(4), "old")])
    assert daily.stored_days() == [june(1), june(2), june(4)]
    assert_same_rows(read_table(spark, daily.path), daily.read())


def test_finds_new_keys_without_shuffling_existing_rows(spark, tmp_path):
    table = Table(
        spark,
        f"{tmp_path}/it's a folder",
        StructType.fromDDL("id bigint"),
        ["id"],
        Layout(bucket_by="id"),
    )
    for start in (0, 10_000):
        table.append(spark.range(start, start + 10_000))
    with measuring(spark) as metrics:
        assert_same_rows(
            table.unseen(spark.range(-1, 40_000, 10_000)), [(-1,), (29_999,), (39_999,)]
        )
    assert metrics["shuffled"] < 50
    table.compact()
    assert len(table.version().folders) == 1 and table.read().count() == 20_000


def test_read_table_does_not_require_explicit_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    overwrite_table(
        create_df(spark, TABLE_SCHEMA, [(1, june(1), "report")]), str(tmp_path)
    )
    assert_same_rows(read_table(spark, str(tmp_path)), [(1, june(1), "report")])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert [
        checkpoint_dir in path
        for path in materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    ] == [True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
