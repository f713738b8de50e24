"""Run ad-hoc SQL maintenance statements against catalog and warehouse tables."""

import re
import threading
from collections.abc import Mapping
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tellerlake.errors import (
    DuplicateKeyError,
    StatementFailedError,
    StatementNotAllowedError,
)
from tellerlake.functions.hashing import row_hash
from tellerlake.operations.logs import build_file_status, build_run_log
from tellerlake.scratch import scratch_folder
from tellerlake.sources import buckets
from tellerlake.sources.history_table import HistoryTable
from tellerlake.sources.tables import Table, Version
from tellerlake.sources.warehouse import Warehouse

# SQL keywords that a maintenance statement may start with.
ALLOWED_STATEMENTS = ("ALTER", "CREATE", "DROP", "INSERT", "UPDATE")

# Matches a statement that can modify a warehouse table, up to and including the table name.
_WRITE_STATEMENT_PATTERN = re.compile(
    r"\s*(?:INSERT\s+(?P<mode>INTO|OVERWRITE)(?:\s+TABLE)?|(?P<drop>DROP)\s+TABLE(?:\s+IF\s+EXISTS)?"
    r"|ALTER\s+TABLE(?=\s+\S+\s+ADD\s+COLUMN))"
    r"\s+(?P<table>\w++|`\w+`)(?!\s*\.)",
    re.IGNORECASE,
)

# Temporary views are shared across a session, so statements must run one at a time.
_views_lock = threading.Lock()


def run_statement(
    spark: SparkSession, statement: str, arguments: Mapping[str, object] | None = None
) -> None:
    """Run one statement against the session catalog, binding ``arguments`` to its ``:name`` parameter markers.

    The allowlist guards against mistakes and is not a security boundary: access control is left to the catalog.

    Raises:
        StatementNotAllowedError: The statement type is not allowed.
        StatementFailedError: Spark could not run the statement, e.g. an UPDATE on a plain Parquet table.
    """
    if not statement.strip().upper().startswith(ALLOWED_STATEMENTS):
        raise StatementNotAllowedError(
            f"A statement must begin with one of {', '.join(ALLOWED_STATEMENTS)}: {statement!r}"
        )
    try:
        spark.sql(statement, args=dict(arguments) if arguments else None)
    except (PySparkException, Py4JJavaError) as error:
        raise _statement_error(statement, error) from error


def run_on_warehouse(
    warehouse: Warehouse, statement: str, arguments: Mapping[str, object] | None = None
) -> None:
    """Call ``run_statement`` with the warehouse tables exposed as ``<layer>_<table>``.

    These tables support INSERT INTO, INSERT OVERWRITE, ALTER TABLE ADD COLUMNS and DROP TABLE. Spark runs such a
    statement against an empty temporary table, and the change is then validated and published as the target table's
    next version. All other statements see only read-only views.

    Raises:
        StatementNotAllowedError: The statement type is not allowed.
        StatementFailedError: The statement failed or would violate the table's key constraint. Nothing is modified.
    """
    spark = warehouse.spark
    write_match = _WRITE_STATEMENT_PATTERN.match(statement)
    table_name = write_match["table"].strip("`").lower() if write_match else None
    with _views_lock:
        views = {
            view: spark.table(view)
            for view in register_views(warehouse, mentioned_in=statement)
        }
        try:
            if table_name in views and (table := warehouse.tables().get(table_name)):
                _apply_table_change(table, table_name, write_match, arguments)
            else:
                run_statement(spark, statement, arguments)
            for view, original_df in views.items():
                if not spark.catalog.tableExists(view) or not spark.table(
                    view
                ).sameSemantics(original_df):
                    raise _statement_error(
                        statement, "it would change only a view, not the warehouse"
                    )
        finally:
            for view in views:
                spark.catalog.dropTempView(view)


def _apply_table_change(
    table: Table,
    table_name: str,
    match: re.Match,
    arguments: Mapping[str, object] | None,
) -> None:
    spark, statement = table.spark, match.string
    version = table.version()
    schema = spark.table(table_name).schema
    with buckets.passing_table(spark) as temp_table:
        location = buckets.location_clause(spark, scratch_folder(spark, "statement"))
        spark.sql(
            f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet {location}"
        )
        try:
            run_statement(
                spark,
                statement[: match.start("table")]
                + temp_table
                + statement[match.end() :],
                arguments,
            )
            if match["mode"]:
                base_version = (
                    version
                    if match["mode"].upper() == "INTO"
                    else replace(version, folders=())
                )
                _insert_rows(table, base_version, spark.table(temp_table))
            elif match["drop"]:
                table.drop()
            else:
                added = {
                    col.name: col.dataType.simpleString()
                    for col in spark.table(temp_table).schema[len(schema) :]
                }
                table.publish(replace(version, added={**version.added, **added}))
        except (StatementFailedError, DuplicateKeyError) as error:
            raise _statement_error(
                statement, str(error.__cause__ or error).replace(temp_table, table_name)
            ) from error


def _insert_rows(table: Table, base_version: Version, df: DataFrame) -> None:
    if isinstance(table, HistoryTable):
        # Merges look up row versions by these two columns, so don't rely on the values the statement supplies.
        df = df.withColumns(
            {
                "hash_pk": row_hash(table.feed.key),
                "is_active": F.col("is_active").eqNullSafe(True),
            }
        )
    version, _ = table.write(df, base_version)
    table.check(version)
    table.publish(version)


def _statement_error(statement: str, reason: object) -> StatementFailedError:
    return StatementFailedError(
        f"{statement.strip()!r} is allowed but could not be run: {reason}"
    )


def register_views(warehouse: Warehouse, mentioned_in: str | None = None) -> list[str]:
    """Register read-only temporary views of the current warehouse snapshot and return their names.

    Views are named ``<layer>_<table>``. If ``mentioned_in`` is given, only the views named in it are registered.
    """

    def should_register(name: str) -> bool:
        return mentioned_in is None or name in mentioned_in.lower()

    readers = {
        "log_runs": lambda: build_run_log(warehouse.run_log.events()),
        "log_file_status": lambda: build_file_status(warehouse.file_log.events()),
    }
    for name, table in warehouse.tables().items():
        if should_register(name) and table.stored_schema():
            readers[name] = table.read
    for name in filter(should_register, readers):
        # Spark allows writes through a view of a plain file scan, so add a no-op filter to make it read-only.
        readers[name]().filter(lit(True)).createOrReplaceTempView(name)
    return list(filter(should_register, readers))
