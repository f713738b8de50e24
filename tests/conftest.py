"""Shared fixtures for the Spark session, test archives and empty warehouses."""

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tellerlake.session import build_session
from tellerlake.sources.warehouse import Warehouse
from tests.archives import generate_edge_case_tables, write_archive
from tests.support import sample_archive_path

# The tests run many tiny jobs, so compilation dominates their runtime.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.ui.showConsoleProgress": "false",
}

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.tellerlake.buckets": "2",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "6g",
            **LOW_OVERHEAD_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archives(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the paths of a sample archive, an archive with edge cases and hot keys, and an empty archive."""
    folder = tmp_path_factory.mktemp("archives")
    return {
        "sample": sample_archive_path("sf0.001"),
        "awkward": write_archive(folder / "awkward", generate_edge_case_tables()),
        "empty": write_archive(folder / "empty", {}),
    }


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)
