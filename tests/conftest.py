"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally.session import build_session
from daytally.sinks.warehouse import Warehouse
from tests.marketplace import write_marketplace

# Test queries are too short to benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes unintended conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Create a DataFrame from a DDL schema and tuples, without starting a Python worker."""

    def create_df(columns: str, rows):
        schema = StructType.fromDDL(columns)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of one test."""
    original_values = {}

    def override_settings(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a sample marketplace dataset with typical data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return str(write_marketplace(tmp_path_factory.mktemp("awkward"), size=600))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return str(write_marketplace(tmp_path_factory.mktemp("empty"), size=0))


@pytest.fixture(scope="module", params=["awkward", "sample", "empty"])
def tables(request) -> str:
    """Parametrise a test over the edge-case, sample and empty marketplace datasets."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
