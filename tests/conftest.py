"""Fixtures shared by all tests."""

import os
import shutil
from pathlib import Path

import pytest

from starloom.plans.warehouse import build_warehouse
from starloom.runtime.scratch import scratch_scope
from starloom.runtime.session import create_session
from starloom.sources.store import TableStore
from tests.samples import make_dirty_inputs, make_small_inputs, write_data_folder

# The tests run many tiny jobs, for which the optimizing JIT compiler (C2) costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a time zone with daylight saving time, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data in all three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    """Return an empty table store at a path that requires URL encoding."""
    return TableStore(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that exercises large-data code paths by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write small inputs with many data quality issues and return their directory."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_dirty_inputs())


@pytest.fixture(scope="session")
def small_warehouse_folder(spark, tmp_path_factory) -> Path:
    """Build a warehouse from the small export once per test session and return its directory."""
    warehouse_dir = tmp_path_factory.mktemp("small")
    build_warehouse(TableStore(spark, str(warehouse_dir)), make_small_inputs(spark))
    return warehouse_dir


@pytest.fixture
def small_warehouse(spark, small_warehouse_folder, tmp_path) -> TableStore:
    """Return an isolated copy of the small warehouse for each test."""
    return TableStore(
        spark, str(shutil.copytree(small_warehouse_folder, tmp_path / "copy"))
    )
