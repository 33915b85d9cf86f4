"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from barcast.session import local_session
from barcast.sources.catalog import Catalog
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")

# The tests run many small queries, all too short-lived to benefit from the optimising JIT compiler.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks and uses a large UTC offset to expose time zone bugs."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        settings={
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "2g",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {_FAST_JIT_OPTIONS}",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def ordinary_tables() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(ordinary_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(ordinary_tables, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def catalog(spark, tiny_tables) -> Catalog:
    return Catalog.read(spark, tiny_tables)
