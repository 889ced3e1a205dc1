import os
from pathlib import Path

import pytest

from sensorframe.session import build_session
from tests.support.tables import connect_duckdb, write_dirty_tables

SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    # A half-hour UTC offset with DST exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Prevent AQE from coalescing tiny partitions, so that series actually span multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory) -> str:
    """Return a folder of the sample tables with extra nulls, duplicates and unaligned timestamps."""
    return write_dirty_tables(test_data / "sf0.01", tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs a DuckDB query against the tables in ``data_dir``."""
    connection = connect_duckdb(data_dir)
    return lambda query: connection.sql(query).to_arrow_table()
