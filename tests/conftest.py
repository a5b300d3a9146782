import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import utc_timestamp, table, write_table
from tickloom import schemas
from tickloom.session import build_session
from tickloom.sources.tables import TABLES, table_path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC to catch time-zone-dependent behaviour."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in TABLES.items():
        write_table(table_path(data_dir, name), schema, [])
    return data_dir


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def worked_metrics(spark) -> DataFrame:
    """Nine rows with hand-computed marts and reports. The first two are revisions of one bar."""
    records = [
        (1, "A", 15.0, 1.0, 100, "01-02 10:00", "01-02 10:00:30"),
        (2, "A", 30.0, 2.0, 200, "01-02 10:00", "01-02 10:00:50"),
        (3, "A", 40.0, -0.5, 300, "01-02 10:01", "01-02 10:01:50"),
        (4, "B", 5.0, None, None, "01-02 11:59", "01-02 12:00:00"),
        (5, "B", None, 1.0, 10, "01-03 09:00", "01-03 09:00:10"),
        (6, None, 7.0, 1.0, 10, "01-03 09:00", "01-03 09:00:10"),
        (7, "C", 0.5, 0.0, -1, "01-03 09:01", "01-03 09:01:10"),
        (8, "C", 100000.0, 3.0, 5, "01-03 09:02", "01-03 09:02:10"),
        (9, "D", 100000.01, 1.0, 5, "01-03 09:59", "01-03 10:00:00"),
    ]
    metric_rows = [
        (
            row_id,
            symbol,
            price,
            10.0,
            change,
            volume,
            1000,
            utc_timestamp(event_time),
            utc_timestamp(processed_at),
            "spark_stream",
        )
        for row_id, symbol, price, change, volume, event_time, processed_at in records
    ]
    return table(spark, schemas.METRIC_SCHEMA, metric_rows)
