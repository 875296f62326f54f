import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import write_messy_tables
from vaultloom import CLIENT, Warehouse, start_session
from vaultloom.model import SOURCE_TABLES
from vaultloom.sources.table_folder import create_scratch_warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # With the default of 1,000, Spark evicts stages before ``work_done`` reads their metrics.
        "spark.ui.retainedStages": "100000",
        # The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset with daylight saving to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stored(spark: SparkSession, messy: str) -> Warehouse:
    """Return a warehouse seeded with the staging history and vault tables from the ``messy`` fixture."""
    return create_scratch_warehouse(
        spark, messy, SOURCE_TABLES, CLIENT.staging, *CLIENT.vault
    )
