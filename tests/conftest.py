from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import write_table
from webevents.sources.tables import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    table_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(table_dir)
    return table_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    table_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in TABLE_SCHEMAS:
        write_table(table_dir, table_name, [])
    return table_dir
