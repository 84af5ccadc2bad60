import os
from pathlib import Path

import pytest

from staymart.session import create_session
from staymart.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.samples import write_tables
from tests.support import force_large_table_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def shuffling_spark(spark):
    return force_large_table_plans(spark)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
