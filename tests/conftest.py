import os
from pathlib import Path

import pytest

from macroloom.session import build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a function that resolves a sample dataset's directory. Only 'odd' is optional."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])

    def get_dataset_dir(name: str) -> str:
        if name == "odd" and not (root / name).is_dir():
            pytest.skip("the sample tables with odd rows are not installed")
        return str(root / name)

    return get_dataset_dir


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes input tables (empty by default) and returns their directory."""

    def write(**rows_by_table: list[dict]) -> str:
        return write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)

    return write
