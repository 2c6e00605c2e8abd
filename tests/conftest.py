import os

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_edge_case_tables
from tests.support.session import local_session


class DataDirs(dict):
    def __missing__(self, name: str) -> str:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: external `fleet` (sf0.01) and `large` (sf0.1), generated `odd` (edge cases)."""
    dirs = DataDirs(odd=write_edge_case_tables(tmp_path_factory.mktemp("odd")))
    if data_root := os.environ.get("TEST_DATA_DIR"):
        dirs.update(fleet=f"{data_root}/sf0.01", large=f"{data_root}/sf0.1")
    return dirs
