import os
import uuid
from pathlib import Path

import pytest

from afterglow.warehouse.catalog import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.session import create_local_session
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_tables(data_dir, tmp_path_factory) -> Path:
    """Write the smallest sample plus edge cases: nulls, ties, duplicates and out-of-order rows."""
    tables = {
        table: read_rows(data_dir / "sf0.001", table) + rows
        for table, rows in generate_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", tmp_path / "warehouse")
