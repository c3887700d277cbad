from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.by_hand import Data
from tests.samples import write_edge_case_tables
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Local Spark session with a non-UTC time zone, since results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def given(data_root) -> Data:
    """Dataset large enough for model training."""
    return Data(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough(data_root, tmp_path_factory) -> Data:
    """Small edge-case dataset with skewed keys, duplicates, ties, nulls and every kind of malformed row."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data_root / "sf0.001", data_dir)
    return Data(data_dir)
