import os
from pathlib import Path

import pytest

from ebbtide.operators.skew import HOT_KEY_ROWS_SETTING
from ebbtide.session import create_local_session
from tests import samples
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    # A zone far from UTC with a half-hour offset exposes any dependence on the session time zone.
    session = create_local_session(
        settings={"spark.sql.session.timeZone": "America/St_Johns"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(table_root) -> str:
    """Path to a dataset with about 50 users."""
    return str(table_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(table_root) -> str:
    """Path to a dataset with about 500 users."""
    return str(table_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(table_root) -> str:
    """Path to a dataset with thousands of users, enough to evaluate models and estimates."""
    return str(table_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with ties, nulls, duplicates and extreme values."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: hot keys, many partitions and shuffle joins."""
    overrides = {
        HOT_KEY_ROWS_SETTING: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def golden(spark):
    return samples.make_log_df(spark, samples.GOLDEN_LOG)
