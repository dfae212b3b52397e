import pytest

from ebbtide.llm.grouping import BROADCAST_ROWS_SETTING
from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_if_huge(spark, as_if_large):
    """Force all large-corpus code paths on small inputs: hot keys and no ID broadcasts."""
    with settings(spark, {BROADCAST_ROWS_SETTING: "-1"}):
        yield
