"""Sliced windows and skew joins match their standard equivalents and spread hot keys over tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from ebbtide.operators.ordering import OrderedGroups, first_per_group, number_rows
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, physical_plan, collect_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 12 + [f"k{n}" for n in range(40)]
    data = [
        (rng.choice(keys), step, rng.randrange(-3, 9))
        for step in rng.sample(range(600), 600)
    ]
    return create_small_dataframe(spark, data, "key string, step int, amount int")


@pytest.mark.parametrize("route", ["all", "hot", "none"])
def test_sliced_windows_match_standard_windows(rows, route):
    order = [desc("step")]
    if route == "all":
        groups = OrderedGroups.slice_all(rows, ["key"], order)
    else:
        is_hot = find_hot_keys(rows, "key") if route == "hot" else None
        groups = OrderedGroups.slice_hot(rows, ["key"], order, is_hot)
    actual = (
        groups.running_totals({"amounts": col("amount")}, with_group_totals=True)
        .running_totals({"position": lit(1)})
        .with_next("next", ["step"])
    )
    window = Window.partitionBy("key")
    expected = rows.select(
        "*",
        F.sum("amount").over(window.orderBy(*order)),
        F.sum("amount").over(window),
        row_number().over(window.orderBy(*order)),
        lead(struct("step")).over(window.orderBy(*order)),
    )
    assert_same_rows(actual.rows(), expected)


def test_duplicate_rows_are_spread_over_partitions_and_numbered_without_gaps(spark):
    duplicates = spark.range(0, 16_000, numPartitions=16).select(
        lit("a").alias("key"), lit(0)
    )
    duplicates = duplicates.toDF("key", "step").checkpoint()
    numbered = number_rows(duplicates, ["key"], ["step"], "position")
    partition_sizes = [
        count
        for _, count in collect_rows(numbered.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) <= 3_000
    assert sorted(collect_rows(numbered.select("position"))) == [
        (n,) for n in range(1, 16_001)
    ]


def test_find_hot_keys_detects_keys_above_threshold(rows):
    hot_keys = rows.where(find_hot_keys(rows, "key")).select("key").distinct()
    assert_same_rows(hot_keys, [("hot",), (None,)])
    assert find_hot_keys(rows, "key", "step") is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_standard_join(rows, how):
    lookup_df = (
        rows.where("key != 'k1'").groupBy("key").agg(F.sum("amount").alias("total"))
    )
    joined = join_lookup(rows, lookup_df, "key", find_hot_keys(rows, "key"), how)
    assert "BroadcastHashJoin" in physical_plan(joined)
    assert_same_rows(joined, rows.join(lookup_df, "key", how))


def test_first_per_group_limits_before_shuffle_or_falls_back_to_slicing(spark, rows):
    limited = first_per_group(rows, ["key"], ["step"], 3)
    assert "3, Partial" in physical_plan(limited)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        sliced = first_per_group(rows, ["key"], ["step"], 3)
        assert "_slice" in physical_plan(sliced) and sliced.dtypes == limited.dtypes
    assert_same_rows(sliced, limited)
