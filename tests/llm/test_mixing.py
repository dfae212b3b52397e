import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from ebbtide.llm.mixing import MixBudget, mix_sources, plan_mix, ramp_schedules
from ebbtide.llm.queries import source_mix
from ebbtide.operators.skew import HOT_KEY_ROWS_SETTING
from ebbtide.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split_words,
    with_colliding_columns,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    fetch_sql_rows,
)


def make_schedules_df(spark, weights):
    return create_small_dataframe(
        spark, list(weights.items()), "source string, weights array<double>"
    )


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if rate * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets |= {source: 2.0 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weights[source]
            for source in weights
            if source not in capped_sources
        }


def assert_meets_targets(plan, texts_and_sources):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for text, source in texts_and_sources:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert len(row.positions) <= 2 and all(
            0 <= position <= 1 for position in row.positions
        )
        sampled_sizes[row.source] += row.size * len(row.positions)
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert len(plan) == len(texts_and_sources)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "hot", None, "", "Z", "\uffff", "🎷"]
    rows = [
        (n, generate_prose(n, 1 + n % 30), "en", sources[n % 8]) for n in range(400)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    rows += [*rows[:9], (1000, "", "en", "bare")]
    docs = with_colliding_columns(documents(spark, rows))
    plan = plan_mix(docs, ramp_schedules(docs, (3, 1, 2))).collect()
    assert_meets_targets(plan, [(text, source) for _, text, _, source in rows])
    assert plan[0].row == plan[0].draw == "mine"
    with settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert_same_rows(
            plan_mix(docs.repartition(7), ramp_schedules(docs, (3, 1, 2))), plan
        )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, as_if_large):
    rows = [(7, generate_prose(-1, 9), "en", None)] * 300
    rows += [
        (n, generate_prose(n, 1 + n % 9), "en", [None, "a"][n % 2])
        for n in range(10, 610)
    ]
    docs = with_colliding_columns(documents(spark, rows, partitions=6))
    schedules = ramp_schedules(docs, (3, 1, 2))
    plan = plan_mix(docs, schedules).withColumn("task", spark_partition_id()).collect()
    assert_meets_targets(plan, [(text, source) for _, text, _, source in rows])
    assert max(Counter(row.task for row in plan if row.doc_id == 7).values()) <= 200
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        assert_same_rows(plan_mix(docs, schedules), [row[:-1] for row in plan])


def test_window_reuses_join_shuffle(spark, as_if_large):
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "string(id) AS text", "string(id) AS source"
    )
    plan = physical_plan(plan_mix(docs, make_schedules_df(spark, {"1": [1]})))
    above_join = plan[: plan.index("SortMergeJoin")]
    assert "Window" in above_join and "Exchange" not in above_join


def test_output_order_follows_weight_schedules(spark):
    weights = {"fading": [4, 0], "steady": [1], "late": [None, -1, 3, 1]}
    weights |= {"unknown": [], "other": [9]}
    sources = ["fading", "steady", "late", "unknown", "unlisted"]
    docs = documents(
        spark, [(n, "four words of text", "en", sources[n % 5]) for n in range(2500)]
    )
    sequence = mix_sources(
        docs, make_schedules_df(spark, weights), MixBudget(share=0.7)
    ).collect()
    positions = [row.position for row in sequence]
    assert positions == sorted(positions) and abs(len(sequence) - 1750) <= 2

    time_grid = (np.arange(6000) + 0.5) / 6000
    curves = {"fading": [4, 0], "steady": [1, 1], "late": [0, 0, 3, 1]}
    cumulative_weights = {
        source: np.interp(time_grid, np.linspace(0, 1, len(curve)), curve).cumsum()
        for source, curve in curves.items()
    }
    rows_per_unit = 1750 / sum(totals[-1] for totals in cumulative_weights.values())
    for step in (600, 2000, 3000, 5000, 6000):
        cumulative_counts = Counter(
            row.source for row in sequence if row.position <= step / 6000
        )
        assert set(cumulative_counts) <= set(curves)
        assert all(
            abs(
                cumulative_counts[source]
                - rows_per_unit * cumulative_weights[source][step - 1]
            )
            <= 0.51
            for source in curves
        )
    epochs = [row.epoch for row in sequence if row.source == "fading"]
    assert epochs == sorted(epochs) and epochs.count(0) == 500


def test_caps_budget_at_max_epochs_and_handles_empty_input(spark):
    docs = documents(spark, ["a b", "c"])
    mixed = mix_sources(
        docs, make_schedules_df(spark, {None: [1]}), MixBudget(share=9, max_epochs=3)
    )
    assert sorted(collect_rows(mixed.select("doc_id", "epoch"))) == [
        divmod(n, 3) for n in range(6)
    ]
    assert mix_sources(docs.limit(0), ramp_schedules(docs.limit(0), (1,))).isEmpty()


def test_source_mix_meets_targets(spark, medium_dir):
    mix = source_mix(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", physical_plan(mix))
    plan = mix.collect()
    assert_meets_targets(
        plan, fetch_sql_rows(medium_dir, "SELECT text, source FROM documents")
    )
    assert all(row.taken == row.size * len(row.positions) for row in plan)
