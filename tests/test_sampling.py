from math import sqrt

import pytest
from pyspark.sql.functions import col

from ebbtide.operators import sampling
from ebbtide.operators.users import count_events_per_user
from ebbtide.queries.features import sample_users
from ebbtide.sources.tables import read_log
from tests.samples import make_separable_users
from tests.support import assert_same_rows, collect_rows


def test_splits_are_disjoint_complete_and_independent_of_partitioning(spark):
    users = make_separable_users(spark)
    splits = sampling.split_users(users.coalesce(1), sampling.TRAIN_VALIDATION_TEST)
    assert_same_rows([row for split in splits for row in collect_rows(split)], users)
    repartitioned = sampling.split_users(
        users.repartition(5), sampling.TRAIN_VALIDATION_TEST
    )
    for split, repartitioned_split, fraction in zip(
        splits, repartitioned, (0.6, 0.2, 0.2)
    ):
        assert_same_rows(split, repartitioned_split)
        assert split.count() / 400 == pytest.approx(fraction, abs=0.07)


def test_random_split_is_disjoint_and_complete(spark):
    users = make_separable_users(spark)
    train, test = sampling.split_users(users.repartition(5), method="random")
    assert_same_rows(train.union(test), users)
    assert test.count() / 400 == pytest.approx(0.2, abs=0.07)


def test_folds_are_evenly_sized_within_training_set(spark):
    train, _ = sampling.split_users(make_separable_users(spark, 15_000))
    sizes = dict(collect_rows(sampling.with_fold(train, 3).groupBy("fold").count()))
    assert sizes == pytest.approx({0: 4000, 1: 4000, 2: 4000}, rel=0.05)


def test_sample_keeps_full_history_for_ten_percent_of_users(spark, large_dir):
    all_users = set(collect_rows(count_events_per_user(read_log(spark, large_dir))))
    sampled_users = collect_rows(sample_users(spark, large_dir))
    assert set(sampled_users) <= all_users
    assert (
        abs(len(sampled_users) - 0.1 * len(all_users)) <= 1.5 * sqrt(len(all_users)) + 1
    )


def test_sampling_is_stable_when_users_are_added(spark):
    small_sample = sampling.sample_histories(make_separable_users(spark, 300))
    large_sample = sampling.sample_histories(
        make_separable_users(spark, 900).repartition(3)
    )
    assert_same_rows(small_sample, large_sample.where(col("user_id").cast("int") < 300))


def test_rejects_invalid_sampling_parameters(golden):
    with pytest.raises(ValueError):
        sampling.with_split(golden, {"train": 80, "test": 30})
    with pytest.raises(ValueError):
        sampling.sample_histories(golden, 1.5)
    with pytest.raises(ValueError):
        sampling.with_fold(golden, 1)
