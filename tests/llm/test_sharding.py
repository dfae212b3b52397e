import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from ebbtide.llm.queries import shard_manifest
from ebbtide.llm.sharding import MAX_GROUP_SHARE, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def assert_balanced_and_gapless(rows, n_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_size = sum(row.size for row in rows) / n_shards
    tolerance = max(max(row.size for row in rows), MAX_GROUP_SHARE * mean_size) + 1
    assert set(rows_by_shard) <= set(range(n_shards))
    for shard_rows in (rows_by_shard[shard] for shard in range(n_shards)):
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= tolerance


def test_splits_skewed_group_and_colocates_small_groups(spark, as_if_large):
    rows = [
        (n, generate_prose(n % 600, 5 + n % 600 % 40), "ab"[n % 2], f"s{n % 7}")
        for n in range(900)
    ]
    rows += [(n, generate_prose(-1, 25), "a", "hot") for n in range(1000, 1500)]
    rows += [(None, text) for text in EDGE_CASE_TEXTS] + rows[:3]
    sharded = assign_shards(with_colliding_columns(documents(spark, rows)), 7).collect()
    assert_balanced_and_gapless(sharded, 7)
    assert_same_rows(
        [(row.doc_id, row.text) for row in sharded], [row[:2] for row in rows]
    )
    assignments = {(row.text, row.shard) for row in sharded if row.source != "hot"}
    assert len(assignments) == len(dict(assignments)) and sharded[0].draw == "mine"


def test_splits_widest_dimension_until_leaves_reach_target_size(spark, tmp_path):
    docs = documents(spark, [f"{n:02}" for n in range(64)])
    x = col("doc_id") % 8
    y = floor(col("doc_id") / 8) * 1000.0
    sharded_df = assign_shards(
        docs, target_bytes=160, dimensions=[lit(float("nan")), x, y, "lang"]
    )
    quadrants = [(n, n % 8 // 4 * 2 + n // 32) for n in range(64)]
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("doc_id", "shard"), quadrants)


def test_null_id_rows_are_numbered_across_multiple_partitions(spark, as_if_large):
    docs = documents(spark, [(None, generate_prose(n, 5)) for n in range(300)])
    sharded = assign_shards(docs, 1).withColumn("task", spark_partition_id()).collect()
    assert_balanced_and_gapless(sharded, 1)
    assert len({row.task for row in sharded}) > 1


def test_heavily_duplicated_row_spans_multiple_shards(spark, as_if_large):
    rows = [(7, generate_prose(-1, 9), "ab"[n % 2]) for n in range(300)]
    rows += [(n, generate_prose(n, 9)) for n in range(10, 610)]
    docs = with_colliding_columns(documents(spark, rows))
    sharded = assign_shards(docs, 4).collect()
    assert_balanced_and_gapless(sharded, 4)
    assert_same_rows(
        [(row.doc_id, row.text) for row in sharded], [row[:2] for row in rows]
    )
    assert_same_rows(assign_shards(docs.repartition(5), 4), sharded)


def test_fewer_rows_than_shards(spark):
    docs = documents(spark, [None, "x" * 10**6])
    assert_balanced_and_gapless(assign_shards(docs, 4).collect(), 4)
    assert collect_rows(assign_shards(documents(spark, []), 4)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_shard_manifest_query_on_medium_dataset(spark, medium_dir):
    manifest = shard_manifest(spark, medium_dir).collect()
    assert_balanced_and_gapless(manifest, 24)
    texts = fetch_sql_rows(medium_dir, "SELECT doc_id, encode(text) FROM documents")
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in manifest
        ],
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts
        ],
    )
