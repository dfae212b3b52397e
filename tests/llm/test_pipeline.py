from collections import Counter

import corpus_pipeline
from ebbtide.sources.storage import materialize_as_parquet
from ebbtide.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    with_colliding_columns,
)

BENCHMARK_ITEM = generate_prose(-1000, 30)


def write_tables(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_prose(n, 100), "en", [None, "a", "b"][n % 3]) for n in range(90)
    ]
    contaminated = [(200, f"{generate_prose(200, 80)} {BENCHMARK_ITEM}")]
    duplicates = [clean[0], (300, clean[1][1]), (301, replace_words(clean[2][1], 50))]
    low_quality = list(enumerate(EDGE_CASE_TEXTS, 400))
    docs = with_colliding_columns(
        documents(spark, clean + contaminated + duplicates + low_quality)
    )
    data_dir = write_tables(spark, tmp_path, docs)
    columns = docs.columns
    id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    expected_by_stage = [clean + contaminated + duplicates, clean + contaminated, clean]
    assert id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert (
        set(id_counts[3]) <= set(id_counts[2])
        and max(id_counts[3].values()) == 2
        and id_counts[3].total() == 135
    )
    assert (
        id_counts[4] == id_counts[3] and docs.select("shard").distinct().count() == 24
    )


def test_returns_empty_output_when_all_documents_are_filtered_out(spark, tmp_path):
    shards = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, EDGE_CASE_TEXTS))
    )
    assert shards.isEmpty() and shards.columns[-2:] == ["shard", "slot"]
