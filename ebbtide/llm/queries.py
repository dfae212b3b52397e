"""Each corpus operator as a function of ``(spark, data_dir)``, with its production settings.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality, toxic) and ``conversations`` (conv_id, turn, role,
text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, get, lit, size, zeroifnull

from ebbtide.llm.chat import format_chats
from ebbtide.llm.decontamination import find_leaks
from ebbtide.llm.licenses import scan_licenses
from ebbtide.llm.mixing import plan_mix, ramp_schedules, word_count
from ebbtide.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from ebbtide.llm.quality_ranker import (
    fit_ranker,
    extract_quality_features,
    preferences_from_labels,
)
from ebbtide.llm.quality_rules import evaluate_quality
from ebbtide.llm.repeated_passages import find_repeated_passages
from ebbtide.llm.sharding import assign_shards
from ebbtide.llm.toxicity import fit_toxicity
from ebbtide.sources.storage import materialize_as_parquet
from ebbtide.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 24
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in the documents, with the location and similarity of each match."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses and rights notices in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels for testing."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out, "score", predicted, "terms", "evidence"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that nearly duplicate text in an earlier document."""
    return find_repeated_passages(_read_documents(spark, data_dir))


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the final state of each logged conversation as ChatML, with its loss spans."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first use."""
    doc_sizes = materialize_as_parquet(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    plan = plan_mix(
        doc_sizes, ramp_schedules(doc_sizes, SOURCE_WEIGHTS), size=col("size")
    )
    n_sampled_words = (col("size") * size("positions")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "positions",
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression metrics and whether it passes the rules."""
    return evaluate_quality(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), NearDuplicateConfig(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trained quality ranker, holding out 25% of the labels for testing.

    The threshold quantile is the fraction of low-quality documents in the training labels.
    """
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").where(
        ~held_out & col("quality").isin(0, 1)
    )
    (low_quality_fraction,) = labels.agg(zeroifnull(avg(1 - col("quality")))).first()
    features = extract_quality_features(_read_documents(spark, data_dir))
    ranker = fit_ranker(features, preferences_from_labels(labels))
    scores = ranker.score(features, low_quality_fraction, QUALITY_THRESHOLD)
    predicted = col("kept").cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted, "strength")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum for verifying the written shards.

    ``grown_shard`` is null: shards are balanced by bytes, so adding one would rebalance them all.
    """
    checksum = zeroifnull(crc32(col("text").cast("binary")))
    with_checksum = _read_documents(spark, data_dir).withColumn("text_crc32", checksum)
    return assign_shards(with_checksum, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
