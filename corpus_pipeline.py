"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all
but the last preserve the input columns. See each stage's underlying operator for how it handles
nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.llm.decontamination import drop_leaks
from ebbtide.llm.mixing import mix_sources, ramp_schedules
from ebbtide.llm.near_duplicates import drop_near_duplicates
from ebbtide.llm.quality_rules import drop_low_quality
from ebbtide.llm.queries import SHARDS, SOURCE_WEIGHTS
from ebbtide.llm.sharding import assign_shards
from ebbtide.sources.storage import materialize_as_parquet
from ebbtide.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or incompressible."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training sequence, sampling and ordering documents by the curriculum schedule."""
    return mix_sources(docs, ramp_schedules(docs, SOURCE_WEIGHTS), with_positions=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``size``, ``shard`` and ``slot`` to every row, including duplicates."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
