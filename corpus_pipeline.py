"""Pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables.
The last stage adds ``shard`` and ``slot``; the others return a subset of their input rows unchanged.
Extra columns pass through, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quartermill.llm import queries
from quartermill.llm.decontamination import drop_contaminated
from quartermill.llm.mixing import word_count
from quartermill.llm.simhash import drop_near_duplicates
from quartermill.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a text-only toxicity model trained on the labels in ``sf_dir``."""
    return queries.build_toxicity_model(spark, sf_dir).drop_toxic(
        queries.spread(docs), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, queries.read_corpus(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, rebalancing source, language and topic. Null is its own category."""
    return queries.build_balanced_mixture(
        docs, queries.document_topic(), word_count("text")
    ).sample(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a slot in one of 40 shards of roughly equal byte size."""
    return queries.shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
