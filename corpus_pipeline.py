"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its result is materialized as
Parquet in shared scratch storage, so executor loss never triggers recomputation from the raw corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.packing import pack_sequences
from skyledger.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    resolve_tokenizer_path,
    build_toxicity_model,
)
from skyledger.llm.secret_scan import redact_secrets
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.toxicity import drop_toxic
from skyledger.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the confirmed toxic documents and keep documents that score below 0.3."""
    return drop_toxic(
        docs,
        build_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, n=5, percent=80)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the placement of each document's tokens."""
    return pack_sequences(count_tokens(docs, resolve_tokenizer_path()))


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the sequence placements of the remaining documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
