"""Queries that run each operator on its full table with production settings, given a session and a corpus folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.chat_format import (
    TURNS_PER_SEGMENT,
    format_conversations,
    extract_loss_text,
    parse_turns,
    segment_for_turn,
    text_to_parts,
)
from skyledger.llm.decontamination import detect_contamination
from skyledger.llm.embedding_dedup import dedup_embeddings
from skyledger.llm.html_extraction import extract_main_text
from skyledger.llm.jaccard_join import jaccard_join
from skyledger.llm.joins import broadcast_or_bloom_join
from skyledger.llm.packing import pack_sequences
from skyledger.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from skyledger.llm.suffix_dedup import remove_duplicate_substrings
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from skyledger.sources.scratch import materialize_with_count

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(folder, TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def build_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the toxic labels that are not held out. Non-toxic labels are only used to estimate the class prior."""
    train_labels = labels.filter(~is_held_out())
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
    return train_toxicity(documents, train_labels.filter("toxic = 1"), prior or 0.0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its prediction at a 0.3 threshold, and whether its label was held out."""
    documents = read_corpus_table(spark, folder, "documents")
    scores = score_toxicity(
        documents,
        build_toxicity_model(documents, read_corpus_table(spark, folder, "labels")),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count and component at 90% Jaccard similarity on three-word shingles."""
    return jaccard_join(read_corpus_table(spark, folder, "documents"), n=3, percent=90)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return scan_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(ENTROPY_KIND),
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1,024-token limit."""
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        resolve_tokenizer_path(tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def chat_round_trip(
    conversations: DataFrame, segment_turns: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Format plain-text turns, parse the output back, and return counts and digests for each conversation.

    Multi-segment conversations are formatted and parsed across many tasks. Only the parsed output is shuffled
    again and merged, because a SHA-256 digest cannot be combined from partial results.
    """
    key = F.struct("conv_id").alias("key")
    parts = text_to_parts(F.col("text")).alias("parts")
    turns = conversations.select(key, "conv_id", "turn", "role", parts)
    in_first_segment = segment_for_turn(F.col("turn"), segment_turns).eqNullSafe(0)
    multi_segment_keys = materialize_with_count(
        turns.filter(~in_first_segment).select("key").distinct()
    )
    single_segment, multi_segment = (
        _parse_segments(
            format_conversations(
                broadcast_or_bloom_join(turns, multi_segment_keys, "key", how),
                segment_turns=segment_turns,
            )
        )
        for how in ("anti", "semi")
    )
    chats = (
        single_segment.drop("segment").unionByName(_merge_segments(multi_segment))
        if multi_segment_keys.row_count
        else single_segment
    )
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2("turns_text", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )


def _parse_segments(segments: DataFrame) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    return segments.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        "segment",
        F.array_join(F.transform("turns", format_turn), "").alias("turns_text"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss_text"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    def concat_in_order(name: str) -> Column:
        sortable = F.struct(F.isnull("segment").alias("unnumbered"), "segment", name)
        return F.array_join(F.sort_array(F.collect_list(sortable))[name], "").alias(
            name
        )

    sums = (
        F.sum(name).alias(name)
        for name in ("n_turns", "formatted_chars", "n_attachments", "attachment_tokens")
    )
    return segments.groupBy("conv_id").agg(
        concat_in_order("turns_text"), concat_in_order("loss_text"), *sums
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's match count, component and keep flag at 0.98 cosine similarity within its label."""
    return dedup_embeddings(
        read_corpus_table(spark, folder, "embeddings"), min_cosine=0.98
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its best match."""
    return detect_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(document_tokens(spark, folder, tokenizer_dir))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates an earlier 100-byte corpus substring, and a digest of the rest."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
