"""Jobs over the text tables of a folder: each takes a session and the folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from susceptra.llm import bpe_codec, decontaminate, jaccard_join, language_id, near_vectors, quality, suffix_dedup, token_counts, toxicity
from susceptra.llm.store import small_batches

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder; from here on texts go to Python in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and digests."""
    return bpe_codec.round_trip_digests(table(spark, root, "documents"), tokenizer_file(RANKS))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context."""
    return token_counts.context_budget(table(spark, root, "documents"), tokenizer_file(WORD_VOCABULARY))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality.rate(table(spark, root, "documents"), table(spark, root, "labels"))


def text_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, disguised words restored."""
    return toxicity.rate(table(spark, root, "documents"), table(spark, root, "labels"))


def text_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.label(table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with largely the same word shingles."""
    return jaccard_join.similar_texts(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text."""
    return suffix_dedup.removal_report(table(spark, root, "documents"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-equal embeddings: links, components and the one to keep of each."""
    return near_vectors.near_duplicates(table(spark, root, "embeddings"))
