"""Documents prepared for training: filtered by language, freed of copies, repeated passages and benchmark items, and tokenized.

Each stage works on all that the one before it kept, written as Parquet in the
shared folder and read again.  All stages but the last return the columns of the
documents table.  Null and empty texts have no language and go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from susceptra.llm import bpe_codec, decontaminate, jaccard_join, language_id, suffix_dedup
from susceptra.llm.jobs import RANKS, table, tokenizer_file
from susceptra.llm.store import matching, small_batches, stored

#: Least share of its windows by which a text's language must win.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a recognisable language."""
    small_batches(spark)
    found = language_id.identify(docs, language_id.train(docs))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones."""
    groups = jaccard_join.similar_texts(docs)
    return matching(docs, groups.where("doc_id <> component_id"), "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that stand earlier; characters cut in half go, as do documents of which nothing is left."""
    found = suffix_dedup.deduplicate(docs)
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    found = found.withColumn("text", F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text")))
    found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.where("n_removed = 0 or text <> ''").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return matching(docs, decontaminate.contaminated(docs, table(spark, root, "benchmark")), "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    path = tokenizer_file(RANKS)
    coded = bpe_codec.decode(bpe_codec.encode(docs, path), path)
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("language_id", known_language),
    ("jaccard_join", one_of_each_group),
    ("suffix_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("bpe_codec", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
