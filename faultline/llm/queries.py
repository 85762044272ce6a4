"""The corpus jobs over whole tables, each ``job(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    exact_dedup, hilbert, maxent, mixing, packing, quality, resampling, simhash, templates, toxicity,
)
from faultline.llm import token_counts as unigram
from faultline.llm.common import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 24 shards of equal row count, along a curve
    through language, source and size."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = hilbert.shard_by_curve(rows, 24, ["lang", "source"], ["size"], ["text_crc32", "doc_id"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1."""
    mix = mixing.count_copies(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return simhash.group_near_copies(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return templates.extract_text(read_table(spark, folder, "pages"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram.count_tokens(read_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under two language models."""
    return maxent.score_documents(read_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw 5% of the documents, by how much they look like the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, as far as the labels tell."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
