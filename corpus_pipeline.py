"""From raw documents to packed training sequences, stage by stage.

Each stage takes all that its predecessor kept, written as Parquet and read
again, so a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import exact_dedup, mixing, packing, perplexity, simhash
from faultline.llm.common import read_table
from faultline.session import store_path


def reject_garbled(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is unusual for their language."""
    return perplexity.keep_fluent(docs, read_table(spark, folder, "labels").where("quality = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, one stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents until their sources have the wanted weights."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all pieces and their places in the training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", reject_garbled),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    Every run writes to a folder of its own under the shared store; the last
    stage's table is returned."""
    target = store_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        written = posixpath.join(target, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
