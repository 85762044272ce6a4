"""Exact deduplication by a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import WHITE_SPACE, unused
from faultline.session import cut_lineage

#: A digest names a text only together with its length and a second,
#: independent hash, so a colliding digest cannot merge different texts.
KEY = ["digest", "n_bytes", "check"]


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """Group rows whose texts are equal once ASCII white space is removed.

    Every input partition is a run: one row per text with its best candidate.
    In each round, ``fan_in`` neighbouring runs exchange their digests, are
    sorted and merged, and the better candidate survives, until one run
    (spread over all partitions by digest) is left.  A text that fills a third
    of the corpus is one row per run from the first step on.

    The row with the longest original text stays; among those the smallest id
    (null ids last), and one of several rows that are equal in both.  Null
    counts as the empty text.  Returns one row per input row: doc_id, keep_id,
    group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.length(text).alias("n_chars"),
            F.unhex(F.sha2(bare, 256)).alias("digest"),
            F.octet_length(bare).alias("n_bytes"),
            F.xxhash64(bare).alias("check"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    run = F.shiftright("row", 33)
    rank = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    merged = rows.groupBy(run.alias("run"), *KEY).agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
    n_runs = (rows.agg(F.max(run)).first()[0] or 0) + 1
    while n_runs > 1:
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *KEY).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        n_runs = -(-n_runs // fan_in)
    best = merged.select(*KEY, F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")
    return rows.join(best, KEY).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` does not keep.

    All columns stay as they are.  Rows are told apart by id and text; where
    an id repeats with the same text, one of its rows stays.
    """
    found = cut_lineage(find_copies(docs, id_col, text_col))
    row_id, digest = unused(docs, "id"), unused(docs, "digest")
    keepers = found.where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha"))
    marked = docs.withColumn(row_id, F.col(id_col)).withColumn(
        digest, F.sha2(F.translate(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, ""), 256)
    )
    kept = marked.join(
        keepers, marked[row_id].eqNullSafe(keepers["_keep_id"]) & (marked[digest] == keepers["_keep_sha"]), "left_semi"
    )
    repeated = found.groupBy("doc_id", "text_sha256").count().where("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates([row_id, digest])
    return kept.select(*[docs[c] for c in docs.columns])
