"""Importance resampling: draw the documents that look most like a target text.

Documents and target texts are described by counts of hashed one- to three-word
features.  A feature weighs as much as it is more frequent in the target; the
sum over a document, plus Gumbel noise, is its score.  Taking the highest
scores is then a random draw without repetition by importance weight.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import with_positions
from faultline.session import cut_lineage

BUCKETS = 10_000
LONGEST = 3

#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

#: Words up to this length are joined by table lookup, longer ones as text.
TABLED = 64


def joining_tables() -> np.ndarray:
    """Tables that turn the checksums of two texts into that of both together.

    A CRC-32 is linear: ``n`` more bytes change a text's checksum by a fixed
    linear map, looked up here byte by byte as ``[n, which byte, its value]``."""
    tables = np.empty((TABLED + 2, 4, 256), dtype=np.uint32)
    for n in range(TABLED + 2):
        zeros = bytes(n)
        for byte in range(4):
            tables[n, byte] = [zlib.crc32(zeros, value << 8 * byte) ^ zlib.crc32(zeros) for value in range(256)]
    return tables


TABLES = joining_tables()


def lengthen(codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What checksums contribute once ``n`` more bytes follow."""
    out = TABLES[n, 0, codes & 255]
    for byte in (1, 2, 3):
        out ^= TABLES[n, byte, codes >> np.uint32(8 * byte) & 255]
    return out


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words."""
    words = text.translate(FOLD).split()
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    long = np.flatnonzero(lengths > TABLED)
    lengths = np.minimum(lengths, TABLED)
    spaced = lengthen(np.full(len(words), zlib.crc32(b" "), dtype=np.uint32), lengths) ^ codes
    runs = [codes]
    for size in range(2, min(LONGEST, len(words)) + 1):
        joined = lengthen(runs[-1][:-1], lengths[size - 1 :] + 1) ^ spaced[size - 1 :]
        for start in long[long >= size - 1] - size + 1:
            joined[start] = zlib.crc32(b" ".join(words[start : start + size]))
        runs.append(joined)
    return len(words), (np.concatenate(runs) % np.uint32(BUCKETS)).astype(np.int64)


def plain(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def bucket_counts(texts: DataFrame, text_col: str) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    A task sends one row for each bucket, however much text it reads."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(plain(text_col)).mapInArrow(task, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in both texts."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def noise(key: str, seed: int) -> int:
    """Gumbel noise in thousandths, drawn from a hash of the document's id."""
    draw = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    known = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(1), batch.column(2)):
                words, buckets = feature_buckets(text.as_py())
                weight = int(known.value[buckets].sum())
                rows.append((words, len(buckets), weight, weight + noise(key.as_py(), seed)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(id_col, F.coalesce(F.col(id_col).cast("string"), F.lit("")), plain(text_col))
    return chosen.mapInArrow(task, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def select_kth(rows: DataFrame, key: list[str], k: int, pivots: int = 32) -> Column:
    """The ``k``-th smallest of the distinct ``key`` tuples, by quickselect.

    Each step takes some random keys of the range that is left as pivots,
    counts the rows between and at them in one pass, and goes on in the part
    that holds the ``k``-th row.  Only pivots and counts reach the driver."""
    place, step = F.struct(*key), 0
    kind = rows.select(F.array(place)).schema[0].dataType.simpleString()
    while True:
        drawn = rows.orderBy(F.xxhash64(*key, F.lit(step))).limit(pivots)
        listed, n_drawn = drawn.agg(F.to_json(F.sort_array(F.collect_list(place))), F.count("*")).first()
        known = F.from_json(F.lit(listed), kind)
        # 0: before the first pivot, 1: at it, 2: between it and the second, ...
        part = 2 * F.size(F.filter(known, lambda p: p < place)) + F.array_contains(known, place).cast("int")
        for part, n in sorted(rows.groupBy(part).count().collect()):
            if k <= n:
                break
            k -= n
        if part % 2:
            return known[part // 2]
        if part:
            rows = rows.where(place > known[part // 2 - 1])
        if part // 2 < n_drawn:
            rows = rows.where(place < known[part // 2])
        step += 1


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` in a hundred of the documents, those most like ``target``.

    Only documents of at least ``least_words`` words can be drawn.  Equal
    scores go to the smaller id, a null id last; repeated rows are drawn one by
    one.  Null texts have no words; without target text all weights follow from
    how common a document's features are.  Returns every document's doc_id,
    n_features, weight, score, rank (1, 2, 3, ...; null if not drawn), n_words.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    order = ["_lower", "_no_id", "doc_id", "_row"]
    scored = cut_lineage(
        weigh(docs, gains, seed, id_col, text_col).select(
            "*", (-F.col("score")).alias("_lower"), F.isnull("doc_id").alias("_no_id"), F.monotonically_increasing_id().alias("_row")
        )
    )
    able = scored.where(F.col("n_words") >= least_words)
    wanted = percent * able.count() // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(columns)
    last = select_kth(able, order, wanted)
    drawn = (F.col("n_words") >= least_words) & (F.struct(*order) <= last)
    ranked = with_positions(scored.where(drawn), *order).withColumn("rank", F.col("position") + 1)
    return ranked.select(columns).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(columns))
