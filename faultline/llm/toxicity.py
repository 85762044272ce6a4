"""Toxicity: a factorization machine over hashed terms.

Beside a weight of its own, each term has a short vector; the products of two
terms' vectors say how much more, or less, toxic a text is that holds both.  A
word that insults only next to the name of a group is learned that way, which
no sum of single weights can do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed terms: whole words, and word beginnings of so many bytes.
BUCKET_BITS = 17
STEMS = (4, 5, 6, 8)
FACTORS = 8

#: Lower-cases A-Z and turns all other ASCII characters but letters and digits into spaces.
FOLD = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's terms and their values.

    A value is the square root of a term's share of all words, so texts of
    every length weigh alike and rare terms still count."""
    folded = text.translate(FOLD)
    words = folded.split()
    if not words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
    line = np.frombuffer(b" " + folded + b" " * 8, dtype=np.uint8)
    inside = line != 32
    starts = np.flatnonzero(~inside[:-1] & inside[1:]) + 1
    lengths = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - starts
    heads = np.ndarray(len(line) - 7, dtype="<u8", buffer=line.tobytes(), strides=(1,))[starts]
    codes = [np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))]
    for n in STEMS:
        stem = heads[lengths > n] & np.uint64((1 << 8 * n) - 1)
        codes.append(stem * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n))
    mixed = np.concatenate(codes) * np.uint64(0xD6E8FEB86659FD93)
    found, times = np.unique((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), return_counts=True)
    return found, np.sqrt(times / len(words), dtype=np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def row_sums(rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """Column by column, the sum of all entries with the same row number."""
    return np.stack([np.bincount(rows, c, n) for c in columns.T], axis=1).astype(np.float32)


@dataclass
class FactorizationMachine:
    """Log odds: bias + w.x + the sum over pairs of terms of (v_i . v_j) x_i x_j.

    ``place`` gives the row of each bucket in ``table``; buckets without weight
    share the last row, which is zero.  A row holds w and then v."""

    bias: float
    place: np.ndarray
    table: np.ndarray

    def score(self, text: bytes) -> float:
        buckets, values = terms(text)
        part = self.table[self.place[buckets]] * values[:, None]
        sums = part.sum(axis=0)
        pairs = (sums[1:] ** 2).sum() - (part[:, 1:] ** 2).sum()
        return float(sigmoid(np.float64(self.bias + sums[0] + pairs / 2)))


def telling_buckets(buckets: np.ndarray, labels: np.ndarray, texts: int, ones: float, least: float) -> np.ndarray:
    """Buckets found in at least three texts and more, or less, often in those
    labelled one than chance allows (chi-square statistic from ``least`` on)."""
    size = 1 << BUCKET_BITS
    found, hits = np.bincount(buckets, minlength=size), np.bincount(buckets, labels, size)
    usual = found * ones / texts
    spread = usual * (1 - ones / texts) * (1 - found / texts) + 1e-9
    gap = np.maximum(np.abs(hits - usual) - 0.5, 0.0)
    return np.flatnonzero((found >= 3) & (gap * gap >= least * spread))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    epochs: int = 10,
    batch: int = 128,
    rate: float = 0.03,
    penalty: float = 1e-5,
    least: float = 16.0,
) -> FactorizationMachine:
    """Train on terms and 0/1 labels by adaptive gradient steps.

    Terms that do not tell the labels apart get no weight.  Without labels of
    both kinds all texts get the share of ones, a tenth if there is no label."""
    share = (labels.sum() + 0.1) / (len(labels) + 1.0)
    bias, place = float(np.log(share / (1 - share))), np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    if not len(labels) or labels.min() == labels.max():
        return FactorizationMachine(bias, place, np.zeros((1, 1 + FACTORS), dtype=np.float32))

    lengths = np.array([len(b) for b, _ in rows])
    buckets, values = np.concatenate([b for b, _ in rows]), np.concatenate([v for _, v in rows])
    told = telling_buckets(buckets, np.repeat(labels, lengths), len(rows), labels.sum(), least)
    place[:] = len(told)
    place[told] = np.arange(len(told))
    text, term = np.repeat(np.arange(len(rows)), lengths), place[buckets]
    text, term, values = (c[term < len(told)] for c in (text, term, values))
    # Values of about one, whatever a term's usual share.
    scale = np.sqrt(np.bincount(term, minlength=len(told)) / np.bincount(term, values**2, len(told))).astype(np.float32)
    values = values * scale[term]
    edges = np.searchsorted(text, np.arange(len(rows) + 1))

    draw = np.random.default_rng(7)
    table = np.zeros((len(told), 1 + FACTORS), dtype=np.float32)
    table[:, 1:] = draw.normal(0, 0.02, (len(told), FACTORS))
    seen, seen_bias = np.full(table.shape, 1e-6, dtype=np.float32), 1e-6
    for _ in range(epochs):
        for chosen in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // batch)):
            used = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), edges[chosen + 1] - edges[chosen])
            part = table[term[used]] * values[used, None]
            sums, squares = row_sums(row, part, len(chosen)), row_sums(row, part * part, len(chosen))
            odds = bias + sums[:, 0] + ((sums[:, 1:] ** 2) - squares[:, 1:]).sum(axis=1) / 2
            error = (sigmoid(odds) - labels[chosen]) / len(chosen)
            pull = np.column_stack([np.ones(len(used)), sums[row, 1:] - part[:, 1:]])
            slope = row_sums(term[used], (error[row] * values[used])[:, None] * pull, len(told)) + penalty * table
            seen += slope * slope
            table -= rate * slope / np.sqrt(seen)
            seen_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    return FactorizationMachine(float(bias), place, np.vstack([table * scale[:, None], np.zeros((1, 1 + FACTORS), np.float32)]))


def labelled_terms(
    docs: DataFrame, labels: DataFrame, sample: int, id_col: str, text_col: str, label_col: str
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Terms and labels of the ``sample`` labelled documents whose ids hash lowest."""
    chosen = (
        labels.select(F.col(id_col).alias("_labelled"), F.col(label_col).cast("double").alias("_label"))
        .where("_labelled is not null and _label is not null")
        .orderBy(F.xxhash64("_labelled"), "_labelled", "_label")
        .limit(sample)
    )
    texts = docs.join(F.broadcast(chosen), docs[id_col] == chosen["_labelled"]).select(
        F.col("_labelled").cast("string"), "_label", F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    )

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text.as_py()) for text in batch.column(2)]
            buckets = pa.array([b.astype(np.int32).tobytes() for b, _ in found], pa.binary())
            values = pa.array([v.tobytes() for _, v in found], pa.binary())
            yield pa.record_batch([batch.column(0), batch.column(1), buckets, values], ["id", "label", "buckets", "values"])

    table = texts.mapInArrow(task, "id string, label double, buckets binary, values binary").toPandas()
    table = table.sort_values(["id", "label", "buckets"])
    rows = [
        (np.frombuffer(b, dtype=np.int32).astype(np.int64), np.frombuffer(v, dtype=np.float32))
        for b, v in zip(table["buckets"], table["values"])
    ]
    return rows, table["label"].to_numpy(dtype=np.float64)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, by hash, whose labels the model never sees.  False for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 4_000,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Score every document's whole text and call it toxic from ``threshold`` on.

    Training takes at most ``sample`` labelled documents outside the held-out
    quarter (about 10 KB of terms each, the only rows brought together).  Only
    the text enters a score.  Null and empty texts get the score of a text
    without terms.  Equal texts have equal scores; repeated rows stay.
    Returns doc_id, held_out, score, predicted.
    """
    rows, marks = labelled_terms(docs, labels.where(~held_out(F.col(id_col))), sample, id_col, text_col, label_col)
    model = docs.sparkSession.sparkContext.broadcast(fit(rows, marks))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.value.score(text.as_py()) for text in batch.column(2)], pa.float64())
            yield pa.record_batch([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    scored = docs.select(F.col(id_col), held_out(F.col(id_col)), text).mapInArrow(
        task, f"doc_id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
