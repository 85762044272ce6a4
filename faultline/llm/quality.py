"""Quality rules: a calibrated classifier on hashed word and character n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import WHITE_SPACE

#: Buckets of words and, after them, of character trigrams.
BUCKETS = 2048
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))


def trigram_buckets(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (codes * np.uint32(2654435761) >> np.uint32(21)).astype(np.int64)


def repeated_words(codes: np.ndarray) -> int:
    """Words inside a window of five that occurs at least twice."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    window = np.zeros(n, dtype=np.uint64)
    for i in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    _, group, times = np.unique(window, return_inverse=True, return_counts=True)
    edge = np.zeros(len(codes) + 1, dtype=np.int64)
    found = np.flatnonzero(times[group] > 1)
    np.add.at(edge, found, 1)
    np.add.at(edge, found + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def features(text: bytes, words: np.ndarray) -> np.ndarray:
    """Shares of the text's words and trigrams that fall into each bucket."""
    out = np.zeros(2 * BUCKETS, dtype=np.float32)
    if len(words):
        out[:BUCKETS] = np.bincount((words % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS) / len(words)
    if len(text) > 2:
        out[BUCKETS:] = np.bincount(trigram_buckets(text), minlength=BUCKETS) / (len(text) - 2)
    return out


def logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent."""
    w, b, v, c = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
    rate = 4.0 / (np.einsum("ij,ij->i", x, x).mean() + 1.0)
    for step in range(steps):
        error = 1.0 / (1.0 + np.exp(-(x @ v + c))) - y
        new_w, new_b = v - rate * (error @ x / len(y) + penalty * v), c - rate * error.mean()
        momentum = step / (step + 3.0)
        v, c = new_w + momentum * (new_w - w), new_b + momentum * (new_b - b)
        w, b = new_w, new_b
    return w, b


@dataclass
class QualityModel:
    """P(good) = sigmoid(slope * (weights . features + bias) + shift)."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, text: bytes, words: np.ndarray) -> float:
        z = self.bias
        if len(words):
            z += self.weights[(words % np.uint64(BUCKETS)).astype(np.int64)].mean()
        if len(text) > 2:
            z += self.weights[BUCKETS + trigram_buckets(text)].mean()
        return float(1.0 / (1.0 + np.exp(-np.clip(self.slope * z + self.shift, -50, 50))))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> QualityModel:
    """Train on four fifths of the rows; the last fifth calibrates the
    probability (a logistic curve through its scores)."""
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros(2 * BUCKETS), 0.0, 0.0, 20.0 * y.mean() - 10.0 if len(y) else 0.0)
    held = np.arange(len(y)) % 5 == 4
    scale = 1.0 / (x[~held].std(axis=0) + 1e-3)
    w, b = logistic(x[~held] * scale, y[~held], penalty, steps)
    w = w * scale
    z = x[held] @ w + b
    spread = z.std() + 1e-9
    curve, shift = logistic((z / spread)[:, None], y[held], 1e-3, 500) if held.any() else (np.array([spread]), 0.0)
    return QualityModel(w.astype(np.float32), float(b), float(curve[0] / spread), float(shift))


def labelled_features(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the ``sample`` labelled documents whose ids hash
    lowest (16 KB each; all that training keeps in one place)."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select(F.col("doc_id").alias("_labelled"), "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_labelled"]).select("quality", "doc_id", "text")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(2)]
            rows = [features(t, word_codes(t.split())).tobytes() for t in texts]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["y", "id", "x"])

    rows = texts.mapInArrow(task, "y int, id long, x binary").toPandas().sort_values("id")
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float32).reshape(-1, 2 * BUCKETS)
    return x, rows["y"].to_numpy(dtype=np.float64)


COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "p_quality": "double",
}


def measure(text: str, model: QualityModel, threshold: float) -> tuple:
    data = text.encode()
    words = data.split()
    codes = word_codes(words)
    repeats = repeated_words(codes)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    p = model.probability(data, codes)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeats,
        failed,
        not failed and p >= threshold,
        p,
    )


def apply_rules(docs: DataFrame, labels: DataFrame, sample: int = 3_000, threshold: float = 0.5) -> DataFrame:
    """Judge every document by two plain rules and the classifier.

    A text fails with fewer than ten words, or if more than a fifth of its
    words lie in five-word windows that it repeats.  The others are kept if
    the calibrated probability of good quality reaches ``threshold``.  Null
    texts have no words and fail.  Without labels of both kinds the
    probability is that of the only kind; without any label it is one half.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*labelled_features(docs, labels, sample)))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py() or "", model.value, threshold) for t in batch.column(1)]
            kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
            columns = [pa.array(c, kinds[k]) for c, k in zip(zip(*rows), COLUMNS.values())] if rows else []
            if rows:
                yield pa.record_batch([batch.column(0), *columns], ["doc_id", *COLUMNS])

    return docs.select("doc_id", "text").mapInArrow(task, ", ".join(["doc_id long", *map(" ".join, COLUMNS.items())]))
