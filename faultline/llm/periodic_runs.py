"""Periodic runs: stretches of text that repeat the same words over and over.

A run of period q repeats its first q words.  Runs of short periods are found
by comparing the text with itself at each short distance.  For longer periods,
each scale looks at pieces of k words, k at least the period and less than
twice as much.  In every window of k / 2 pieces the one with the smallest hash
is marked.  Inside a run the marks repeat at a distance of exactly one period,
so two neighbouring marks with the same piece give a place and a period to
extend in both directions.  Work grows with n log n for n words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

#: Periods up to this one are found by comparing the text with itself.
DIRECT = 8

#: Words looked at together; longer texts are looked at alone.
TOGETHER = 1 << 17

MIX = np.uint64(0x9E3779B97F4A7C15)


def stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edge = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    return edge[::2], edge[1::2]


def marked_pieces(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash, the first of equals, of a window.

    Minima up to and from block borders give those of all windows in two passes."""
    n = len(hashes)
    place = np.arange(n, dtype=np.uint64)
    bits = np.uint64(n.bit_length())
    ranked = np.full(-(-n // window) * window, np.iinfo(np.uint64).max)
    ranked[:n] = hashes >> bits << bits | place
    blocks = ranked.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: n - window + 1], ahead[window - 1 : n])
    marks = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return marks[np.diff(marks, prepend=-1) != 0]


def agreement(codes: np.ndarray, start: int, period: int, step: int) -> int:
    """How many words from ``start`` on, in direction ``step``, equal those a period later."""
    n, size = 0, 64
    while True:
        at = start + step * n
        left = (len(codes) - period - at) if step > 0 else at + 1
        size = min(size, left)
        if size <= 0:
            return n
        low = at if step > 0 else at - size + 1
        differ = codes[low : low + size] != codes[low + period : low + period + size]
        if differ.any():
            return n + int(np.argmax(differ if step > 0 else differ[::-1]))
        n, size = n + size, size * 4


def find_runs(codes: np.ndarray, longest: int) -> dict[tuple[int, int], int]:
    """All runs in a row of word codes as (start, end) to smallest period.

    ``longest`` bounds a run's length, and so the scales to look at."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, min(DIRECT, longest // LEAST_PERIODS) + 1):
        starts, ends = stretches(codes[:-period] == codes[period:])
        found = ends - starts + period >= max(LEAST_WORDS, LEAST_PERIODS * period)
        for start, end in zip(starts[found].tolist(), ends[found].tolist()):
            runs.setdefault((start, end + period), period)
    piece, hashes = 1, codes.astype(np.uint64) * MIX
    while piece < longest // LEAST_PERIODS:
        # Pieces of twice the length, from two that follow each other.
        hashes = (hashes[:-piece] ^ hashes[:-piece] >> np.uint64(29)) * MIX + (hashes[piece:] ^ hashes[piece:] >> np.uint64(32))
        piece *= 2
        if piece <= DIRECT:
            continue
        mixed = (hashes ^ hashes >> np.uint64(31)) * MIX
        marks = marked_pieces(mixed, piece // 2)
        marks = marks[np.argsort(mixed[marks], kind="stable")]
        periods = np.diff(marks)
        same = (mixed[marks[1:]] == mixed[marks[:-1]]) & (periods > piece // 2) & (periods <= piece)
        reached: dict[int, int] = {}
        order = np.argsort(marks[:-1][same], kind="stable")
        for start, period in zip(marks[:-1][same][order].tolist(), periods[same][order].tolist()):
            if start < reached.get(period, 0):
                continue
            end = start + agreement(codes, start, period, 1) + period
            start = start + 1 - agreement(codes, start, period, -1)
            reached[period] = end - period
            if end - start >= LEAST_PERIODS * period:
                runs.setdefault((start, end), period)
    return runs


def describe(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    """Count, longest run, and digests of all runs and of the text without repeats.

    ``runs`` are (start, length, period), sorted."""
    best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [word for word, over in zip(words, np.cumsum(change[:-1]).tolist()) if not over]
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs),
        *best,
        1000 * best[1] // best[2] if runs else None,
        hashlib.sha256(listed.encode()).hexdigest(),
        hashlib.sha256(b" ".join(words)).hexdigest(),
        b" ".join(words),
    )


def runs_of_texts(texts: list[list[bytes]]) -> Iterator[tuple]:
    """:func:`describe` each text; all are searched at once.

    A code of its own between two texts keeps runs inside them."""
    known: dict[bytes, int] = {}
    codes = np.empty(sum(map(len, texts)) + len(texts), dtype=np.int64)
    edges, at = [], 0
    for i, words in enumerate(texts):
        edges.append(at)
        codes[at : at + len(words)] = [known.setdefault(word, len(known)) for word in words]
        at += len(words) + 1
        codes[at - 1] = -1 - i
    found: list[list] = [[] for _ in texts]
    runs = find_runs(codes, max(map(len, texts), default=0))
    owners = np.searchsorted(edges, [start for start, _ in runs], side="right") - 1
    for owner, ((start, end), period) in zip(owners.tolist(), runs.items()):
        found[owner].append((start - edges[owner], end - start, period))
    for words, mine in zip(texts, found):
        yield describe(words, sorted(mine, key=lambda run: (run[0], run[2])))


RESULTS = {
    "n_runs": "long",
    "start": "long",
    "length": "long",
    "period": "long",
    "exponent_milli": "long",
    "runs_sha256": "string",
    "collapsed_sha256": "string",
}


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Find all periodic runs of every text and reduce each to its first period.

    A run is the longest stretch of words in which words one period apart are
    equal, with at least six words and four of its smallest periods.  Words are
    separated by ASCII white space.  Returns doc_id, the number of runs, the
    longest run (start, length, period, thousandths of length over period; null
    without a run), a digest of all runs, and one of the text without the
    repeats, its words joined by single spaces; ``with_text`` adds that text.
    Null texts have no words.  Equal rows give equal results, one for each.
    """
    columns = RESULTS | ({"collapsed": "string"} if with_text else {})
    kinds = {"long": pa.int64(), "string": pa.string()}

    def answer(ids: list, texts: list[list[bytes]], id_type: pa.DataType) -> pa.RecordBatch:
        values = zip(*[row[: len(RESULTS)] + ((row[-1].decode(),) if with_text else ()) for row in runs_of_texts(texts)])
        filled = [pa.array(v, kinds[kind]) for v, kind in zip(values, columns.values())]
        return pa.record_batch([pa.array(ids, id_type), *filled], ["doc_id", *columns])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                words = text.as_py().split()
                if texts and size + len(words) > TOGETHER:
                    yield answer(ids, texts, batch.column(0).type)
                    ids, texts, size = [], [], 0
                ids.append(key.as_py())
                texts.append(words)
                size += len(words)
            if texts:
                yield answer(ids, texts, batch.column(0).type)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary")).mapInArrow(
        task, ", ".join([f"doc_id {kind}", *map(" ".join, columns.items())])
    )
