"""Packing tokenised documents into training sequences of balanced cost."""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space before more white space or the end, where words can't be told apart.
LOOSE_SPACE = re.compile(r"[ \n](?:\s|$)")

Piece = tuple[int, int, int, int, int]


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit integers, of a word and the
    single space or line break before it.

    Keys are words after a space, or a line break with the word after it.  The
    table holds at most ``limit`` words, then starts afresh.
    """

    def __init__(self, encode: Callable[[str], list[int]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit

    def coded(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        stem = word.rstrip(".,")
        if stem != word and stem.isalpha():
            ids = self[stem] + self.coded(word[len(stem) :])
        else:
            ids = self.coded(word if word[:1] == "\n" else " " + word)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text.

        No token of this vocabulary holds white space after another character,
        and none holds letters and punctuation, so a text falls into words that
        are encoded once each.  Runs of white space are tokens of their own;
        texts that have them are encoded as a whole.
        """
        if LOOSE_SPACE.search(text):
            return self.coded(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.coded(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def word_ids(ranks_file: str) -> WordIds:
    """One word table per Python worker, kept from task to task."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return WordIds(encoding.encode_ordinary)


def attention_cost(length: int, linear: float, quadratic: float) -> float:
    return linear * length + quadratic * length * length


def pack(lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1.0 / 1024) -> Iterator[Piece]:
    """Cut documents into pieces and assign these to sequences.

    Yields (document, start, length, sequence, offset).  Whole multiples of
    ``capacity`` fill sequences of their own.  What remains of each document
    is taken in descending order of cost and goes to the cheapest sequence
    that has room.  If none has room, the piece fills the emptiest sequence
    and its rest is assigned like any other piece, so that all sequences but
    the last are full.
    """
    sequence, rest = 0, []
    for doc, length in enumerate(lengths):
        full = length - length % capacity
        for start in range(0, full, capacity):
            yield doc, start, capacity, sequence, 0
            sequence += 1
        if length > full:
            rest.append((full - length, doc, full))
    tokens = -sum(r[0] for r in rest)
    if not tokens:
        return
    n = -(-tokens // capacity)
    used, cost = np.zeros(n, dtype=np.int64), np.zeros(n)
    # The last sequence takes only what is left over, so that the others fill up.
    room = np.full(n, capacity)
    room[-1] = tokens - capacity * (n - 1)
    heapq.heapify(rest)
    while rest:
        negative, doc, start = heapq.heappop(rest)
        length = -negative
        s = int(np.argmin(np.where(room >= length, cost, np.inf)))
        if room[s] < length:
            s = int(np.argmax(room))
            part = int(room[s])
            heapq.heappush(rest, (part - length, doc, start + part))
            length = part
        yield doc, start, length, sequence + s, int(used[s])
        used[s] += length
        room[s] -= length
        cost[s] += linear * length + quadratic * length * length


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    capacity: int = 1024,
    group_tokens: int = 1 << 21,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of ``capacity`` tokens.

    A document is its token ids and a closing id 0; a null text is empty.
    Every task packs its own documents as they stream in, in groups of about
    ``group_tokens`` tokens: nothing is shuffled, memory stays bounded, and at
    most one sequence per group is not full.  A task that runs again gives the
    same sequences.

    Returns one row per piece: doc_id, start and length in the document,
    CRC-32 of its ids, tokens of the document, sequence_id (unique, not
    dense) and offset in the sequence; ``with_ids`` adds the ids as binary.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = PIECES + (", ids binary" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]

    def packed(ids: list[int | None], tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        rows, top = [], first
        for doc, start, length, sequence, offset in pack([len(t) // 4 for t in tokens], capacity):
            piece = tokens[doc][4 * start : 4 * (start + length)]
            row = (ids[doc], start, length, zlib.crc32(piece), len(tokens[doc]) // 4, first + sequence, offset)
            rows.append((*row, piece) if with_ids else row)
            top = max(top, first + sequence + 1)
        kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names), top

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(ranks_file)
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = table.of_text(text.as_py() or "") + b"\0\0\0\0"
                ids.append(doc_id)
                tokens.append(coded)
                held += len(coded) // 4
                if held >= group_tokens:
                    out, sequence = packed(ids, tokens, sequence)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, sequence)[0]

    return docs.select(id_col, text_col).mapInArrow(task, schema)
