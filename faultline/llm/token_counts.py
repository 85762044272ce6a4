"""Token counts under a unigram vocabulary, computed once per shared prefix."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: Stands for the space before a word.
SPACE = "▁"


class UnigramCounter:
    """Counts the tokens of words in their most probable segmentation.

    Pieces have the probabilities of a Zipf curve over their place in the
    vocabulary.  A character that no piece covers falls back to one token per
    byte.  Holds the counts of at most ``limit`` words, then starts afresh.
    """

    def __init__(self, pieces: list[str], limit: int = 1_000_000):
        self.scores = {p: -log(rank + 2.0) for rank, p in enumerate(pieces)}
        self.tails = {p[i:] for p in pieces for i in range(len(p))}
        self.byte_score = -2.0 * log(len(pieces) + 2.0)
        self.counts: dict[bytes, int] = {}
        self.limit = limit

    def add(self, words: Iterable[bytes]) -> None:
        """Insert words into the trie and store the counts at their ends.

        Sorted words are the trie in depth-first order.  The score of a prefix
        is the best over all last pieces; it is kept on a stack, so what a word
        shares with the one before it is not computed again.
        """
        scores, tails = self.scores, self.tails
        best, tokens, last = [0.0], [0], ""
        for text, word in sorted((SPACE + w.decode(errors="replace"), w) for w in words):
            shared = len(os.path.commonprefix((last, text)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                width = len(text[end - 1].encode())
                top, n = best[end - 1] + width * self.byte_score, tokens[end - 1] + width
                start = end - 1
                while start >= 0 and (piece := text[start:end]) in tails:
                    if piece in scores and best[start] + scores[piece] > top:
                        top, n = best[start] + scores[piece], tokens[start] + 1
                    start -= 1
                best.append(top)
                tokens.append(n)
            self.counts[word] = tokens[-1]
            last = text

    def count(self, texts: list[list[bytes]]) -> list[int]:
        """Tokens of each text, given as its words."""
        if len(self.counts) > self.limit:
            self.counts.clear()
        new = set().union(*texts)
        self.add(new.difference(self.counts))
        get = self.counts.__getitem__
        return [sum(map(get, words)) for words in texts]


@lru_cache(maxsize=1)
def unigram_counter(model_file: str) -> UnigramCounter:
    """One trie per Python worker, kept from task to task."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usable = [
        vocabulary.id_to_piece(i)
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
    ]
    return UnigramCounter(usable)


def count_tokens(
    docs: DataFrame, model_file: str | None = None, chunk: int = 1000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_words and n_tokens of every row.

    Words are runs of anything but ASCII white space.  Null and empty texts
    have no tokens.  ``model_file`` names a SentencePiece vocabulary.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                part = batch.slice(at, chunk)
                words = [(t.as_py() or "").encode().split() for t in part.column(1)]
                n_words = pa.array(map(len, words), pa.int64())
                n_tokens = pa.array(counter.count(words), pa.int64())
                yield pa.record_batch([part.column(0), n_words, n_tokens], ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(task, f"doc_id {kind}, n_words long, n_tokens long")
