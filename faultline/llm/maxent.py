"""Language-model scores from a maximum-entropy model and n-gram counts.

The hashed model has a fixed size.  It smooths counts of whole-word histories,
which grow with the text: tasks send each distinct history of their documents
once, packed, and get its count in all texts back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Word classes: the end of a text, the most frequent words with a class each,
#: and classes of all other words by their last letters.
HEAD, SHAPES = 16, 16
CLASSES = HEAD + SHAPES
#: A history word is hashed to so many bits; a context is a pair of them.
WORD_BITS = 9
CONTEXTS = 1 << 2 * WORD_BITS
#: Counts of pairs of context and class are exchanged in so many arrays.
CELL_RANGES = 16
#: Buckets of hashed pair features.
PAIRS_LOG2 = 14
#: Counts of one frequent word per slot are sent to all tasks (8 MB).
SLOTS_LOG2 = 19
#: Training tokens of the documents that are scored together.
PART_TOKENS = 1_500_000
#: A key of a count is a hash of its history with a last byte for what is
#: counted: six bits for the class, or ``CLASSES`` for an unseen word, after two
#: for the kind of count.
CLASS_BITS = 6
AFTER_ONE, AFTER_TWO, AFTER_BOTH, WORD = (np.uint64(i << CLASS_BITS) for i in range(4))
ADDED = 0.1
#: Imagined tokens that smooth the counts of a history.
PRIOR_COUNT = 50.0
END = np.uint64(1 << 60)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Small enough for the work arrays to stay in the processor's cache.
CHUNK_BYTES = 1 << 17
#: So many contexts get their class probabilities at once.
CHUNK_CONTEXTS = 1 << 12

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class Tokens:
    """Words and ends of some texts: ``key`` is a 64-bit hash of the word with
    its shape in the low bits, ``doc`` the text's number and ``place`` the
    token's place in it."""

    key: np.ndarray
    doc: np.ndarray
    place: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of an odd number and of its inverse modulo 2^64."""
    base, inverse = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)
    up, down = np.full(1 << bits, base, dtype=np.uint64), np.full(1 << bits, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def tokenise(texts: list[bytes]) -> Tokens:
    """Split texts at ASCII white space, A-Z in lower case.

    All words are hashed at once: a word's hash is the difference of two
    prefix sums, moved back to the word's start."""
    data = LOWER[np.frombuffer(b"\n\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)]
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    up, down = powers(max(19, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashed = mix((sums[ends] - sums[starts]) * down[starts])
    last, second = (data[ends - i].astype(np.uint64) for i in (1, 2))
    second = np.where(ends - starts > 1, second, 0)
    shape = mix(last | second << np.uint64(8)) % np.uint64(SHAPES)
    key = (hashed & ~np.uint64(SHAPES - 1)) | shape

    # Each text's end comes after its words.
    text_ends = np.cumsum([len(t) + 1 for t in texts]) + 2
    doc = np.searchsorted(text_ends, starts, side="right")
    words = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(words + 1) - words - 1
    at = np.arange(len(starts)) + doc
    n = len(starts) + len(texts)
    out = Tokens(np.full(n, END), np.repeat(np.arange(len(texts)), words + 1), np.empty(0))
    out.key[at] = key
    out.place = np.arange(n) - first[out.doc]
    return out


def encoded(texts: Iterable[pa.StringScalar]) -> Iterator[bytes]:
    return ((text.as_py() or "").encode() for text in texts)


def chunks(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in groups of about a tenth of a megabyte, with the row of the first."""
    held, size, first = [], 0, 0
    for row, data in enumerate(texts):
        held.append(data)
        size += len(data)
        if size >= CHUNK_BYTES:
            yield first, held
            held, size, first = [], 0, row + 1
    if held:
        yield first, held


def histories(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the word before each token and of the one before that; 0 for none."""
    one, two = np.zeros_like(tokens.key), np.zeros_like(tokens.key)
    one[1:], two[2:] = tokens.key[:-1], tokens.key[:-2]
    one[tokens.place < 1] = 0
    two[tokens.place < 2] = 0
    return one, two


def contexts(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Both history words, each hashed to a few bits."""
    one, two = (mix(w) * MULTIPLIER >> np.uint64(64 - WORD_BITS) for w in (one, two))
    return (one << np.uint64(WORD_BITS) | two).astype(np.int64)


def history_keys(one: np.ndarray, two: np.ndarray | None = None) -> np.ndarray:
    """A hash of one or both history words; the last byte is free."""
    hashed = mix(one + np.uint64(1))
    return mix((hashed if two is None else hashed ^ two) * MULTIPLIER) & ~np.uint64(255)


def features(context: np.ndarray) -> np.ndarray:
    """Three weight rows per context: the word before, the one before that
    (skipping a word), and a hash of both together."""
    one, two = context >> WORD_BITS, context & ((1 << WORD_BITS) - 1)
    pair = mix(context.astype(np.uint64) + np.uint64(1)) * MULTIPLIER >> np.uint64(64 - PAIRS_LOG2)
    return np.stack([one, (1 << WORD_BITS) + two, (2 << WORD_BITS) + pair.astype(np.int64)])


FEATURES = (2 << WORD_BITS) + (1 << PAIRS_LOG2)


@dataclass
class Vocabulary:
    """Word classes with their shares of all tokens, and frequent words' counts."""

    prior: np.ndarray
    head: np.ndarray
    slot_keys: np.ndarray
    slot_counts: np.ndarray
    total: float

    def classes(self, key: np.ndarray) -> np.ndarray:
        order = np.argsort(self.head)
        place = np.minimum(np.searchsorted(self.head[order], key), len(order) - 1)
        shape = (key & np.uint64(SHAPES - 1)).astype(np.int64) + HEAD
        return np.where(self.head[order][place] == key, order[place], shape)


def class_probabilities(weights: np.ndarray, prior: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each context."""
    one, two, pair = features(context)
    z = weights[one] + weights[two] + weights[pair] + np.log(prior)
    np.exp(z - z.max(axis=1, keepdims=True), out=z)
    return z / z.sum(axis=1, keepdims=True)


def word_counts(texts: DataFrame) -> DataFrame:
    """slot, key and c of every distinct token in a one-column table.

    A slot's words meet in one task, so its most frequent one is found there."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(keys: list[np.ndarray]) -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            return pa.record_batch([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

        held, size = [], 0
        for batch in batches:
            for _, texts in chunks(encoded(batch.column(0))):
                held.append(tokenise(texts).key)
                size += len(held[-1])
                if size > 3_000_000:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    slot = F.shiftright("key", 4).bitwiseAND(F.lit((1 << SLOTS_LOG2) - 1)).cast("int")
    found = texts.mapInArrow(task, "key long, n long").withColumn("slot", slot)
    return found.repartition("slot").groupBy("slot", "key").agg(F.sum("n").alias("c"))


def learn_vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray, int]:
    """Classes and frequent words, the share of unseen words in each
    shape class, and the number of training tokens.

    Only fixed-size summaries leave the table of counts: its most frequent
    word per slot, the head words, and sums per shape."""
    n, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    end = int(END)
    top = [r["key"] for r in counts.where(F.col("key") != end).orderBy(F.desc("c"), "key").limit(HEAD - 1).collect()]
    # Unused head classes get keys that no word has.
    head = np.array([end, *top, *range(end + 1, end + HEAD - len(top))], dtype=np.int64).view(np.uint64)
    best = counts.groupBy("slot").agg(F.max(F.struct("c", "key")).alias("b")).select("b.key", "b.c").toArrow()
    slot_keys, slot_counts = np.zeros(1 << SLOTS_LOG2, dtype=np.uint64), np.zeros(1 << SLOTS_LOG2)
    keys = best["key"].to_numpy().view(np.uint64)
    slots = (keys >> np.uint64(4)) & np.uint64((1 << SLOTS_LOG2) - 1)
    slot_keys[slots], slot_counts[slots] = keys, best["c"].to_numpy()

    total = n + ADDED * (distinct + 1)
    mass, single = np.zeros(CLASSES), np.ones(SHAPES)
    shape = F.col("key").bitwiseAND(F.lit(SHAPES - 1))
    heads = F.col("key").isin([end, *top])
    sums = counts.groupBy(shape.alias("shape"), F.when(heads, F.col("key")).alias("word")).agg(
        F.sum(F.col("c") + ADDED).alias("mass"), F.sum((F.col("c") == 1).cast("long")).alias("single")
    )
    for row in sums.collect():
        if row["word"] is None:
            mass[HEAD + row["shape"]] += row["mass"]
            single[row["shape"]] += row["single"]
        else:
            mass[[end, *top].index(row["word"])] += row["mass"]
    unseen = single / single.sum()
    mass[HEAD:] += ADDED * unseen
    prior = np.maximum(mass, 1e-9) / np.maximum(mass, 1e-9).sum()
    return Vocabulary(prior, head, slot_keys, slot_counts, total), unseen, n


def context_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often each class follows each context in all texts.

    The model sees a text only through these pairs, so their counts are all
    that its gradient needs.  ``cell`` numbers at most 2^23 pairs,
    however much text is read, so few tasks hold them all."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CONTEXTS * CLASSES, dtype=np.int32)
        for batch in batches:
            for _, group in chunks(encoded(batch.column(0))):
                tokens = tokenise(group)
                np.add.at(counts, contexts(*histories(tokens)) * CLASSES + shared.value.classes(tokens.key), 1)
        for i, some in enumerate(np.split(counts, CELL_RANGES)):
            if some.any():
                row = pa.compress(some.tobytes(), codec="zstd", asbytes=True)
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([row])], ["range", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(CONTEXTS * CLASSES // CELL_RANGES, dtype=np.int64)
        for row in rows["counts"]:
            total += np.frombuffer(pa.decompress(row.as_buffer(), 4 * len(total), codec="zstd"), dtype=np.int32)
        seen = np.flatnonzero(total)
        return pa.table({"cell": seen + rows["range"][0].as_py() * len(total), "n": total[seen]})

    return texts.mapInArrow(task, "range int, counts binary").groupBy("range").applyInArrow(add, "cell long, n long")


def gradient(cells: np.ndarray, n: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Observed and expected counts of every class for every feature."""
    sums = np.zeros((2, FEATURES, CLASSES), dtype=np.float32)
    context, at = np.unique(cells // CLASSES, return_inverse=True)
    total = np.bincount(at, n, len(context))
    expected = class_probabilities(weights, prior, context) * total[:, None]
    for feature in features(context):
        np.add.at(sums[0], (feature[at], cells % CLASSES), n)
        order = np.argsort(feature, kind="stable")
        first = np.flatnonzero(np.diff(feature[order], prepend=-1))
        if len(first):
            sums[1][feature[order][first]] += np.add.reduceat(expected[order], first, axis=0)
    return sums


def train(counts: DataFrame, prior: np.ndarray, updates: int, rate: float = 0.6, prior_count: float = PRIOR_COUNT) -> np.ndarray:
    """Fit the class weights by distributed gradient updates.

    In each update, every task adds up the gradient of its contexts; the sums
    meet in a tree, and the driver receives one array of fixed size.  The step
    of a weight is its gradient over the logarithmic mean of the observed and
    the expected count, which is the logarithm of their ratio;
    ``prior_count`` imagined tokens per feature, spread like all tokens, hold
    back the weights of features that were rarely seen.
    """
    weights = np.zeros((FEATURES, CLASSES), dtype=np.float32)
    for _ in range(updates):

        def task(batches: Iterable[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
            if held:
                cells, n = (np.concatenate(x) for x in zip(*held))
                yield pa.record_batch([pa.array([gradient(cells, n, weights, prior).tobytes()], pa.binary())], ["sums"])

        arrays = counts.mapInArrow(task, "sums binary").rdd.map(lambda r: np.frombuffer(r[0], dtype=np.float32))
        nothing = np.zeros(2 * FEATURES * CLASSES, dtype=np.float32)
        observed, expected = arrays.treeAggregate(nothing, np.add, np.add).reshape(2, FEATURES, CLASSES)
        alone = prior * np.exp(weights)
        alone *= prior_count / alone.sum(axis=1, keepdims=True)
        weights = weights + rate * np.log((observed + prior_count * prior) / (expected + alone)).astype(np.float32)
    return weights


def gram_ratios(
    vocabulary: Vocabulary, weights: np.ndarray, unseen: np.ndarray, context: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier each context makes a class, and an unseen word, which
    may belong to any of the shape classes."""
    seen = np.zeros(CONTEXTS, dtype=bool)
    seen[context] = True
    distinct, at = np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[context]
    ratio, rare = np.empty((len(distinct), CLASSES)), np.empty(len(distinct))
    for i in range(0, len(distinct), CHUNK_CONTEXTS):
        some = slice(i, i + CHUNK_CONTEXTS)
        ratio[some] = class_probabilities(weights, vocabulary.prior, distinct[some]) / vocabulary.prior
        rare[some] = ratio[some, HEAD:] @ unseen
    return ratio[at, classes], rare[at]


def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them."""
    ordered = np.sort(keys)
    distinct = ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]
    del ordered
    return distinct, pd.Index(distinct).get_indexer(keys)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers of eight bytes, compressed byte position by byte position:
    sorted hashes agree in their first bytes, and most counts are small."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def pack_keys(keys: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted keys: the number of histories, the steps from each to the next, and
    for every key its last byte and whether its history is a new one."""
    history = keys >> np.uint64(8)
    new = np.diff(history, prepend=np.uint64(1 << 63)) != 0
    ends = np.concatenate([keys.astype(np.uint8), new.view(np.uint8)])
    return int(new.sum()), pack(np.diff(history[new], prepend=np.uint64(0))), pa.compress(ends.tobytes(), codec="zstd", asbytes=True)


def unpack_keys(histories: int, packed: bytes, ends: bytes, size: int) -> np.ndarray:
    last, new = np.frombuffer(pa.decompress(ends, 2 * size, codec="zstd"), dtype=np.uint8).reshape(2, size)
    history = np.cumsum(unpack(packed, histories).view(np.uint64))
    return history[np.cumsum(new, dtype=np.int64) - 1] << np.uint64(8) | last


def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, and add its size in bytes."""
    for batch in filter(len, batches):
        size, packed = zip(*((len(t), pa.compress(t, codec="zstd", asbytes=True)) for t in encoded(batch["text"])))
        columns = [batch["doc_id"], batch["held_out"], batch["part"], pa.array(size, pa.int32()), pa.array(packed, pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "held_out", "part", "size", "packed"])


def unpack_texts(docs: pa.Table) -> Iterator[bytes]:
    for size, packed in zip(docs["size"], docs["packed"]):
        yield pa.decompress(packed.as_buffer(), size.as_py(), codec="zstd", asbytes=True)


@dataclass
class Lookups:
    """Tokens of some documents and the keys of the counts that their scores need.

    ``rest`` tells the words whose counts are not in the vocabulary.  ``keys``
    has, one after the other, every token's class after the word before last,
    after the last word and after both; the words of ``rest``; and in held-out
    texts what each of these adds after the same three histories if no training
    text has it."""

    doc: np.ndarray
    context: np.ndarray
    classes: np.ndarray
    base: np.ndarray
    rest: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, vocabulary: Vocabulary) -> "Lookups":
        """Training texts have no unseen words, so only held-out ones ask for them."""
        held_out, tokens_of, keys_of = docs["held_out"][0].as_py(), [], []
        for first, texts in chunks(unpack_texts(docs)):
            tokens = tokenise(texts)
            key, (one, two) = tokens.key, histories(tokens)
            slot = (key >> np.uint64(4)) & np.uint64((1 << SLOTS_LOG2) - 1)
            rest = vocabulary.slot_keys[slot] != key
            classes = vocabulary.classes(key)
            past = [history_keys(two) | AFTER_TWO, history_keys(one) | AFTER_ONE, history_keys(one, two) | AFTER_BOTH]
            unseen = [p[rest] | np.uint64(CLASSES) for p in past] if held_out else []
            keys_of.append([*(p | classes.astype(np.uint64) for p in past), history_keys(key[rest]) | WORD, *unseen])
            small = (first + tokens.doc).astype(np.int32), contexts(one, two).astype(np.int32), classes.astype(np.int8)
            tokens_of.append((*small, vocabulary.slot_counts[slot], rest))
        keys = np.concatenate([k for kind in zip(*keys_of) for k in kind])
        return cls(*(np.concatenate(x) for x in zip(*tokens_of)), keys)


COUNTS = "part long, shard int, size int, histories int, keys binary, ends binary, n binary"
ANSWERS = "part long, shard int, size int, own binary, total binary, new binary"


def table_of(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def count_histories(parts: DataFrame, vocabulary: Vocabulary, shards: int) -> DataFrame:
    """The distinct keys of each part's documents with their counts in training
    texts, in one row per range of keys (``shard``)."""
    shared = parts.sparkSession.sparkContext.broadcast(vocabulary)

    def task(docs: pa.Table) -> pa.Table:
        keys, n = np.unique(Lookups.of(docs, shared.value).keys, return_counts=True)
        if docs["held_out"][0].as_py():
            n[:] = 0
        shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        cuts = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
        part = docs["part"][0].as_py()
        ranges = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return table_of(COUNTS, [(part, i, b - a, *pack_keys(keys[a:b]), pack(n[a:b])) for i, a, b in ranges])

    return parts.groupBy("part").applyInArrow(task, COUNTS)


def add_counts(counts: DataFrame, vocabulary: Vocabulary, unseen: np.ndarray) -> DataFrame:
    """For every key of every part, in the same order: its count in all parts
    (``own``) and that of its history with any class (``total``).

    The count of an unseen word after a history is that of the classes seen
    there, by their shares of the unseen words (``new``, only for such keys)."""
    shares = np.zeros(1 << CLASS_BITS)
    shares[HEAD:CLASSES] = unseen / vocabulary.prior[HEAD:]

    def task(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        keys = np.concatenate([unpack_keys(r["histories"], r["keys"], r["ends"], r["size"]) for r in rows])
        n = np.concatenate([unpack(r["n"], r["size"]) for r in rows])
        distinct, at = places(keys)
        own = np.bincount(at, n).astype(np.int64)
        first = np.flatnonzero(np.diff(distinct >> np.uint64(CLASS_BITS), prepend=np.uint64(1 << 63)))
        classes = (distinct & np.uint64((1 << CLASS_BITS) - 1)).astype(np.int64)
        width = np.diff(first, append=len(distinct))
        total = np.repeat(np.add.reduceat(own, first), width)
        new = np.repeat(np.add.reduceat(own * shares[classes], first), width)
        answers, end = [], 0
        for r in rows:
            end += r["size"]
            i = at[end - r["size"] : end]
            rare = new[i[classes[i] == CLASSES]]
            answers.append((r["part"], r["shard"], r["size"], pack(own[i]), pack(total[i]), rare.tobytes()))
        return table_of(ANSWERS, answers)

    return counts.groupBy("shard").applyInArrow(task, ANSWERS)


SCORED = "doc_id {id}, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def add_scores(parts: DataFrame, answers: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, unseen: np.ndarray) -> DataFrame:
    """Both scores of every document, from the answers to its part's keys.

    The hashed model's distribution smooths the counts after the word before
    last, theirs smooths those after the last word, and theirs those after both
    words.  Each is a distribution over the classes."""
    shared = parts.sparkSession.sparkContext.broadcast((vocabulary, weights, unseen))

    def task(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = shared.value[0]
        found = Lookups.of(docs, words)
        ratio, rare = gram_ratios(*shared.value, found.context, found.classes)
        # The answers follow the order of the distinct keys.
        distinct, at = places(found.keys)
        past, rest, new = np.split(at, np.cumsum([3 * len(found.doc), found.rest.sum()]))
        rows = answers.sort_by("shard").to_pylist()
        own, total = (np.concatenate([unpack(r[c], r["size"]) for r in rows]).astype(float) for c in ("own", "total"))
        own[distinct & np.uint64((1 << CLASS_BITS) - 1) == CLASSES] = np.frombuffer(b"".join(r["new"] for r in rows))
        count = found.base
        count[found.rest] = own[rest]
        prior = words.prior[found.classes]
        for i in past.reshape(3, -1):
            ratio = (own[i] / prior + PRIOR_COUNT * ratio) / (total[i] + PRIOR_COUNT)
        if new.size:
            rare = rare[found.rest]
            for i in new.reshape(3, -1):
                rare = (own[i] + PRIOR_COUNT * rare) / (total[i] + PRIOR_COUNT)
            ratio[found.rest] = np.where(own[rest] > 0, ratio[found.rest], rare)
        base = np.bincount(found.doc, np.log10((count + ADDED) / words.total))
        columns = [docs["doc_id"], docs["held_out"], np.bincount(found.doc), np.bincount(found.doc[count > 0], minlength=len(docs))]
        return pa.table([*columns, base, base + np.bincount(found.doc, np.log10(ratio))], [c.split()[0] for c in SCORED.split(", ")])

    kind = parts.schema["doc_id"].dataType.simpleString()
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(task, SCORED.format(id=kind))


def score_documents(docs: DataFrame, updates: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document under a model of nine tenths of them.

    A document is held out of training if the CRC-32 of its id is divisible by
    ten.  The base score is that of a unigram model with 0.1 added to each
    count.  The maximum-entropy model first predicts a token's class from the
    words before it, by a softmax over the classes that smooths the counts of
    classes after the same words, and then the token within its class, in proportion to the smoothed counts; the chance of an unseen
    word is shared among the classes by their words seen once.  Both are
    distributions over the same vocabulary.

    Null texts are empty: one end token.  A null id counts as empty text.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score (both log10).
    """
    crc = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary"))
    ready = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), crc.alias("crc"))
    ready = ready.withColumn("held_out", F.col("crc") % 10 == 0)
    training = ready.where("not held_out")
    counts = word_counts(training.select("text")).persist(StorageLevel.MEMORY_AND_DISK)
    vocabulary, unseen, train_tokens = learn_vocabulary(counts)
    counts.unpersist()
    cells = context_counts(training.select("text"), vocabulary).coalesce(4).persist(StorageLevel.MEMORY_AND_DISK)
    weights = train(cells, vocabulary.prior, updates)
    cells.unpersist()

    # A part holds the same documents whenever it is read, so answers need no keys.
    n_parts = 1 + train_tokens // PART_TOKENS
    place = F.xxhash64("doc_id", "text")
    part = F.when(F.col("held_out"), -1 - F.pmod(place, F.lit(1 + n_parts // 9))).otherwise(F.pmod(place, F.lit(n_parts)))
    kind = ready.schema["doc_id"].dataType.simpleString()
    parts = ready.select("doc_id", "text", "held_out", part.alias("part")).mapInArrow(
        pack_texts, f"doc_id {kind}, held_out boolean, part long, size int, packed binary"
    )
    answers = add_counts(count_histories(parts, vocabulary, n_parts), vocabulary, unseen)
    scored = add_scores(parts, answers, vocabulary, weights, unseen)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
