"""Near-duplicate groups by SimHash, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.session import cut_lineage

BITS = 64
LOW_BITS = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set (bit 0 first).

    Eight bits are counted at once, each in a byte of its own, over runs of
    255 hashes, the most that a byte can count.
    """
    counts = np.zeros((8, 8), dtype=np.int64)
    starts, native = np.arange(0, len(hashes), 255), hashes.astype(np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((native >> np.uint64(shift)) & LOW_BITS, starts)
        counts[:, shift] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(-1)


def simhash(text: str | None, shingle: int = 3) -> int:
    """A bit is 1 if more than half of the shingle hashes have it set.

    Words are runs of anything but ASCII white space, A-Z in lower case;
    repeated shingles count each time.  A text with fewer words is one
    shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    stops = ends[size - 1 :].tolist()
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], 42) for i, j in zip(starts, stops)]), dtype=">u8")
    set_bits = 2 * bit_counts(hashes) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(task, f"doc_id {kind}, fingerprint long")


def within_radius(planes: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int, block: int = 1 << 15) -> np.ndarray:
    """Which pairs of rows differ in at most ``radius`` bits.

    ``planes`` holds one row per bit position.  Pairs lie side by side in
    64-bit words; a plane's differences are added to all pairs of a block at
    once by a counter whose digits are bit planes too, carry by carry.  A
    block is abandoned as soon as every pair in it is over the radius.
    """
    digits = (radius + 1).bit_length()
    found = np.zeros(len(left), dtype=bool)
    for at in range(0, len(left), block):
        a, b = left[at : at + block], right[at : at + block]
        counter = [np.zeros(-(-len(a) // 8), dtype=np.uint8) for _ in range(digits)]
        over = np.packbits(np.zeros(len(a), dtype=bool))
        over |= np.packbits(np.arange(8 * len(over)) >= len(a))
        for plane in planes:
            carry = np.packbits(plane[a] != plane[b])
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            over |= carry
            # The counter reaches radius + 1 before anything larger.
            hit = np.full_like(over, 255)
            for d in range(digits):
                hit &= counter[d] if (radius + 1) >> d & 1 else ~counter[d]
            over |= hit
            if (over == 255).all():
                break
        found[at : at + block] = np.unpackbits(over, count=len(a)) == 0
    return found


def close_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with equal keys (sorted) within the radius.

    Each row is compared with the next one of its key, then with the one after
    that, and so on; memory stays that of the rows."""
    planes = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T.copy()
    rows, lefts, rights, step = np.arange(len(keys)), [], [], 1
    while True:
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            break
        near = rows[within_radius(planes, rows, rows + step, radius)]
        lefts.append(near)
        rights.append(near + step)
        step += 1
    if not lefts:
        return rows, rows
    return np.concatenate(lefts), np.concatenate(rights)


def near_links(distinct: DataFrame, radius: int = 2, blocks: int = 4) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints within ``radius`` bits.

    Of ``blocks`` blocks of bits, ``blocks - radius`` agree in every such
    pair.  So rows meet under each choice of that many blocks, and no link is
    lost.  More blocks give longer keys and smaller groups.  A group holds
    different fingerprints only, eight bytes each, however many documents
    share them.
    """
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keyed = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key"),
    )

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            choice, key, prints = (table[c].to_numpy() for c in ("choice", "key", "fingerprint"))
            new = np.ones(len(key), dtype=bool)
            new[1:] = (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])
            a, b = close_pairs(np.cumsum(new), prints.view(np.uint64), radius)
            return pa.record_batch([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

        for batch in batches:  # sorted, so only the last group can go on in the next batch
            table = pa.Table.from_batches([*held, batch])
            choice, key = table["choice"].to_numpy(), table["key"].to_numpy()
            last = np.flatnonzero((choice != choice[-1]) | (key != key[-1])) if len(key) else np.array([], int)
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield links(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    grouped = keyed.repartition("choice", "key").sortWithinPartitions("choice", "key")
    return grouped.mapInArrow(task, "a long, b long").distinct()


def group_near_copies(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links lead to.  Ids are ordered with null last; rows
    with equal ids are kept.
    """
    prints = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(near_links(distinct.select("fingerprint"), radius))
    member = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select(F.col("fingerprint").alias("_print"), "component_id")
    return prints.join(named, prints["fingerprint"] == named["_print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id of each group.

    All columns stay as they are.  If that id repeats, all its rows stay;
    rows without an id stay too, since nothing tells them apart.
    """
    groups = group_near_copies(docs, shingle, radius, id_col, text_col)
    extra = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_extra_id")).distinct()
    return docs.join(extra, docs[id_col] == extra["_extra_id"], "left_anti")
