"""Periodic runs, importance resampling and toxicity against brute force on small made-up texts."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from faultline.llm import periodic_runs, resampling, toxicity


def all_runs(words):
    """Every stretch of one period, tried at each distance: (start, length, period)."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts(n, seed):
    """Texts of few or many different words, most with one or two planted repetitions."""
    draw = np.random.default_rng(seed)
    for i in range(n):
        words = [f"w{w}" for w in draw.integers(0, 3 if i % 3 else 500, draw.integers(0, 500))]
        for _ in range(i % 3 if words else 0):
            first, last = sorted(draw.integers(0, len(words) + 1, 2))
            period = 1 + draw.integers(0, (last - first) // 4 + 1)
            for k in range(first, last):
                words[k] = words[first + (k - first) % period]
        yield words


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_runs_equal_brute_force(spark):
    texts = [" \n".join(words) for words in made_up_texts(120, 5)] + [None, "", " \t", "x " * 5, "x\x0bx " * 3, "é " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b " * 9, 2)], "doc_id long, text string, n_runs int")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, with_text=True).collect()}
    assert len(found) == len(texts) + 1 and found[None].period == 2
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        over = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in over)
        row = found[i]
        assert row.n_runs == len(runs) and row.runs_sha256 == digest("".join(f"{a},{b},{c}\n" for a, b, c in runs))
        assert row.collapsed == left and row.collapsed_sha256 == digest(left)
        if runs:
            start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (start, length, period, 1000 * length // period)
        else:
            assert row.start is row.length is row.period is row.exponent_milli is None
    assert found[len(texts) - 1].collapsed == "é"


def test_runs_of_texts_searched_together_stay_apart():
    """Made-up texts that would form one run if they followed each other."""
    assert [row[0] for row in periodic_runs.runs_of_texts([[b"a"] * 4, [b"a"] * 4, [b"b"] * 6, []])] == [0, 0, 1, 0]


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_resampling_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    words = np.array(["The", "quick", "été", "x" * 70, "9", "über-all", "FOX", "a\x00b", "Ünder"] + [f"w{i}" for i in range(60)])
    rows = [(i, " ".join(draw.choice(words, draw.integers(0, 60))), 1) for i in range(400)]
    rows += [(1000, None, 1), (1001, "", 1)] + [(2000 + i, "same text " * 20, 1) for i in range(60)]
    target = [" ".join(draw.choice(words[:20], 30)) for _ in range(20)]
    found = resampling.resample(
        spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    seen = {i: features(t) for i, t, _ in rows}
    here = np.bincount([b for _, bs in seen.values() for b in bs], minlength=10_000)
    there = np.bincount([b for t in target for b in features(t)[1]], minlength=10_000)
    share = (there + 1) * (here.sum() + 10_000) / ((here + 1) * (there.sum() + 10_000))
    want = {}
    for i, (n, buckets) in seen.items():
        luck = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(math.floor(1000 * math.log(share[b])) for b in buckets)
        want[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((luck + 0.5) / 2**32))))
    able = sorted((i for i in want if seen[i][0] >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: at + 1 for at, i in enumerate(able[: 5 * len(able) // 100])}
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert ranks and got == {i: (*want[i], ranks.get(i)) for i in want}


def test_resampling_draws_repeated_rows_one_by_one(spark):
    docs = spark.createDataFrame([(i, "some text " * 10) for i in [7, None] * 100], "doc_id long, text string")
    found = resampling.resample(docs, docs.limit(0)).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 11))
    assert resampling.resample(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("k", [1, 2, 37, 299, 300])
def test_quickselect(spark, k):
    """Made-up keys with many equal first parts and a null."""
    keys = [(i % 7, None if i == 3 else i) for i in range(300)]
    rows = spark.createDataFrame(keys, "a long, b long").repartition(4).cache()
    found = rows.select(resampling.select_kth(rows, ["a", "b"], k, pivots=3).alias("key")).first().key
    assert tuple(found) == sorted(keys, key=lambda key: (key[0], -1 if key[1] is None else key[1]))[k - 1]


def rude_texts(n):
    """Made-up texts: toxic only where an insult meets the name of a group."""
    draw = np.random.default_rng(4)
    for i in range(n):
        words = list(draw.choice([f"w{k}" for k in range(300)], 40))
        words[5] = "Insult" if i % 4 in (1, 3) else words[5]
        words[30] = "groupname" if i % 4 in (2, 3) else words[30]
        yield i, " ".join(words), int(i % 4 == 3)


def test_toxicity_needs_both_words(spark):
    rows = list(rude_texts(2000))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(5000, None, 0.5), (None, "w1", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).toPandas()
    assert len(found) == 2002 and found["score"].between(0, 1).all()
    known = found.dropna(subset="doc_id").set_index("doc_id").drop(5000)
    assert all(bool(h) == (zlib.crc32(str(int(i)).encode()) % 4 == 2) for i, h in known["held_out"].items())
    unseen = known[known["held_out"]]
    assert ((unseen.index % 4 == 3) == (unseen["predicted"] == 1)).mean() > 0.99
    assert ((found["score"] >= 0.3) == (found["predicted"] == 1)).all()


def test_toxicity_finds_stems(spark):
    """Made-up insults that share only their beginning, each seen once."""
    rows = [(i, "calm words " * 9 + (f"scumbl{i}" if i % 5 == 0 else f"gentl{i}"), int(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    unseen = toxicity.score_toxicity(docs, docs).where("held_out").collect()
    assert all((r.doc_id % 5 == 0) == bool(r.predicted) for r in unseen)


def test_toxicity_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(20)], "doc_id long, text string")
    for toxic, low, high in ((None, 0, 0.3), (0, 0, 0.05), (1, 0.9, 1)):
        labels = docs.selectExpr("doc_id", f"cast({'null' if toxic is None else toxic} as int) as toxic")
        scores = [r.score for r in toxicity.score_toxicity(docs, labels).collect()]
        assert low <= min(scores) == max(scores) < high
