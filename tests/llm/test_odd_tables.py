"""Every corpus job on empty tables and on rows with nulls, copies and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultline.llm import queries

#: Names that the operators use inside; input tables may have them too.
CLASHING = "digest run row copies copy size position shard slot kept perplexity score fingerprint ids token host n_words".split()


def documents():
    """Made-up sentences, among them copies, repeated ids, nulls and one long text."""
    words = "the cat sat on a mat while rain fell over quiet fields and nobody came home before night".split()
    rows = [(i, " ".join(words[(i * k) % 17] for k in range(1, 30)), "en", f"s{i % 3}") for i in range(60)]
    rows += rows[:5] + [(3, "another text under a known id", "en", "s0")]
    rows += [(None, "no id", "en", "s1"), (100, None, "en", "s1"), (101, "", None, None), (None, None, None, None)]
    return rows + [(102, "long text " * 100_000, "de", "s2"), (103, "x", "", "")]


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(request.param))
    page = "<nav>Menu</nav><article><p>Text</p></article>"
    tables = {
        "documents": (documents(), "doc_id long, text string, lang string, source string"),
        "labels": ([(i, i % 2, 0) for i in range(60)] + [(0, 0, 0), (None, 1, None), (5, None, 1)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, "the cat sat on a mat"), (1, "the cat sat on a mat"), (None, None)], "item_id long, text string"),
        "pages": ([(1, "http://a.example/1", page), (1, "http://a.example/1", page), (None, None, page), (2, "no address", None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        rows = rows if request.param == "odd" else []
        extra = [F.lit(i).alias(c) for i, c in enumerate(CLASHING)]
        spark.createDataFrame(rows, schema).select("*", *extra).write.parquet(f"{path}/{name}.parquet")
    return path


def test_pages(spark, folder):
    found = [(r.page_id, r.text, r.n_chars) for r in queries.page_texts(spark, folder).collect()]
    assert sorted(found, key=str) in ([], [(1, "Text", 4), (1, "Text", 4), (2, "", 0), (None, "Text", 4)])


def test_pipeline_packs_whole_texts(spark, folder):
    """Each packed document is whole: its pieces follow each other up to its length."""
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "start", "length", "sequence_id", "offset", "ids"} <= set(packed.columns)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("used > 1024 or used != end").count() == 0
    sums = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n"))
    assert sums.where("n % doc_tokens != 0").count() == 0
