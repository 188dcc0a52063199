"""The corpus pipeline on small documents made up for this test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from rotolake.llm import jobs, languages
from tests.llm.test_corpus_operators import prose


def test_each_stage_takes_effect(spark, tmp_path):
    passage = prose(30, 50)
    rows = [(i, prose(80, 100 + i), "xx", 1) for i in range(12)]
    rows += [(20, rows[0][1], "xx", 1), (21, rows[1][1] + " more", "xx", 1), (22, "123 !", None, 1),
             (23, prose(40, 60) + " " + passage, "xx", 1), (24, rows[2][1], "xx", 1), (24, rows[2][1], "xx", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, _key int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert 22 not in left[0] and len(left[0]) == len(rows) - 1
    assert left[1] == [1, *range(3, 12), 20, 21, 23, 24]
    assert left[2] == [1, *range(3, 12), 20, 23, 24]
    assert left[3] == [1, *range(3, 12), 20, 24]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == left[3]


def test_documents_in_a_language_that_no_label_names_go(spark):
    draw = random.Random(6)
    parts = {"xx": ["ka", "ki", "tok", "ku"], "yy": ["ßa", "mel", "oun", "ra"], None: ["vy", "zhi", "wup", "jeg"]}
    for known in (["xx"], ["xx", "yy"]):
        rows = [(i, " ".join("".join(draw.choice(parts[k]) for _ in range(draw.randint(1, 3))) for _ in range(80)), k)
                for i, k in enumerate([*known * 40, *[None] * 10])]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        left = corpus_pipeline.known_language(spark, docs, "").collect()
        assert sorted(r.doc_id for r in left) == [i for i, _, k in rows if k]


def test_every_labelled_document_counts_for_what_is_foreign(spark):
    """Of many made-up documents, one alone has new words; wherever it stands, it raises the limit."""
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice(["ka", "ki", "tok", "ku"]) for _ in range(60)), "xx") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs, ~jobs.held_out())
    for new in [r.doc_id for r in docs.where(jobs.held_out()).orderBy("doc_id").collect()][::60]:
        odd = docs.withColumn("text", F.when(F.col("doc_id") == new, "vyzh wupjeg zhivy jegwup " * 15).otherwise(F.col("text")))
        assert languages.foreign_from(odd, jobs.held_out(), model) > 0.05


def test_a_corpus_without_labels_stays_whole(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]
