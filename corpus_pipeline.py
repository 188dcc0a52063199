"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and works on all documents that the step before it kept; all but the last
return documents with their columns unchanged.  ``run`` writes each step's
result to the session's shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolake.llm import contamination, exact, jobs, languages, near, packing
from rotolake.session import work_dir
from rotolake.sources.tables import table_path

#: A document goes if its most frequent language has a smaller share of its words.
LEAST_LANGUAGE_SHARE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a language the model knows; all of them if no label taught it any."""
    model = languages.fit(docs, ~jobs.held_out())
    if not model.languages:
        return docs
    foreign = F.col("unseen") > languages.foreign_from(docs, jobs.held_out(), model)
    labels = languages.label_languages(_keyed(docs), model)
    return _without(docs, labels.where((F.col("score") < LEAST_LANGUAGE_SHARE) | foreign))


def one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _one_of_each(docs, exact.exact_duplicates(_keyed(docs)).where("kept"))


def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _one_of_each(docs, near.near_duplicates(_keyed(docs)).where("kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _without(docs, contamination.contaminated(_keyed(docs), benchmark))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.packed_sequences(docs, jobs.tokenizer_file(jobs.BYTE_TOKENIZER))


STAGES = [
    ("known_language", known_language),
    ("one_of_equal", one_of_equal),
    ("one_of_similar", one_of_similar),
    ("without_benchmark", without_benchmark),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _key() -> Column:
    """What tells documents apart: their id and text.  Rows that share both are repeats of one document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    name = "_key"
    while name in docs.columns:
        name = "_" + name
    return docs.withColumn(name, _key()), name


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    keyed, name = _with_key(docs)
    return keyed.join(dropped.select(F.col("doc_id").alias(name)), name, "left_anti").select(*docs.columns)


def _one_of_each(docs: DataFrame, kept: DataFrame) -> DataFrame:
    keyed, name = _with_key(docs)
    return keyed.join(kept.select(F.col("doc_id").alias(name)), name, "left_semi") \
        .dropDuplicates([name]).select(*docs.columns)
