"""The corpus operators over a folder of tables, each as a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import secrets as random_source

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolake.llm import (alignment, chat, contamination, counting, exact, languages, near, packing, prefixes, pseudonyms,
                          repeats, secrets, vectors)
from rotolake.sources.tables import table_path

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
KEY_SETTING = "spark.rotolake.pseudonymKey"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: the variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and mail names replaced by linked pseudonyms.

    The key comes from the setting ``spark.rotolake.pseudonymKey``; without it
    each run has a new key, and pseudonyms link documents within the run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or random_source.token_hex(32)
    return pseudonyms.pseudonymised(_table(spark, tables_dir, "documents"), key.encode())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's item."""
    return contamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"))


def dialogue_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dialogue as a training example for every participant."""
    return chat.perspectives(_table(spark, tables_dir, "conversations"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts of the known kinds, and all spans."""
    found = secrets.secret_spans(_table(spark, tables_dir, "documents"))
    kinds = F.col("known")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(F.col("known")), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    kept = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length of each document in bytes and tokens, and whether it exceeds the token limit."""
    counts = counting.token_counts(_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.packed_sequences(_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that a fixed quarter of them never taught."""
    docs = _table(spark, tables_dir, "documents")
    labelled = languages.label_languages(docs, languages.fit(docs, ~held_out()))
    return labelled.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def token_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document into common groups."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER), "rb") as file:
        pieces = file.read()
    found = alignment.aligned(_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, folder), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of conversations; ``ends_sha256`` names the conversations that end at each node.

    It is the hash of their ids in ascending order, joined by commas.
    """
    nodes, ends = prefixes.prefix_tree(turns, conversations)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    digests = ends.groupBy("node").agg(F.sha2(F.concat_ws(",", ids), 256).alias("ends_sha256"))
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each embedding has, and the one that stands for them."""
    return vectors.linked_vectors(_table(spark, tables_dir, "embeddings"))
