"""Exact duplicates by deterministic naming of text blocks.

A text is cut into blocks of a fixed size.  Equal blocks get one integer name,
then adjacent names are paired and equal pairs get one name again, until each
text has a single name.  Names are handed out by comparing the blocks and
pairs themselves, so two texts share a name exactly if they are equal: there
are no hash collisions to check for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotolake.llm.grouping import with_group_values
from rotolake.session import checkpoint_root

BLOCK_BYTES = 4096
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z made small and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def exact_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Groups of equal texts, one row per row of ``docs``.

    Returns the id, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.  Null and empty texts
    are equal to each other.  A null id is smaller than any other; of rows with
    the same id and text exactly one is kept.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    count = F.greatest(F.ceil(F.octet_length(F.coalesce(F.col(text), F.lit(""))) / BLOCK_BYTES), F.lit(1))
    total, most = docs.select(count.alias("n")).agg(F.sum("n"), F.max("n")).first()
    names = _block_names(docs, text, id_column, total or 0)
    finished = [names.where("blocks = 1").withColumn("level", F.lit(0))]
    level = 0
    while most and most > 1:
        level, most = level + 1, (most + 1) // 2
        names = _pair_names(names.where("blocks > 1"), total)
        finished.append(names.where("blocks = 1").withColumn("level", F.lit(level)))
    whole = finished[0]
    for more in finished[1:]:
        whole = whole.unionByName(more)
    whole = whole.select("id", "row", "sha", F.struct("level", "name").alias("identity"))
    grouped = with_group_values(
        whole, "identity", {"last": F.max(F.struct("id", "row")), "size": F.count(F.lit(1))}, total or 0,
        F.struct(F.lit(-1).alias("level"), F.col("row").alias("name")))
    return grouped.select(
        F.col("id").alias(id_column), F.col("last")["id"].alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("last")["row"]).alias("kept"), F.col("sha").alias("text_sha256"))


def _block_names(docs: DataFrame, text: str, id_column: str, total: int) -> DataFrame:
    """One row per block: its document's row, id and hash, its place, and its name.

    A name is the smallest number among the equal blocks, each block having a
    number of its own.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        normalised(F.col(text)).alias("text"))
    data = texts.select("row", "id", F.sha2("text", 256).alias("sha"), F.col("text").cast("binary").alias("data"))
    blocks = F.greatest(F.ceil(F.octet_length("data") / BLOCK_BYTES), F.lit(1)).cast("int")
    placed = data.select("row", "id", "sha", "data", blocks.alias("blocks"),
                         F.explode(F.sequence(F.lit(0), blocks - 1)).alias("place"))
    cut = placed.select(
        "row", "id", F.when(F.col("place") == 0, F.col("sha")).alias("sha"), "blocks", "place",
        F.substring("data", F.col("place") * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)).alias("block"),
        F.monotonically_increasing_id().alias("number"))
    named = with_group_values(cut, "block", {"name": F.min("number")}, total,
                              F.col("number").cast("string").cast("binary"))
    return named.drop("block").checkpoint()


def _pair_names(names: DataFrame, total: int) -> DataFrame:
    """Names of adjacent pairs; the last name of an odd row is paired with nothing."""
    second = F.col("place") % 2 == 1
    pairs = names.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("half")).agg(
        F.max("id").alias("id"), F.max("sha").alias("sha"), F.max("blocks").alias("blocks"),
        F.max(F.when(~second, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("right"),
        F.max(F.when(~second, F.col("number"))).alias("number"))
    pairs = pairs.select("row", "id", "sha", F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"),
                         F.col("half").alias("place"), "number", F.struct("left", "right").alias("pair"))
    apart = F.struct((-2 - F.col("number")).alias("left"), F.lit(-2).cast("long").alias("right"))
    return with_group_values(pairs, "pair", {"name": F.min("number")}, total, apart).drop("pair").checkpoint()
