"""Text search in one column at a time, over a table stored in blocks.

Each block of rows has an index of the short character sequences in its text
columns.  A search first asks the index which blocks hold all sequences of its
terms, and reads only the folders of those blocks; the rows there are then
compared with the terms themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotolake.operators.filters import contains_text

#: Characters in the longest indexed sequences; shorter terms are found by shorter ones.
LONGEST = 3


def in_blocks(rows: DataFrame, *clustered_by: str) -> DataFrame:
    """``rows`` with the number of their ``block``; near values of ``clustered_by`` share blocks.

    Write the result partitioned by ``block``, and build the index from what was written.
    """
    return rows.repartitionByRange(*clustered_by).withColumn("block", F.spark_partition_id())


def block_index(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Which character sequences (``part``) each block's values of a ``field`` hold, in small letters."""
    values = rows.select("block", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.lower(c).alias("value")) for c in columns])).alias("v")) \
        .select("block", "v.*").where("value <> ''").distinct()
    parts = F.flatten(F.array(*[_sequences("value", size) for size in range(1, LONGEST + 1)]))
    return values.select("field", "block", F.explode(F.array_distinct(parts)).alias("part")).distinct() \
        .repartitionByRange("field", "part").sortWithinPartitions("field", "part")


def _sequences(column: str, size: int) -> Column:
    last = F.greatest(F.char_length(column) - size + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(F.col(column), at, F.lit(size)))


def search_columns(rows: DataFrame, index: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Rows in which every column contains its own term, ignoring case; an empty term lets all rows pass.

    ``rows`` and ``index`` are read from what was stored.
    """
    found = rows
    for column, term in terms.items():
        if not term:
            continue
        term = term.lower()
        size = min(LONGEST, len(term))
        parts = {term[i:i + size] for i in range(len(term) - size + 1)}
        # One row for each block of the stored table at most.
        blocks = index.where((F.col("field") == column) & F.col("part").isin(sorted(parts))) \
            .groupBy("block").agg(F.count_distinct("part").alias("parts")).where(F.col("parts") == len(parts))
        found = found.join(F.broadcast(blocks.select("block")), "block", "left_semi").where(contains_text(column, term))
    return found.drop("block")
