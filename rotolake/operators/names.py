"""Pairs of names that differ by a few letters, found without comparing all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def close_names(wanted: DataFrame, known: DataFrame, name: str, edits: int = 2) -> DataFrame:
    """Pairs ``wanted_name, known_name`` at most ``edits`` changed letters apart, with their ``distance``.

    Each known name is cut into one piece more than there may be changes, so at
    least one piece stands unchanged in every close name, moved by ``edits``
    places at most.  Names meet in an equi-join on such pieces and are then
    compared letter by letter.  Null names match nothing.
    """
    def cut(length: Column, piece: Column) -> Column:
        return F.floor(length * piece / (edits + 1)).cast("int")

    def pieces(names: DataFrame) -> DataFrame:
        return names.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")) \
            .select("*", cut(F.col("length"), F.col("piece")).alias("start"),
                    (cut(F.col("length"), F.col("piece") + 1) - cut(F.col("length"), F.col("piece"))).alias("size"))

    def distinct(names: DataFrame, as_name: str) -> DataFrame:
        return names.select(F.col(name).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()

    index = pieces(distinct(known, "known_name").withColumn("length", F.length("known_name"))) \
        .select("known_name", "length", "piece", F.expr("substr(known_name, start + 1, size)").alias("letters"))
    size = F.length("wanted_name")
    probes = pieces(distinct(wanted, "wanted_name").select(
        "wanted_name", F.explode(F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)).alias("length"))) \
        .select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("moved")) \
        .where((F.col("start") + F.col("moved") >= 0) & (F.col("start") + F.col("moved") + F.col("size") <= size)) \
        .select("wanted_name", "length", "piece", F.expr("substr(wanted_name, start + moved + 1, size)").alias("letters"))
    return probes.distinct().join(index, ["length", "piece", "letters"]).select("wanted_name", "known_name").distinct() \
        .withColumn("distance", F.levenshtein("wanted_name", "known_name", edits)).where("distance >= 0")
