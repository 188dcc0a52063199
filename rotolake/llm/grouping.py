"""Give every row the values of its group, also where one group holds much of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of the rows is hot; there are at most 1 / share of them.
HOT_SHARE = 0.001


def with_group_values(rows: DataFrame, key: str, values: dict[str, Column], total: int,
                      elsewhere: Column) -> DataFrame:
    """``rows`` with aggregate ``values`` of all rows that share ``key``.

    Values are pre-aggregated before the shuffle.  Hot groups, at most a
    thousand by their definition, are sent to every task; their rows then take
    a key of their own (``elsewhere``, evaluated per row) in the join that
    serves all other groups, so they spread over all tasks.
    """
    groups = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_group_rows"),
                                   *[v.alias(f"_{n}") for n, v in values.items()])
    limit = max(1000, int(total * HOT_SHARE))
    packed = F.struct(*[F.col(f"_{n}").alias(n) for n in values]).alias("_values")
    hot = groups.where(F.col("_group_rows") > limit).select(F.col(key).alias("_key"), packed)
    cold = groups.where(F.col("_group_rows") <= limit).select(F.col(key).alias("_own"), packed)
    marked = rows.join(F.broadcast(hot.withColumnRenamed("_values", "_hot")), F.col(key) == F.col("_key"), "left") \
        .withColumn("_own_key", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(elsewhere))
    joined = marked.join(cold, F.col("_own_key") == F.col("_own"), "left")
    return joined.select(*rows.columns, *[
        F.when(F.col("_hot").isNull(), F.col("_values")[n]).otherwise(F.col("_hot")[n]).alias(n) for n in values])
