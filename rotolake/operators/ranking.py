"""Tie-aware ranks, as rotisserie scoring needs them.

League points are *average* ranks: tied teams share the mean of the places
they occupy (two teams tied for 2nd and 3rd both get 2.5).  Missing values
rank after every present value, one distinct place each, ordered by a tie key
(usually the team name), whichever way the values are ranked.

``average_rank`` works inside a window partition (a league and forecast
source, a season, a valuation response).  ``global_average_rank`` ranks a
whole table without funnelling it through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def average_rank(value: str | Column, partition_by: Sequence[str | Column],
                 tie_by: Sequence[str | Column], descending: bool = False,
                 nulls: str = "last") -> Column:
    """Average rank of ``value`` within ``partition_by``.

    ``descending=True`` gives the largest value rank 1.  With ``nulls="last"``
    a null value takes place ``non-null count + k`` where ``k`` orders the
    null rows by ``tie_by``; with ``nulls="keep"`` it stays null.

    Both windows share one partitioning (one shuffle) and sort twice: by
    value, then by value and tie key.  ``with_average_ranks`` needs one sort
    per rank and is the form the jobs use; this column form suits ad-hoc
    expressions.
    """
    v = F.col(value) if isinstance(value, str) else value
    key = v.desc_nulls_last() if descending else v.asc_nulls_last()
    parts = _cols(partition_by)
    by_value = Window.partitionBy(*parts).orderBy(key)
    by_value_then_tie = Window.partitionBy(*parts).orderBy(
        key, *[c.asc_nulls_last() for c in _cols(tie_by)])
    peers = F.count(F.lit(1)).over(by_value.rangeBetween(0, 0))
    present = F.rank().over(by_value) + (peers - 1) / 2.0
    if nulls == "keep":
        return F.when(v.isNotNull(), present.cast("double"))
    missing = F.row_number().over(by_value_then_tie)
    return F.when(v.isNotNull(), present).otherwise(missing).cast("double")


def _rank_key(value: str, tie_by: Sequence[str | Column], descending: bool) -> Column:
    v = F.col(value)
    return F.struct(v.isNull().alias("missing"), (-v if descending else v).alias("v"),
                    F.when(v.isNull(), F.struct(*_cols(tie_by))).alias("tie"))


def with_average_ranks(df: DataFrame, ranks: Sequence[tuple[str, str, bool]],
                       partition_by: Sequence[str], tie_by: Sequence[str]) -> DataFrame:
    """Add several average-rank columns at once: ``(out_col, value, descending)`` each.

    Same result as ``average_rank`` with one sort per rank instead of two:
    each order is a single materialised key ``(is null, value, tie key if
    null)`` whose peers are exactly the tied present values and the
    individual null rows.  (Null rows with equal tie keys share the mean of
    their places.)  All keys are added in one projection and all ranks in
    another, so the plan stays shallow however many ranks are added, and they
    share one partitioning (a single shuffle).
    """
    keys = {f"_key_{out}": _rank_key(value, tie_by, desc) for out, value, desc in ranks}
    placed = {}
    for out, _, _ in ranks:
        w = Window.partitionBy(*partition_by).orderBy(f"_key_{out}")
        peers = F.count(F.lit(1)).over(w.rangeBetween(0, 0))
        placed[out] = (F.rank().over(w) + (peers - 1) / 2.0).cast("double")
    return df.withColumns(keys).withColumns(placed).drop(*keys)


def with_average_rank(df: DataFrame, out_col: str, value: str,
                      partition_by: Sequence[str], tie_by: Sequence[str],
                      descending: bool = False) -> DataFrame:
    """Add ``out_col``: the average rank of ``value`` (nulls last in ``tie_by`` order)."""
    return with_average_ranks(df, [(out_col, value, descending)], partition_by, tie_by)


def category_points(df: DataFrame, categories: Sequence[tuple[str, bool]],
                    partition_by: Sequence[str], tie_by: Sequence[str],
                    suffix: str = "_points") -> DataFrame:
    """Add ``<cat><suffix>`` ranks for several categories, each with its own direction.

    ``categories`` holds ``(column, descending)`` pairs.  All ranks share one
    partitioning, so there is a single shuffle however many categories there are.
    """
    return with_average_ranks(df, [(f"{name}{suffix}", name, desc) for name, desc in categories],
                              partition_by, tie_by)


def first_row_per_group(df: DataFrame, keys: Sequence[str], ordinal: str) -> DataFrame:
    """Keep each group's row with the smallest ``ordinal`` (input order made explicit).

    An aggregate of ``min(struct(ordinal, *row))`` rather than a window, so the
    reduction is combined map-side and a hot group never lands on one task
    whole.
    """
    others = [c for c in df.columns if c not in keys and c != ordinal]
    picked = df.groupBy(*keys).agg(F.min(F.struct(ordinal, *others)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [ordinal, *others]])


def top_k_by_average_rank(df: DataFrame, value: str, partition_by: Sequence[str],
                          tie_by: Sequence[str], k: int, descending: bool = True,
                          rank_col: str = "value_rank") -> DataFrame:
    """Rows whose average rank is below ``k``; whole tie groups decide together.

    A plain ``rank() < k`` pre-filter keeps every row that could qualify: a
    row's minimum rank never exceeds its average rank, whole tie groups share
    one minimum rank, and null values (all tied after the present ones) are
    kept only when every present value is kept too.  Spark turns that filter
    into a per-partition group limit, so big groups are never fully sorted.
    The exact average rank over the shortlist equals the one over the group.
    """
    v = F.col(value)
    key = v.desc_nulls_last() if descending else v.asc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(key)
    shortlist = df.withColumn("_min_rank", F.rank().over(w)) \
        .where(F.col("_min_rank") < k).drop("_min_rank")
    return shortlist.withColumn(
        rank_col, average_rank(value, partition_by, tie_by, descending)) \
        .where(F.col(rank_col) < k)


def _prefix_positions(keys: DataFrame, order_by: Sequence[str], count_col: str,
                      partitions: int) -> DataFrame:
    """For each distinct sort key, the number of rows ordered strictly before it.

    ``keys`` holds one row per distinct key with its row count.  The keys are
    range-partitioned and counted cumulatively within each range; only the
    per-range totals (``partitions`` rows at most) are combined globally.
    """
    ranged = keys.repartitionByRange(partitions, *order_by) \
        .withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_upto", F.sum(count_col).over(within))
    totals = ranged.groupBy("_part").agg(F.sum(count_col).alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_part", "_offset")
    # At most ``partitions`` rows: a bounded broadcast.
    return ranged.join(F.broadcast(offsets), "_part") \
        .withColumn("_before", F.col("_offset") + F.col("_upto") - F.col(count_col)) \
        .drop("_part", "_offset", "_upto")


def global_average_rank(df: DataFrame, value: str, tie_by: Sequence[str],
                        descending: bool = False, rank_col: str = "value_rank",
                        partitions: int | None = None) -> DataFrame:
    """Average rank of ``value`` over the whole table, nulls last in ``tie_by`` order.

    Rows are first reduced to one row per distinct value (present rows) or per
    tie key (null rows), the reduced keys are range-partitioned and counted
    cumulatively, and the places are joined back.  No step holds the whole
    table in one task.  ``df`` is read twice (to count and to join back);
    callers with an expensive lineage should checkpoint it first.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value)
    ties = [f"_tie{i}" for i in range(len(tie_by))]
    keyed = df.withColumns({
        "_missing": v.isNull().cast("int"),
        "_sort": -v if descending else v,
        **{t: F.when(v.isNull(), F.col(c)) for t, c in zip(ties, tie_by)},
    })
    key_cols = ["_missing", "_sort", *ties]
    # One row per distinct key: small, and read three times below, so it is
    # materialised once instead of recomputed from the input each time.
    counts = keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    places = _prefix_positions(counts, key_cols, "_n", parts)
    joined = keyed.join(places, on=[keyed[c].eqNullSafe(places[c]) for c in key_cols]) \
        .drop(*[places[c] for c in key_cols])
    present = joined.where(F.col("_missing") == 0).withColumn(
        rank_col, F.col("_before") + (F.col("_n") + 1) / 2.0)
    # Null rows sharing one tie key take consecutive places among themselves.
    dup = Window.partitionBy(*ties).orderBy(*ties)
    missing = joined.where(F.col("_missing") == 1).withColumn(
        rank_col, F.col("_before") + F.row_number().over(dup))
    helper = [*key_cols, "_n", "_before"]
    return present.unionByName(missing).withColumn(
        rank_col, F.col(rank_col).cast("double")).drop(*helper)


def rows_at_ranks(df: DataFrame, rank_col: str, ranks: Sequence[float]) -> DataFrame:
    """Rows whose rank is exactly one of ``ranks``; a fractional tie rank never matches."""
    return df.where(F.col(rank_col).isin([float(r) for r in ranks]))


def sorted_page(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                page: int, page_size: int, position_col: str = "page_position") -> DataFrame:
    """One page of rows per group in a fixed order, with their 1-based place.

    ``row_number() <= n`` lets Spark keep only the first rows of each sorted
    partition (a window group limit) instead of sorting every row.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    first, last = page_size * (page - 1) + 1, page_size * page
    return df.withColumn(position_col, F.row_number().over(w)) \
        .where((F.col(position_col) >= first) & (F.col(position_col) <= last))
