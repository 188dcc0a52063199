"""Aggregates with the league reports' null rule, and reshaping helpers.

Report totals follow one rule: a single missing addend makes the total
missing (a team with an unknown stat has an unknown total), unless the caller
asks to skip nulls.  The guard is a count comparison inside the same hash
aggregate, so it keeps Spark's map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c: Column | str) -> Column:
    """Aggregate predicate: true when no row of the group has a null ``c``."""
    return F.count(_col(c)) == F.count(F.lit(1))


def strict(agg: Callable[[Column], Column], c: Column | str, skip_nulls: bool = False) -> Column:
    """``agg(c)`` for the group, or null when any row's ``c`` is null.

    ``skip_nulls=True`` gives Spark's usual aggregate, which ignores nulls.
    """
    return agg(_col(c)) if skip_nulls else F.when(all_present(c), agg(_col(c)))


def strict_sum(c: Column | str, skip_nulls: bool = False) -> Column:
    return strict(F.sum, c, skip_nulls)


def strict_min(c: Column | str, skip_nulls: bool = False) -> Column:
    return strict(F.min, c, skip_nulls)


def strict_max(c: Column | str, skip_nulls: bool = False) -> Column:
    return strict(F.max, c, skip_nulls)


def strict_avg(c: Column | str, skip_nulls: bool = False) -> Column:
    return strict(F.avg, c, skip_nulls)


def exact_sum(c: Column | str, precision: int = 28, scale: int = 12) -> Column:
    """Null-guarded sum accumulated as a decimal (exact for forecast counts).

    Forecast counts carry one decimal.  Summed as doubles, the result depends
    on the order rows arrive in, and a total such as 12.5 can come out as
    12.499999 or 12.500001, which half-even rounding then sends to different
    integers.  Decimal accumulation gives the same total on any partitioning.
    """
    return strict_sum(_col(c).cast(f"decimal({precision},{scale})"))


def conditional_sum(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows meeting ``cond`` (a never-null predicate); guarded."""
    return strict_sum(F.when(cond, _col(value)).otherwise(
        F.when(_col(value).isNotNull(), F.lit(0))))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count_if(cond)


def pivot_wider(df: DataFrame, ids: Sequence[str], names_from: str, values_from: str,
                values: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide with one column per listed name value; gaps are null.

    Values not in ``values`` are ignored.  Two rows for one cell are an error,
    raised while the job runs, never silently resolved.
    """
    names = list(names or values)
    cell = F.when(F.count(F.lit(1)) > 1, F.raise_error(
        F.lit(f"pivot_wider: two rows for one cell of {values_from}"))) \
        .otherwise(F.first(values_from))
    wide = df.groupBy(*ids).pivot(names_from, list(values)).agg(cell)
    return wide.toDF(*ids, *names)


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean across columns of one row; null when any of them is null."""
    cols = [_col(c) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / float(len(cols))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)) \
        .where(F.col(count_col) > 1)


def grand_summary_row(df: DataFrame, group_cols: Sequence[str], blank_cols: Sequence[str],
                      mean_cols: Sequence[str]) -> DataFrame:
    """Append, per ``group_cols``, a row with ``blank_cols`` null and the plain mean of ``mean_cols``.

    The mean is unweighted over the rows (one per season, say), not a total
    ratio; a single null among them makes the mean null.
    """
    summary = df.groupBy(*group_cols).agg(*[strict_avg(c).alias(c) for c in mean_cols])
    for c in blank_cols:
        summary = summary.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    return df.unionByName(summary.select(*df.columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   descending: bool = True, also: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order_by`` values.

    ``also`` adds columns aggregated over all rows of the key.

    Implemented as ``max(struct(order_by..., rest...))`` per key rather than a
    window: the reduction is combined map-side before the shuffle, exact
    repeated rows collapse on the way, and a hot key (one league holding a
    third of the rows) never sends all its rows to one task.  Equal
    ``order_by`` values between different rows resolve to the larger row.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    agg = F.max if descending else F.min
    also = also or {}
    picked = df.groupBy(*keys).agg(agg(F.struct(*order_by, *rest)).alias("_pick"),
                                   *[value.alias(name) for name, value in also.items()])
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order_by, *rest]], *also) \
        .select(*df.columns, *also)
