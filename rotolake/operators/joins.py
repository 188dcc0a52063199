"""Equi-joins with explicit null-key rules.

The league data links providers by IDs that are often missing.  Matching a
missing ID to every other missing ID multiplies unresolved players and piles
them onto one task, so the lookups here drop null keys on the lookup side
(``nulls never match``).  Where a job does want missing keys to meet (a null
forecast source next to a null forecast source), ``null_safe_left_join`` says
so explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                how: str = "left") -> DataFrame:
    """Join on equal keys where a null key never matches (rows with null keys on
    the right are dropped before the shuffle)."""
    present = right
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return left.join(present, list(keys), how)


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join where null keys match null keys; the key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def join_coalesce(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join that fills the left's gaps in shared columns from the right."""
    shared = [c for c in left.columns if c in right.columns and c not in keys]
    r = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in right.columns
                              if c not in keys])
    joined = lookup_join(left, r, keys)
    for c in shared:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}")))
    extra = [c for c in right.columns if c not in keys and c not in shared]
    return joined.select(*left.columns, *[F.col(f"_r_{c}").alias(c) for c in extra])


def anti_join_values(df: DataFrame, values: DataFrame, key: str, values_key: str | None = None,
                     null_safe: bool = True) -> DataFrame:
    """Rows whose ``key`` is not among ``values`` (a computed one-column table)."""
    vk = values_key or key
    v = values.select(F.col(vk).alias("_v")).distinct()
    cond = df[key].eqNullSafe(v["_v"]) if null_safe else df[key] == v["_v"]
    return df.join(v, cond, "left_anti")


def mark_membership(df: DataFrame, values: DataFrame, key: str, flag: str,
                    values_key: str | None = None) -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` is among ``values``; never multiplies rows."""
    vk = values_key or key
    v = values.select(F.col(vk).alias("_v")).where(F.col("_v").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    return df.join(v, df[key] == v["_v"], "left") \
        .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_v", "_hit")


def union_by_name_checked(*frames: DataFrame) -> DataFrame:
    """Append tables by column name, filling absent columns with null.

    Columns present in several inputs must agree on type: a silent widening
    (text IDs unioned with integer IDs) would change how IDs print.
    """
    types: dict[str, str] = {}
    for df in frames:
        for f in df.schema.fields:
            t = f.dataType.simpleString()
            if types.setdefault(f.name, t) != t:
                raise TypeError(f"union: column {f.name} is {types[f.name]} in one input "
                                f"and {t} in another")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def left_join_suffixed(left: DataFrame, right: DataFrame, keys: Sequence[str],
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on ``keys`` (null keys never match); other shared columns get suffixes."""
    shared = [c for c in left.columns if c in right.columns and c not in keys]
    lx = left.select(*[F.col(c).alias(c + suffixes[0]) if c in shared else F.col(c)
                       for c in left.columns])
    ry = right.select(*[F.col(c).alias(c + suffixes[1]) if c in shared else F.col(c)
                        for c in right.columns])
    return lookup_join(lx, ry, keys)


def left_join_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column the two tables share; null keys match null keys."""
    keys = [c for c in left.columns if c in right.columns]
    if not keys:
        raise ValueError("left_join_natural: the tables share no column")
    return null_safe_left_join(left, right, keys)


def left_join_mapped(left: DataFrame, right: DataFrame, left_key: str,
                     right_key: str) -> DataFrame:
    """Left join where the key has different names; the left name is kept."""
    r = right.where(F.col(right_key).isNotNull()).withColumnRenamed(right_key, "_rk")
    return left.join(r, left[left_key] == r["_rk"], "left").drop("_rk")


def once_per_key(keys: DataFrame, items: DataFrame, within: Sequence[str] = (), columns: int | None = None) -> DataFrame:
    """Every item once per key, for per-league boards that list every ranked player.

    Keys are dealt into the rows of a grid and items into its columns.  Each key
    goes to all cells of its row and each item to all cells of its column, so
    both sides meet in an ordinary equi-join and the result is made in place.
    Keys and items with different values in the columns ``within`` do not meet.
    With fewer ``columns`` of the grid, more of a key's items come in one run, so
    figures that differ by key repeat more often there and take less room in files.
    """
    grid = (math.ceil(4 * _tasks(keys) / columns), columns) if columns else (grid_side(keys), grid_side(keys))
    return _meet(keys, items, items.columns, within, grid).drop("_row", "_column")


def once_per_key_except(keys: DataFrame, items: DataFrame, taken: DataFrame, key: str, item: str,
                        within: Sequence[str] = (), together: bool = False) -> DataFrame:
    """``once_per_key`` without the items that ``taken`` (columns ``key`` and ``item``) names for a key.

    Nulls are never taken.  Each key brings along what it has taken, so that the
    result, which is far larger than both sides, is never moved to leave rows out.
    With ``together``, all rows of a key are made in one task, ready to be written by key.
    """
    side = grid_side(keys)
    # Keys that stay together have one column.
    grid = (_tasks(keys), 1) if together else (side, side)
    gone = taken.select(F.col(key).alias("_key"), F.col(item).cast(items.schema[item].dataType).alias("_item")).dropna() \
        .groupBy("_key", _place(["_item"], side).alias("_at")).agg(F.collect_set("_item").alias("_gone"))
    told = F.col("_gone")
    if together:
        # The one column has all that a key has taken, so each item looks only where its own place would be.
        gone = gone.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("_at", "_gone"))).alias("_gone")) \
            .withColumn("_at", F.lit(0))
        told = F.try_element_at("_gone", _place([item], side))
    rows = _meet(keys, items, [item], within, grid, lambda asked: asked.join(
        gone, (asked[key] == gone["_key"]) & (asked["_column"] == gone["_at"]), "left").drop("_key", "_at"),
        by_item=not together)
    return rows.where(~F.coalesce(F.array_contains(told, F.col(item)), F.lit(False))).drop("_row", "_column", "_gone")


def matched_or_everywhere(items: DataFrame, matches: DataFrame, key: str, item: str) -> DataFrame:
    """The left join of every key's items to ``matches``, without the rows that are alike for all keys.

    One row for each match, and one with ``everywhere`` for each item, which
    stands for all keys that lack it.  ``over_keys`` gives the whole join.
    """
    found = lookup_join(items, matches.where(F.col(key).isNotNull()), [item], "inner").withColumn("everywhere", F.lit(False))
    types = dict(matches.dtypes)
    rest = items.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in matches.columns if c != item],
                        F.lit(True).alias("everywhere"))
    return found.unionByName(rest)


def over_keys(rows: DataFrame, keys: DataFrame, matches: DataFrame, key: str, item: str,
              together: bool = False) -> DataFrame:
    """Rows of ``matched_or_everywhere``, filtered or not, with those for all other keys written out.

    With ``together``, the rows of a key come from two tasks: one for its matches, one for the rest.
    """
    rest = once_per_key_except(keys, rows.where("everywhere").drop(key), matches, key, item, together=together)
    own = rows.where("not everywhere")
    return (own.repartition(key) if together else own).unionByName(rest).drop("everywhere")


def _tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def grid_side(df: DataFrame) -> int:
    """Rows, and columns, of a grid with some four cells for each task."""
    return max(8, math.ceil(2 * math.sqrt(_tasks(df))))


def _place(columns: Sequence[str], side: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(side)).cast("int")


def _meet(keys: DataFrame, items: DataFrame, dealt_by: Sequence[str], within: Sequence[str], grid: tuple[int, int],
          prepare: Callable[[DataFrame], DataFrame] = lambda asked: asked, by_item: bool = False) -> DataFrame:
    """Keys and items by cell, in a fixed number of tasks: their own size says little about that of the result.

    Both sides are dealt out, since the rows are made wherever the side that is not broadcast lies.
    With ``by_item``, an item's rows for all keys of its cell follow each other, so that its values
    come in long runs, which take little time and room in files.
    """
    rows, columns = grid
    every_row, every_column = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (rows, columns))
    cell = [*within, "_row", "_column"]
    asked = prepare(keys.withColumn("_row", _place(keys.columns, rows)).withColumn("_column", every_column))
    dealt = items.withColumn("_column", _place(dealt_by, columns)).withColumn("_row", every_row)
    asked, dealt = (side.repartition(_tasks(keys), *cell) for side in (asked, dealt))
    return dealt.join(asked.hint("shuffle_hash"), cell) if by_item else asked.join(dealt, cell)
