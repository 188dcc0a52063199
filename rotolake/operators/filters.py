"""Board filters: facets, inclusive ranges and text search, as table predicates.

A draft board is one DataFrame; each widget of an interactive board becomes a
predicate here, so the same filters run over every league at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def facet_filter(df: DataFrame, choices: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep rows whose column value is among the chosen values, per column.

    An empty choice keeps everything for that column; a null value never
    matches a non-empty choice.
    """
    out = df
    for column, chosen in choices.items():
        if chosen:
            out = out.where(F.coalesce(F.col(column).isin(list(chosen)), F.lit(False)))
    return out


def facet_counts(df: DataFrame, keys: Sequence[str], choices: Mapping[str, Sequence[str]],
                 rows: str | None = None) -> DataFrame:
    """What each facet offers and how many rows every choice would show, per ``keys``.

    One row per key, ``control`` (a column of ``choices``) and distinct non-null
    ``choice``; ``chosen`` tells whether it is among the control's values now.
    ``players`` counts the rows with that value which pass all *other* controls,
    so a choice that would add nothing stays, with 0.  A row of ``df`` may stand
    for several alike, whose number is in the column ``rows``.

    Each row is tested once, into a mask of the controls that it fails; grouping
    sets then count it under every control in one pass.
    """
    names = list(choices)
    failed = F.lit(0)
    for bit, column in enumerate(names):
        if choices[column]:
            passes = F.coalesce(F.col(column).isin(list(choices[column])), F.lit(False))
            failed = failed + F.when(passes, 0).otherwise(1 << bit)
    each = F.lit(1) if rows is None else F.col("_rows")
    shown = [F.sum(F.when(F.col("_failed").bitwiseAND(~(1 << bit)) == 0, each).otherwise(0)).alias(f"_shown{bit}")
             for bit in range(len(names))]
    mine = [F.grouping(c).alias(f"_other{bit}") for bit, c in enumerate(names)]
    grouped = df.select(*keys, *names, failed.alias("_failed"), *([F.col(rows).alias("_rows")] if rows else [])) \
        .groupingSets([[F.col(k) for k in [*keys, c]] for c in names], *keys, *names).agg(*shown, *mine)
    found = F.coalesce(*[F.when(F.col(f"_other{bit}") == 0, F.struct(
        F.lit(c).alias("control"), F.col(c).alias("choice"), F.col(c).isin(list(choices[c])).alias("chosen"),
        F.col(f"_shown{bit}").alias("players"))) for bit, c in enumerate(names)])
    return grouped.select(*keys, found.alias("_found")).select(*keys, "_found.*").where(F.col("choice").isNotNull())


def range_filter(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Inclusive ranges on several columns, combined with AND; a null fails its range."""
    out = df
    for column, (low, high) in ranges.items():
        out = out.where(F.coalesce(F.col(column).between(low, high), F.lit(False)))
    return out


def range_bounds(df: DataFrame, keys: Sequence[str], columns: Sequence[str], count: str = "rows") -> DataFrame:
    """The smallest and largest value of each column per ``keys``, for a slider to reach.

    One row per key and ``metric`` with ``low``, ``high`` and the number of
    non-null values; a metric without values has null bounds and 0.
    """
    sums = df.groupBy(*keys).agg(*[f(c).alias(f"_{name}_{c}") for c in columns
                                   for name, f in (("low", F.min), ("high", F.max), ("count", F.count))])
    return sums.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(f"_low_{c}").alias("low"), F.col(f"_high_{c}").alias("high"),
                 F.col(f"_count_{c}").alias(count)) for c in columns])).alias("_bounds")).select(*keys, "_bounds.*")


def contains_text(column: str, term: str) -> Column:
    """Whether ``term`` occurs in a column, ignoring case; accents and spaces count, and null contains nothing."""
    return F.coalesce(F.contains(F.lower(F.col(column).cast("string")), F.lit(term.lower())), F.lit(False))


def text_search(df: DataFrame, term: str, columns: Sequence[str]) -> DataFrame:
    """Rows where ``term`` occurs, ignoring case, in any of ``columns``.

    Accents matter and spaces are not trimmed; a null field never matches.
    """
    hit: Column | None = None
    for column in columns:
        c = contains_text(column, term)
        hit = c if hit is None else hit | c
    return df.where(hit) if hit is not None else df
