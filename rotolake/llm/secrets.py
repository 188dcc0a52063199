"""Find secrets in texts: known patterns, and strings whose characters look random.

Everything is a column expression over one row, so a scan needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, its least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings that can be secrets without any word before them, if they mix digits and other characters.
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
MIXED = r"[0-9][A-Za-z+/=_-]|[A-Za-z+/=_-][0-9]"
#: Least entropy, in bits a character, of a window by the characters it is made of.
CLASSES = ((r"^[0-9a-fA-F]+$", 2.8), (r"^[A-Z0-9]+$", 3.4), (r"^[A-Za-z0-9+/=_-]+$", 3.7))
#: Candidates that are never secrets: numbers and dates with separators, UUIDs, words that end in a number.
ALLOWED = (r"^[0-9/_=+-]+$", r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^[A-Za-z/_-]+[0-9]{1,4}$")
WINDOW = 20


def secret_spans(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                 allowed: Sequence[str] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """The secrets of every document, one row per document.

    ``known`` holds the spans of the known patterns, ``spans`` these and the
    high-entropy ones, as ``(start, rank, end, kind)`` in code points with the
    end exclusive, by start and then kind.  A null text counts as empty and
    has no spans; repeated rows each get their own row; other columns are not
    read.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(id_column).alias(id_column), value.alias("_text"),
        *[_matches(value, pattern, group, least, kind, rank).alias(f"_{kind}")
          for rank, (kind, pattern, group, least) in enumerate(PATTERNS)],
        _random_looking(value, allowed, window).alias("_entropy"))
    known = F.array_sort(F.concat(*[F.col(f"_{p[0]}") for p in PATTERNS]))
    return found.select(
        id_column, known.alias("known"),
        F.array_sort(F.concat(*[F.col(f"_{p[0]}") for p in PATTERNS], F.col("_entropy"))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _span(start: Column, rank: int, end: Column, kind: str) -> Column:
    return F.struct(start.cast("long").alias("start"), F.lit(rank).alias("rank"),
                    end.cast("long").alias("end"), F.lit(kind).alias("kind"))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")


def _placed(value: Column, pattern: str, group: int) -> Column:
    """Every match of a pattern with its place.

    The text between the matches has the lengths that place them; both lists
    are arguments of one fold, so each is made once.
    """
    regex = F.lit(pattern)
    pairs = F.arrays_zip(F.split(value, pattern, -1).alias("gap"),
                         F.regexp_extract_all(value, regex, F.lit(0)).alias("all"),
                         F.regexp_extract_all(value, regex, F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int,part:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["all"]), F.lit(0))
        match = F.struct(begin.alias("start"), end.alias("end"), pair["part"].alias("part"))
        return F.struct(end.alias("at"), F.when(pair["all"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], F.array(match))).alias("found"))

    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _matches(value: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    kept = F.filter(_placed(value, pattern, group), lambda m: F.length(m["part"]) >= least)
    spans = F.transform(kept, lambda m: _span(m["start"], rank, m["end"], kind))
    return F.when(value.rlike(pattern), spans).otherwise(_no_spans())


def _random_looking(value: Column, allowed: Sequence[str], window: int) -> Column:
    def suspicious(match: Column) -> Column:
        bits = _highest_entropy(match["part"], window)
        enough = F.lit(False)
        for made_of, least in reversed(CLASSES):
            enough = F.when(match["part"].rlike(made_of), bits >= least).otherwise(enough)
        for harmless in allowed:
            enough = F.when(match["part"].rlike(harmless), F.lit(False)).otherwise(enough)
        return F.when(match["part"].rlike(MIXED), enough).otherwise(F.lit(False))

    kept = F.filter(_placed(value, CANDIDATE, 0), suspicious)
    spans = F.transform(kept, lambda m: _span(m["start"], len(PATTERNS), m["end"], "entropy"))
    return F.when(value.rlike(MIXED) & value.rlike(CANDIDATE), spans).otherwise(_no_spans())


def _highest_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy of any window, in bits a character.

    With counts ``n`` of the window's characters, entropy is
    ``log2(window) - sum(n * log2(n)) / window``.  As the window moves on, only
    the counts of the character that enters and the one that leaves change.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(F.lit(0.0))

    def count(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    start = F.struct(F.lit("").alias("seen"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))

    def enter(state: Column, char: Column) -> Column:
        n = count(state["seen"], char)
        return F.struct(F.concat(state["seen"], char).alias("seen"),
                        (state["sum"] + weight(n + 1) - weight(n)).alias("sum"), state["most"].alias("most"))

    def leave(state: Column) -> Column:
        first = F.substring(state["seen"], 1, 1)
        n = count(state["seen"], first)
        return F.struct(F.substring(state["seen"], 2, window).alias("seen"),
                        (state["sum"] - weight(n) + weight(n - 1)).alias("sum"), state["most"].alias("most"))

    def judge(state: Column) -> Column:
        bits = F.when(F.length(state["seen"]) == window, math.log2(window) - state["sum"] / window).otherwise(F.lit(0.0))
        return F.struct(state["seen"].alias("seen"), state["sum"].alias("sum"),
                        F.greatest(state["most"], bits).alias("most"))

    def step(state: Column, char: Column) -> Column:
        # One-element arrays keep each intermediate state, so that it is made once.
        entered = F.transform(F.array(enter(state, char)),
                              lambda s: F.when(F.length(s["seen"]) > window, leave(s)).otherwise(s))
        return F.transform(entered, judge)[0]

    return F.aggregate(F.split(value, ""), start, step, lambda state: state["most"])
