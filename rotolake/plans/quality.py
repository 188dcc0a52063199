"""Data-quality accounting for auction purchases.

Counts, per league and season, what the roster build repairs: exact repeated
rows, late corrections that supersede earlier rows, missing values and untidy
text; and lists the affected rows for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotolake.functions.expressions import trimmed
from rotolake.plans.rosters import ROSTER_KEYS, clean_auction_results

LEAGUE_SEASON = ["league_id", "season"]


def _odd_text() -> Column:
    dt, team = F.col("draft_type"), F.col("cbs_team_name")
    return (dt != trimmed(dt)) | (team != trimmed(team)) | (dt != F.lit("Auction"))


def auction_quality_report(auctions: DataFrame) -> DataFrame:
    """Per league and season: rows, repeats, corrections, missing values, odd text.

    Rows are first reduced to distinct rows with their multiplicity (a
    combined aggregate), so the per-group counts never revisit raw rows.
    """
    distinct_rows = auctions.groupBy(*auctions.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    return distinct_rows.groupBy(*LEAGUE_SEASON).agg(
        F.sum(copies).alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeats"),
        (F.count(F.lit(1)) - F.count_distinct("cbs_id")).alias("corrections"),
        F.sum(F.when(F.col("primary_position").isNull(), copies).otherwise(0)).alias("null_position"),
        F.sum(F.when(F.col("salary").isNull(), copies).otherwise(0)).alias("null_salary"),
        F.sum(F.when(_odd_text(), copies).otherwise(0)).alias("odd_text"),
    ).select(*LEAGUE_SEASON, *[F.col(c).cast("bigint") for c in (
        "rows", "repeats", "corrections", "null_position", "null_salary", "odd_text")])


def auction_quarantine(auctions: DataFrame) -> DataFrame:
    """Purchase rows the roster build sets aside or repairs, with a reason.

    ``repeat`` rows are extra copies (``copies`` says how many), ``superseded``
    rows lost to a later correction, and ``null_position`` / ``null_salary`` /
    ``odd_text`` rows are kept in the build but flagged here.
    """
    distinct_rows = auctions.groupBy(*auctions.columns).agg(F.count(F.lit(1)).alias("copies"))
    repeats = distinct_rows.where(F.col("copies") > 1) \
        .withColumn("copies", F.col("copies") - 1).withColumn("reason", F.lit("repeat"))
    kept = clean_auction_results(auctions).select(*ROSTER_KEYS, "recorded_at")
    superseded = distinct_rows.join(kept, [*ROSTER_KEYS, "recorded_at"], "left_anti") \
        .withColumn("reason", F.lit("superseded"))
    flagged = distinct_rows.select("*", F.explode(F.array_compact(F.array(
        F.when(F.col("primary_position").isNull(), F.lit("null_position")),
        F.when(F.col("salary").isNull(), F.lit("null_salary")),
        F.when(_odd_text(), F.lit("odd_text"))))).alias("reason"))
    return repeats.unionByName(superseded).unionByName(flagged)
