"""Current forecasts from repeated forecast pulls.

Forecast providers re-publish: one player can have several pulls per source,
rows arrive out of time order and some are exact repeats.  The current
forecast of a (source, player) is the pull with the latest ``pulled_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.operators.aggregates import latest_per_key

BAT_STATS = ["G", "PA", "AB", "H", "BB", "HBP", "SF", "R", "HR", "RBI", "SB", "OBP",
             "wRC_plus"]
PIT_STATS = ["IP", "GS", "G", "W", "H", "BB", "ER", "SO", "SV", "HLD", "ERA", "WHIP"]
FORECAST_KEYS = ["projection_source", "fangraphs_id"]
COMMON = ["projection_source", "fangraphs_id", "player_name", "team", "pulled_at"]
INGEST_STATS = ["G", "PA", "AB", "H", "BB", "HBP", "SF", "R", "HR", "RBI", "SB", "OBP",
                "wRC_plus", "IP", "GS", "W", "ER", "SO", "SV", "HLD", "ERA", "WHIP"]


def current_forecasts(pulls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (projection_source, fangraphs_id): the latest pull.

    ``columns`` limits the carried columns to those a job needs, so the scan
    reads only them (the latest-row aggregate would otherwise keep them all).
    """
    if columns is not None:
        keep = [*FORECAST_KEYS, "pulled_at", *[c for c in columns
                                               if c not in FORECAST_KEYS and c != "pulled_at"]]
        pulls = pulls.select(*keep)
    return latest_per_key(pulls, FORECAST_KEYS, ["pulled_at"])


def forecast_ingest(bat_pulls: DataFrame, pit_pulls: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Batting and pitching current forecasts stacked in one long table.

    ``stats_type`` is ``bat`` or ``pit``; the other kind's stats are null.
    ``also`` names further columns of the pulls to carry.
    """
    def shaped(df: DataFrame, kind: str, stats: list[str]) -> DataFrame:
        cur = current_forecasts(df)
        return cur.select(
            F.lit(kind).alias("stats_type"), *COMMON, *also,
            *[(F.col(s) if s in stats else F.lit(None).cast("double")).alias(s)
              for s in INGEST_STATS])
    return shaped(bat_pulls, "bat", BAT_STATS).unionByName(shaped(pit_pulls, "pit", PIT_STATS))


def projection_rates(bat_current: DataFrame) -> DataFrame:
    """Plate appearances per game and each counting stat per plate appearance.

    A null operand or a zero divisor gives null; nothing is rounded.
    """
    per_pa = ["AB", "H", "R", "HR", "RBI", "SB"]
    return bat_current.select(
        "projection_source", "fangraphs_id", "player_name", "PA",
        F.try_divide(F.col("PA"), F.col("G")).alias("PA_G"),
        *[F.try_divide(F.col(c), F.col("PA")).alias(f"{c}_PA") for c in per_pa])


BATTING_LINE = ["PA", "AB", "H", "BB", "HBP", "SF", "R", "HR", "RBI", "SB", "OBP"]


def batting_category_lines(bat_current: DataFrame) -> DataFrame:
    """Current batting forecasts cut to the five scoring categories and OBP's parts."""
    return bat_current.select("projection_source", "fangraphs_id", "player_name", *BATTING_LINE)


def pitching_category_lines(pit_current: DataFrame) -> DataFrame:
    """Current pitching forecasts cut to the scoring categories, with saves plus holds."""
    return pit_current.select(
        "projection_source", "fangraphs_id", "player_name", "IP", "W", "SO", "SV", "HLD",
        (F.col("SV") + F.col("HLD")).alias("SOLDS"), "ERA", "WHIP")


def projection_disagreement(bat_current: DataFrame, min_pa: float = 400.0,
                            sources=("ZiPS", "Steamer", "THE BAT")) -> DataFrame:
    """Batters forecast for ``min_pa`` PA by every source, by the spread of wRC+.

    Players are grouped by name.  A group is kept only when every one of its
    rows (any source) has at least ``min_pa`` PA.  ``wrc_sd`` is the sample
    standard deviation of wRC+ over the chosen sources' rows; null with fewer
    than two values or any null among them.
    """
    chosen = F.col("projection_source").isin(list(sources))
    wrc = F.when(chosen, F.col("wRC_plus"))
    grouped = bat_current.groupBy("player_name").agg(
        F.bool_and(F.coalesce(F.col("PA") >= min_pa, F.lit(False))).alias("_all_pa"),
        F.count_if(chosen).alias("_n"),
        F.count(wrc).alias("_present"),
        F.stddev_samp(wrc).alias("_sd"))
    return grouped.where(F.col("_all_pa") & (F.col("_n") > 0)).select(
        "player_name",
        F.when((F.col("_present") == F.col("_n")) & (F.col("_n") >= 2), F.col("_sd"))
        .alias("wrc_sd"))
