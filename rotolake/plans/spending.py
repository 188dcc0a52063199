"""Auction spending reports over the historical roster table.

Inputs are rows of ``rotolake.plans.rosters.historical_rosters`` (one row per
league, season, player and acquisition).  Money totals follow the report
rule that one unknown salary makes the group's figure unknown.  Batting
money is any position other than SP and RP, a missing position included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotolake.functions.expressions import format_percent, in_list, safe_divide, trimmed
from rotolake.operators.aggregates import (
    all_present, conditional_sum, grand_summary_row, pivot_wider, strict_avg, strict_max,
    strict_sum,
)
from rotolake.operators.joins import lookup_join
from rotolake.operators.ranking import top_k_by_average_rank

PITCHING_POSITIONS = ("SP", "RP")
LEAGUE_SEASON = ["league_id", "season"]
TEAM_SEASON = ["league_id", "season", "cbs_team_name"]


def _is_batting(position_col: str = "primary_position"):
    return ~in_list(position_col, PITCHING_POSITIONS)


def _guarded_count(cond, salary="salary"):
    return F.when(all_present(salary), F.count_if(cond))


def big_spend_profile(rosters: DataFrame, before_season: int = 2024,
                      thresholds: Sequence[int] = (30, 40)) -> DataFrame:
    """Per league, season and team: top salary and players at or above each threshold."""
    past = rosters.where(F.col("season") < before_season)
    return past.groupBy(*TEAM_SEASON).agg(
        strict_max("salary").alias("max_salary"),
        *[_guarded_count(F.col("salary") >= t).alias(f"above_{t}") for t in thresholds])


def _split_totals(rosters: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rosters.groupBy(*keys).agg(
        strict_sum("salary").alias("spending_total"),
        conditional_sum(_is_batting(), "salary").alias("batting_total"))


def _with_shares(df: DataFrame) -> DataFrame:
    total, bat = F.col("spending_total"), F.col("batting_total")
    return df.withColumns({
        "batting_pct": safe_divide(bat, total),
        "pitching_pct": safe_divide(total - bat, total),
    })


def league_spend_split(rosters: DataFrame, seasons: Sequence[int] = range(2019, 2024)) -> DataFrame:
    """Share of money on batters and pitchers per league and season, plus a mean row.

    The extra row per league has a null season and the plain (unweighted)
    mean of that league's season shares.
    """
    picked = rosters.where(F.col("season").isin(list(seasons)))
    shares = _with_shares(_split_totals(picked, LEAGUE_SEASON)) \
        .select("league_id", "season", "batting_pct", "pitching_pct")
    return grand_summary_row(shares, ["league_id"], ["season"], ["batting_pct", "pitching_pct"])


def league_spend_season(rosters: DataFrame, season: int = 2024) -> DataFrame:
    """Share of one season's money on batters and on pitchers per league."""
    totals = _split_totals(rosters.where(F.col("season") == season), ["league_id"])
    return _with_shares(totals).select("league_id", "batting_pct", "pitching_pct")


def league_spend_split_percent(split: DataFrame) -> DataFrame:
    """The league spending split as whole-percent text for reports."""
    return split.select("league_id", "season",
                        format_percent("batting_pct").alias("batting_pct_text"),
                        format_percent("pitching_pct").alias("pitching_pct_text"))


def owner_spend_history(rosters: DataFrame, seasons: Sequence[int] = range(2019, 2024),
                        excluded_teams: Sequence[str] = ()) -> DataFrame:
    """Each team's batting share per season, one ``s<season>`` column per season."""
    picked = rosters.where(F.col("season").isin(list(seasons)))
    if excluded_teams:
        picked = picked.where(~in_list("cbs_team_name", excluded_teams))
    shares = _with_shares(_split_totals(picked, TEAM_SEASON)) \
        .select("league_id", "cbs_team_name", F.col("season").cast("string").alias("season"),
                "batting_pct")
    labels = [str(s) for s in seasons]
    return pivot_wider(shares, ["league_id", "cbs_team_name"], "season", "batting_pct",
                       labels, [f"s{s}" for s in labels])


def owner_spend_current(reclassified: DataFrame) -> DataFrame:
    """Current rosters per team: batting and pitching share and relief spend.

    Roles come from ``adjusted_position`` (after reliever correction).
    """
    is_bat = _is_batting("adjusted_position")
    g = reclassified.groupBy("league_id", "cbs_team_name").agg(
        F.sum("salary").alias("spending_total"),
        F.sum(F.when(is_bat, F.col("salary")).otherwise(F.lit(0))).alias("batting_total"),
        F.coalesce(F.sum(F.when(F.col("adjusted_position") == "RP", F.col("salary"))),
                   F.lit(0)).alias("relief_spend"))
    return _with_shares(g).select(
        "league_id", "cbs_team_name", F.col("spending_total").cast("bigint"),
        "batting_pct", "pitching_pct", F.col("relief_spend").cast("bigint"))


def _relievers(rosters: DataFrame, first: int, last: int) -> DataFrame:
    return rosters.where(F.col("season").between(first, last)
                         & (F.col("primary_position") == "RP"))


def reliever_spend_vs_result(rosters: DataFrame, standings: DataFrame,
                             first: int = 2022, last: int = 2023) -> DataFrame:
    """Money and players spent on relievers per team beside its saves-plus-holds result."""
    spend = _relievers(rosters, first, last).groupBy(*TEAM_SEASON).agg(
        strict_sum("salary").cast("bigint").alias("rp_spend"),
        F.count(F.lit(1)).alias("rp_count"))
    result = standings.where(F.col("stat_type") == "S+HD").select(
        *TEAM_SEASON, F.col("value").alias("solds_value"),
        F.col("stat_rank").alias("solds_rank"))
    return spend.join(result, TEAM_SEASON, "left")


def reliever_production(rosters: DataFrame, player_ids: DataFrame, actuals: DataFrame,
                        first: int = 2018, last: int = 2023) -> DataFrame:
    """Saves and saves-plus-holds that each team's rostered relievers produced.

    A reliever with no season line makes the team's sums unknown.
    """
    rp = _relievers(rosters, first, last).select(*TEAM_SEASON, "cbs_id")
    with_ids = lookup_join(rp, player_ids.select("cbs_id", "mlb_id"), ["cbs_id"])
    lines = actuals.select(F.col("mlb_id").cast("string").alias("mlb_id"), "season",
                           "sv", (F.col("sv") + F.col("hld")).alias("solds"))
    joined = lookup_join(with_ids, lines, ["season", "mlb_id"])
    return joined.groupBy(*TEAM_SEASON).agg(
        F.count_distinct("cbs_id").alias("rp_count"),
        strict_sum("sv").cast("bigint").alias("sv"),
        strict_sum("solds").cast("bigint").alias("solds"))


def priciest_relievers(rosters: DataFrame, before_season: int = 2024, k: int = 5) -> DataFrame:
    """Relievers whose salary rank (highest first) in their league-season is below ``k``."""
    rp = rosters.where((F.col("season") < before_season)
                       & (F.col("primary_position") == "RP"))
    top = top_k_by_average_rank(rp, "salary", LEAGUE_SEASON, ["cbs_id"], k,
                                descending=True, rank_col="salary_rank")
    return top.select("league_id", "season", "cbs_team_name", "cbs_id", "cbs_player_name",
                      "salary", "salary_rank")


def reliever_market(rosters: DataFrame, first: int = 2021, last: int = 2023,
                    thresholds: Sequence[int] = (10, 15, 20)) -> DataFrame:
    """Per league-season: average and top reliever salary and counts at thresholds."""
    return _relievers(rosters, first, last).groupBy(*LEAGUE_SEASON).agg(
        strict_avg("salary").alias("avg_salary"),
        strict_max("salary").alias("max_salary"),
        *[_guarded_count(F.col("salary") >= t).alias(f"n_{t}") for t in thresholds])


def cross_league_player_prices(purchases: DataFrame) -> DataFrame:
    """Per season and player: how many leagues bought him and the price paid."""
    return purchases.groupBy("season", "cbs_id").agg(
        F.count(F.lit(1)).alias("leagues"),
        F.count("salary").alias("priced"),
        F.avg("salary").alias("mean_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"))


def approx_salary_quantiles(rosters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile salary per season and position.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n/``accuracy``), merged map-side, so no group's salaries are gathered.
    """
    priced = rosters.where(F.col("salary").isNotNull())
    return priced.groupBy("season", "primary_position").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary", 0.5, accuracy).alias("p50"),
        F.percentile_approx("salary", 0.9, accuracy).alias("p90"))


def approx_distinct_players(rosters: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct players each league has rostered (HyperLogLog++)."""
    return rosters.groupBy("league_id").agg(
        F.approx_count_distinct("cbs_id", rsd).alias("players"))


def most_bought_players(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` players bought in the most league-seasons, with their counts.

    Counts are exact (a combined hash aggregate); the top ``k`` is taken with
    a distributed take-ordered, so only ``k`` rows per task reach the driver.
    """
    counts = purchases.groupBy("cbs_id").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("cbs_id")).limit(k)


def auction_timeline(purchases: DataFrame, keepers: DataFrame, budget: int = 270) -> DataFrame:
    """Every purchase in the order bought, with what its team and league had spent by then.

    Keepers are paid for before the first pick; an unknown salary adds nothing.
    A league's running total is added up within each hour and then over the
    hours, so a long auction with many teams is not one task's work.
    """
    def paid(*keys: str) -> DataFrame:
        return keepers.withColumn("cbs_team_name", trimmed("cbs_team_name")) \
            .groupBy(*keys).agg(F.sum("salary").alias("_kept"))

    def so_far(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("bought_at", "cbs_id").rowsBetween(Window.unboundedPreceding, 0)

    def known(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    bought = purchases.withColumn("_hour", F.date_trunc("hour", "bought_at"))
    hours = bought.groupBy(*LEAGUE_SEASON, "_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("salary").alias("_sum"))
    earlier = Window.partitionBy(*LEAGUE_SEASON).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.join(paid(*LEAGUE_SEASON), LEAGUE_SEASON, "left").select(
        *LEAGUE_SEASON, "_hour", F.sum("_n").over(earlier).alias("_picks"),
        (F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) + known("_kept")).alias("_spent"))
    in_hour = so_far(*LEAGUE_SEASON, "_hour")
    league = bought.join(before, [*LEAGUE_SEASON, "_hour"]).withColumns({
        "pick": known("_picks") + F.row_number().over(in_hour),
        "league_spent": known("_spent") + F.sum(known("salary")).over(in_hour)})
    team = league.join(paid(*TEAM_SEASON), TEAM_SEASON, "left").withColumn(
        "team_spent", known("_kept") + F.sum(known("salary")).over(so_far(*TEAM_SEASON)))
    return team.select(*LEAGUE_SEASON, "cbs_id", "pick", F.col("bought_at").cast("timestamp_ntz").alias("bought_at"),
                       "cbs_team_name", "salary", "team_spent", (budget - F.col("team_spent")).alias("team_left"),
                       "league_spent")
