"""Pitcher roles and forecast coverage of current rosters.

The league host lists a pitcher as SP or RP once; the forecasts say how a
pitcher will actually be used.  A listed reliever whom the role-setting
forecast (THE BAT by default) does not project as a reliever (fewer than five
starts) is counted as a starter in spending reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.operators.joins import mark_membership

ROLE_SOURCE = "THE BAT"
RELIEVER_MAX_STARTS = 5


def reliever_set(pit_current: DataFrame, source: str = ROLE_SOURCE,
                 max_starts: float = RELIEVER_MAX_STARTS) -> DataFrame:
    """Forecast-site IDs that ``source`` projects for fewer than ``max_starts`` starts."""
    return pit_current.where((F.col("projection_source") == source)
                             & (F.col("GS") < max_starts)).select("fangraphs_id")


def reclassify_relievers(rosters: DataFrame, player_ids: DataFrame,
                         pit_current: DataFrame) -> DataFrame:
    """Every roster row with its forecast ID and corrected pitcher role.

    ``fangraphs_id`` is the least non-null forecast ID among crosswalk rows
    with the roster's ``cbs_id``.  A listed RP stays RP only when it is in the
    reliever set; an SP never becomes RP; other positions are unchanged.
    """
    ids = player_ids.where(F.col("cbs_id").isNotNull()).groupBy("cbs_id") \
        .agg(F.min("fangraphs_id").alias("fangraphs_id"))
    r = rosters.select("league_id", "cbs_team_name", "cbs_id", "position", "salary") \
        .join(ids, "cbs_id", "left")
    r = mark_membership(r, reliever_set(pit_current), "fangraphs_id", "_reliever")
    adjusted = F.when(F.col("position") == "RP",
                      F.when(F.col("_reliever"), F.lit("RP")).otherwise(F.lit("SP"))) \
        .otherwise(F.col("position"))
    return r.select("league_id", "cbs_team_name", "cbs_id", "position", "fangraphs_id",
                    adjusted.alias("adjusted_position"), "salary")


def unprojected_roster_players(active: DataFrame, bat_current: DataFrame,
                               pit_current: DataFrame) -> DataFrame:
    """Active players with no current forecast of their kind, and why."""
    def covered(fc: DataFrame) -> DataFrame:
        return fc.select("fangraphs_id").where(F.col("fangraphs_id").isNotNull()).distinct()

    bat = active.where(F.col("roster_group") == "Batters") \
        .join(covered(bat_current), "fangraphs_id", "left_anti")
    pit = active.where(F.col("roster_group") == "Pitchers") \
        .join(covered(pit_current), "fangraphs_id", "left_anti")
    return bat.unionByName(pit).select(
        "league_id", "cbs_team_name", "cbs_id", "roster_group", "fangraphs_id",
        F.when(F.col("fangraphs_id").isNull(), F.lit("no_id"))
        .otherwise(F.lit("no_forecast")).alias("reason"))
