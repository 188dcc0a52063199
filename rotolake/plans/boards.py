"""Draft boards: expert pitcher ranks and batting forecasts per league.

A board lists every ranked pitcher (or forecast batter) once per league with
that league's owner or ``Free Agent``, salary, age and metrics.  Interactive
filters of a board (owner and position facets, metric ranges, text search,
sorted pages) are the predicates in ``rotolake.operators.filters``.

Expert sheets name players but carry no league IDs, so each ranked pitcher is
first given an MLB ID: from the same expert's pitch-quality sheet by folded
name, else from the ID crosswalk by folded name when that name is unique
among recent players.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotolake.functions.expressions import age_years, ascii_fold, plain_name, round_half_even, template_column
from rotolake.operators.filters import facet_counts, facet_filter, range_bounds, range_filter, text_search
from rotolake.operators.joins import lookup_join, matched_or_everywhere, once_per_key, over_keys
from rotolake.operators.names import close_names
from rotolake.operators.ranking import sorted_page
from rotolake.plans.identity import PHOTO_TEMPLATE
from rotolake.sources.sheets import rank_rows, stuff_rows

AS_OF = "2024-03-26"


def resolve_player_ids(sheets: DataFrame, player_ids: DataFrame,
                       since_season: int = 2022) -> DataFrame:
    """Ranked pitchers of every expert sheet with an MLB ID where one is certain.

    A ranks sheet pairs with the stuff sheets of the same expert and edition.
    A sheet match counts when the paired rows with the same folded name hold
    exactly one distinct MLB ID; otherwise the crosswalk is used, ignoring
    every folded name that two or more recent players share.
    """
    ranks = rank_rows(sheets).where(F.col("player_name").isNotNull()
                                    & F.col("expert_rank").isNotNull()) \
        .withColumn("_fold", ascii_fold("player_name"))
    stuff = stuff_rows(sheets).select("expert", "edition",
                                      ascii_fold("player_name").alias("_fold"), "MLBAMID")
    by_sheet = stuff.groupBy("expert", "edition", "_fold").agg(
        F.count_distinct("MLBAMID").alias("_n_sheet"), F.min("MLBAMID").alias("_sheet_id"))
    recent = player_ids.where(F.col("season") >= since_season) \
        .select(ascii_fold("name").alias("_fold"), "mlb_id")
    by_name = recent.groupBy("_fold").agg(F.count(F.lit(1)).alias("_n_ids"),
                                          F.min("mlb_id").alias("_id_match")) \
        .where(F.col("_n_ids") == 1).select("_fold", "_id_match")
    matched = ranks.join(by_sheet, ["expert", "edition", "_fold"], "left") \
        .join(by_name, "_fold", "left")
    mlb_id = F.coalesce(F.when(F.col("_n_sheet") == 1, F.col("_sheet_id")), F.col("_id_match"))
    return matched.select("sheet_id", "expert_rank", "player_name", mlb_id.alias("mlb_id"),
                          "stuff_plus", "location_plus", "pitching_plus", "dollars",
                          "injury_risk")


def missing_id_suggestions(resolved: DataFrame, player_ids: DataFrame, since_season: int = 2022,
                           edits: int = 2) -> DataFrame:
    """For ranked pitchers without an ID, the recent players with the same or nearly the same name.

    ``distance`` counts the letters to change between the plain names.  A
    pitcher without such a player has one row of nulls.
    """
    open_rows = resolved.where(F.col("mlb_id").isNull()).select("sheet_id", "expert_rank", "player_name").distinct() \
        .withColumn("plain", plain_name("player_name"))
    recent = player_ids.where(F.col("season") >= since_season).select("mlb_id", "name").distinct() \
        .withColumn("plain", plain_name("name"))
    close = close_names(open_rows, recent, "plain", edits)
    found = close.join(recent, close.known_name == recent.plain).select("wanted_name", "mlb_id", "name", "distance")
    return open_rows.join(found, open_rows.plain == found.wanted_name, "left") \
        .select("sheet_id", "expert_rank", "player_name", "mlb_id", "name", "distance")


def _leagues(rosters: DataFrame) -> DataFrame:
    return rosters.select("league_id").distinct()


PITCHER_COLUMNS = ["league_id", "sheet_id", "expert_rank", "mlb_id", "name", "age", "injury_risk", "owner", "salary",
                   "contract_year", "dollars", "stuff_plus", "location_plus", "pitching_plus"]


def pitcher_board(resolved: DataFrame, player_ids: DataFrame, rosters: DataFrame,
                  as_of: date | str = AS_OF, seen_since: int | None = None, details: Sequence[str] = (),
                  together: bool = False) -> DataFrame:
    """Every resolved pitcher once per league, with owner (or Free Agent), salary and age.

    Ownership is looked up by ``mlb_id`` through the crosswalk's ``cbs_id``,
    never by name.  ``seen_since`` keeps only pitchers whose crosswalk row was
    seen in that season or later.  ``details`` are further columns of
    ``resolved`` to keep.  ``together`` makes a league's rows in two tasks at most.
    """
    return in_all_leagues(pitcher_list(resolved, player_ids, rosters, as_of, seen_since, details), rosters, together) \
        .select(*PITCHER_COLUMNS, *details)


def pitcher_list(resolved: DataFrame, player_ids: DataFrame, rosters: DataFrame, as_of: date | str = AS_OF,
                 seen_since: int | None = None, details: Sequence[str] = ()) -> DataFrame:
    """The pitcher board with one row for all leagues in which a pitcher is free (see ``in_all_leagues``)."""
    ids = player_ids.select("mlb_id", "cbs_id", "name", "birthdate", "season")
    if seen_since is not None:
        resolved = resolved.join(ids.where(F.col("season") >= seen_since).select("mlb_id"),
                                 "mlb_id", "left_semi")
    ids = ids.drop("season")
    ranked = lookup_join(resolved, ids, ["mlb_id"]).withColumn("age", age_years("birthdate", as_of)).drop("birthdate")
    owners = rosters.select("league_id", "cbs_id", F.col("cbs_team_name").alias("owner"), "salary", "contract_year")
    return matched_or_everywhere(ranked, owners, "league_id", "cbs_id") \
        .withColumn("owner", F.coalesce("owner", F.lit("Free Agent"))) \
        .select(*PITCHER_COLUMNS, *details, "cbs_id", "everywhere")


def in_all_leagues(pitchers: DataFrame, rosters: DataFrame, together: bool = False) -> DataFrame:
    """Rows of ``pitcher_list``, with free pitchers once for each league that does not own them."""
    return over_keys(pitchers, _leagues(rosters), rosters.select("league_id", "cbs_id"), "league_id", "cbs_id",
                     together).drop("cbs_id")


def free_agent_screen(board: DataFrame, floor: float = 100.0) -> DataFrame:
    """Unowned pitchers whose stuff, location and pitching metrics all beat ``floor``."""
    above: Column = F.lit(True)
    for c in ("stuff_plus", "location_plus", "pitching_plus"):
        above = above & F.coalesce(F.col(c) > floor, F.lit(False))
    return board.where((F.col("owner") == "Free Agent") & above)


def pitcher_board_range(board: DataFrame, stuff=(100, 130), age=(21, 30)) -> DataFrame:
    """The pitcher board within inclusive stuff-metric and age ranges."""
    return range_filter(board, {"stuff_plus": stuff, "age": age})


PITCHER_VALUES = ["dollars_mean", "dollars_sd", "dollars_n", "x2023_ytd"]


def with_pitcher_values(resolved: DataFrame, player_ids: DataFrame, summary: DataFrame) -> DataFrame:
    """Resolved pitchers with their dollar summary and last season's dollars, the same in every league."""
    fg = player_ids.select("mlb_id", "fangraphs_id")
    pit = summary.where(F.col("stats_type") == "pit").select(
        F.col("playerid").alias("fangraphs_id"), *PITCHER_VALUES)
    return lookup_join(lookup_join(resolved, fg, ["mlb_id"]), pit, ["fangraphs_id"])


BOARD_STATS = ["G", "PA", "AB", "R", "HR", "RBI", "SB"]


def batters(bat_current: DataFrame, values: DataFrame, player_ids: DataFrame, source: str = "Steamer",
            teams: int = 12, budget: int = 270, bat_split: int = 60, as_of: date | str = AS_OF) -> DataFrame:
    """What the batter board says of one source's batters in every league: forecast, dollars, position and age.

    Counts are rounded half-even to whole numbers, OBP to three places and
    dollars to one place.  ``team`` is the professional team the forecast names.
    """
    fc = bat_current.where(F.col("projection_source") == source).select(
        "projection_source", "fangraphs_id", "player_name", "team",
        *[round_half_even(c, 0).alias(c) for c in BOARD_STATS],
        round_half_even("OBP", 3).alias("OBP"))
    births = player_ids.where(F.col("fangraphs_id").isNotNull()) \
        .groupBy("fangraphs_id").agg(F.min("birthdate").alias("_birth"))
    vals = values.where((F.col("projection_source") == source) & (F.col("stats_type") == "bat")
                        & (F.col("teams") == teams) & (F.col("budget") == budget)
                        & (F.col("bat_split") == bat_split)) \
        .select(F.col("playerid").alias("fangraphs_id"), "pos",
                round_half_even("dollars", 1).alias("dollars"))
    return lookup_join(lookup_join(fc, vals, ["fangraphs_id"]), births, ["fangraphs_id"]) \
        .withColumn("age", age_years("_birth", as_of)).drop("_birth")


def _batter_owners(player_ids: DataFrame, rosters: DataFrame) -> DataFrame:
    """The first team (by name) of each league that holds a player with a forecast ID."""
    ids = player_ids.where(F.col("fangraphs_id").isNotNull() & F.col("cbs_id").isNotNull()) \
        .select("cbs_id", "fangraphs_id")
    return lookup_join(rosters.select("league_id", "cbs_id", "cbs_team_name"), ids, ["cbs_id"], "inner") \
        .groupBy("league_id", "fangraphs_id").agg(F.min("cbs_team_name").alias("owner"))


def batter_board(players: DataFrame, player_ids: DataFrame, rosters: DataFrame) -> DataFrame:
    """``batters`` once per league with their owner there, else ``Free Agent``."""
    owners = _batter_owners(player_ids, rosters)
    listed = matched_or_everywhere(players, owners, "league_id", "fangraphs_id") \
        .withColumn("owner", F.coalesce("owner", F.lit("Free Agent")))
    return over_keys(listed, _leagues(rosters), owners, "league_id", "fangraphs_id").select(
        "league_id", "projection_source", "fangraphs_id", "player_name", "owner", "pos", "age", "dollars",
        *BOARD_STATS, "OBP", "team")


def board_facet_filter(board: DataFrame, owners=("Free Agent",), positions=("OF", "SS")) -> DataFrame:
    return facet_filter(board, {"owner": list(owners), "pos": list(positions)}).select(
        "league_id", "projection_source", "fangraphs_id", "owner", "pos", "dollars")


def board_text_search(board: DataFrame, term: str = "ar") -> DataFrame:
    return text_search(board, term, ["player_name", "owner", "team", "pos"]).select(
        "league_id", "projection_source", "fangraphs_id", "player_name", "owner", "team", "pos")


def board_filter_choices(players: DataFrame, player_ids: DataFrame, rosters: DataFrame, owners=("Free Agent",),
                         positions=("OF", "SS")) -> DataFrame:
    """The owners and positions each league's board offers, and how many players every choice would show.

    The board's rows are counted without writing them out: free agents at a
    position are all its players but those that the league owns.
    """
    position = players.select("fangraphs_id", F.col("pos").alias("position"))
    everyone = once_per_key(_leagues(rosters), position.groupBy("position").agg(F.count(F.lit(1)).alias("n")))
    owned = lookup_join(position, _batter_owners(player_ids, rosters).where(F.col("league_id").isNotNull()),
                        ["fangraphs_id"], "inner").groupBy("league_id", "owner", "position").agg(F.count(F.lit(1)).alias("n"))
    free = F.lit("Free Agent").alias("owner")
    named = everyone.select("league_id", free, "position", "n").unionByName(
        owned.select("league_id", free, "position", (-F.col("n")).alias("n"))).unionByName(
        owned.withColumn("owner", F.coalesce("owner", free))) \
        .groupBy("league_id", "owner", "position").agg(F.sum("n").alias("n")).where("n > 0")
    return facet_counts(named, ["league_id"], {"owner": list(owners), "position": list(positions)}, rows="n")


PITCH_METRICS = ["stuff_plus", "location_plus", "pitching_plus"]


def board_slider_bounds(resolved: DataFrame) -> DataFrame:
    """The range of each pitch metric on every expert sheet; 0 in all three means that there is no data."""
    missing = F.lit(True)
    for c in PITCH_METRICS:
        missing = missing & (F.coalesce(F.col(c), F.lit(1.0)) == 0)
    told = resolved.select("sheet_id", *[F.when(~missing, F.col(c)).alias(c) for c in PITCH_METRICS])
    return range_bounds(told, ["sheet_id"], PITCH_METRICS, count="pitchers")


#: Photo panels on a page: three rows of nine.
PANELS = 27


def on_panels(resolved: DataFrame, panels: int = PANELS) -> DataFrame:
    """Each sheet's pitchers in rank order with their ``page`` and ``panel``, which are the same in every league."""
    columns = ["expert_rank", "mlb_id", "injury_risk", *PITCH_METRICS]
    place = F.row_number().over(Window.partitionBy("sheet_id").orderBy(*[F.col(c).asc_nulls_last() for c in columns])) - 1
    return resolved.dropDuplicates(["sheet_id", *columns]).withColumn("_place", place) \
        .withColumn("page", (F.floor(F.col("_place") / panels) + 1).cast("int")) \
        .withColumn("panel", (F.col("_place") % panels + 1).cast("int")).drop("_place")


def pitcher_panels(board: DataFrame) -> DataFrame:
    """The board of pitchers ``on_panels`` with their photos."""
    return board.select("league_id", "sheet_id", "page", "panel", "expert_rank", "mlb_id", "name", "age", "injury_risk",
                        "owner", *PITCH_METRICS, template_column(PHOTO_TEMPLATE).alias("photo_url"))


def board_sorted_page(players: DataFrame, rosters: DataFrame, page: int = 1, page_size: int = 25) -> DataFrame:
    """One page per league and source, by dollars (highest first, nulls last).

    Owners do not change the order, so players are placed before leagues list them.
    """
    paged = sorted_page(players, ["projection_source"],
                        [F.col("dollars").desc_nulls_last(), F.col("fangraphs_id").asc()],
                        page, page_size)
    return once_per_key(_leagues(rosters), paged).select(
        "league_id", "projection_source", F.col("page_position").cast("int").alias("page_position"),
        "fangraphs_id", "player_name", "dollars")
