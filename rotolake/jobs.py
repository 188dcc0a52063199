"""Every job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the league tables as ``<name>.parquet``
(see ``rotolake.sources.tables.SCHEMAS``).  Each function loads what it
needs with schema checks, runs the plan and returns the result DataFrame
without collecting it.  Jobs that write tables take the folder as ``out_dir``;
a later run into the same folder adds to what is stored there.  Without it
each run has a new folder under the shared checkpoint folder.  Boards and
valuations take their settings (source, team count, budget, batting split,
filters, page) as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolake.operators.search import block_index, in_blocks, search_columns
from rotolake.plans import boards as bd
from rotolake.plans import forecasts as fc
from rotolake.plans import history as hi
from rotolake.plans import identity as ident
from rotolake.plans import quality as qa
from rotolake.plans import reports as rp
from rotolake.plans import roles
from rotolake.plans import rosters as ro
from rotolake.plans import spending as sp
from rotolake.plans import standings as st
from rotolake.plans import valuation as va
from rotolake.plans import gains, landing, market, odds, pickups
from rotolake.session import work_dir
from rotolake.sources.files import read_sources
from rotolake.sources.sinks import load_or_compute
from rotolake.sources.tables import Tables, job, table_path


# -- forecasts ---------------------------------------------------------------

def _history(t: Tables) -> DataFrame:
    return ro.historical_rosters(t.auction_results, t.keeper_files, t.legacy_keepers)


def _purchases(t: Tables) -> DataFrame:
    return ro.clean_auction_results(t.auction_results).select(*ro.ROSTER_COLUMNS)


def _keepers(t: Tables) -> DataFrame:
    return ro.keeper_history(t.keeper_files, t.legacy_keepers)


def _values(t: Tables) -> DataFrame:
    return va.valuation_ingest(t.valuation_payloads)


def _standings_history(t: Tables) -> DataFrame:
    return hi.standings_history(t.team_standings)


@job
def forecast_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands current forecasts (upsert, per-source CSV, snapshot) and returns them."""
    t = Tables(spark, tables_dir)
    out = landing.land_forecasts(spark, t.bat_projections, t.pit_projections,
                                 out_dir or work_dir(spark, "forecast_ingest"))
    return spark.read.parquet(out["forecasts"]).select(
        "stats_type", *fc.COMMON, *fc.INGEST_STATS)


@job
def valued_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current forecasts of the sources that have modelled dollars; other sources' folders are not read."""
    t = Tables(spark, tables_dir)
    out = landing.land_forecasts(spark, t.bat_projections, t.pit_projections,
                                 out_dir or work_dir(spark, "valued_forecasts"))
    valued = _values(t).where(F.col("dollars").isNotNull()).select("stats_type", "projection_source")
    return read_sources(spark, out["forecasts"], valued).select("stats_type", *fc.COMMON, *fc.INGEST_STATS)


@job
def forecast_source_partitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports current forecasts as per-source CSV folders and reads them back."""
    t = Tables(spark, tables_dir)
    out = landing.land_forecasts(spark, t.bat_projections, t.pit_projections,
                                 out_dir or work_dir(spark, "forecast_source_partitions"))
    return landing.read_forecast_csv(spark, out["csv"]).select(
        "stats_type", "projection_source", "fangraphs_id", "player_name", "pulled_at")


@job
def projection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate appearances per game and each counting stat per plate appearance, per source and batter."""
    t = Tables(spark, tables_dir)
    return fc.projection_rates(fc.current_forecasts(
        t.bat_projections, ["player_name", "PA", "G", "AB", "H", "R", "HR", "RBI", "SB"]))


@job
def category_stat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pitching forecasts cut to the scoring categories, with saves plus holds."""
    t = Tables(spark, tables_dir)
    return fc.pitching_category_lines(fc.current_forecasts(
        t.pit_projections, ["player_name", "IP", "W", "SO", "SV", "HLD", "ERA", "WHIP"]))


@job
def batting_category_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current batting forecasts cut to the scoring categories and the parts of OBP."""
    t = Tables(spark, tables_dir)
    return fc.batting_category_lines(fc.current_forecasts(
        t.bat_projections, ["player_name", *fc.BATTING_LINE]))


@job
def projection_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batters forecast for 400+ PA by every source, by how much three sources disagree on wRC+."""
    t = Tables(spark, tables_dir)
    return fc.projection_disagreement(fc.current_forecasts(
        t.bat_projections, ["player_name", "PA", "wRC_plus"]))


# -- projected standings -----------------------------------------------------

@job
def active_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active roster rows split into batters and pitchers, with MLB and forecast IDs."""
    t = Tables(spark, tables_dir)
    return st.active_roster(t.rosters, t.player_ids)


@job
def batting_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rotisserie batting totals and points per league, forecast source and team."""
    t = Tables(spark, tables_dir)
    return st.batting_standings(st.active_roster(t.rosters, t.player_ids),
                                fc.current_forecasts(t.bat_projections, st.BAT_TOTALS))


@job
def pitching_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rotisserie pitching totals and points per league, forecast source and team."""
    t = Tables(spark, tables_dir)
    return st.pitching_standings(st.active_roster(t.rosters, t.player_ids),
                                 fc.current_forecasts(t.pit_projections, st.PIT_TOTALS))


@job
def overall_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting plus pitching points per league, source and team, ranked within each source."""
    return st.overall_standings(batting_standings(spark, tables_dir),
                                pitching_standings(spark, tables_dir))


@job
def consensus_bat_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league and team, the batting rank under each of seven sources and their mean."""
    return st.consensus_ranks(batting_standings(spark, tables_dir), "bat_rank",
                              st.BAT_SOURCES)


@job
def consensus_pitch_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league and team, the pitching rank under six sources and their mean."""
    return st.consensus_ranks(overall_standings(spark, tables_dir), "pitch_rank",
                              st.PIT_SOURCES)


@job
def consensus_overall_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league and team, the overall rank under six sources and their mean."""
    return st.consensus_ranks(overall_standings(spark, tables_dir), "rank", st.PIT_SOURCES)


@job
def best_pickups(spark: SparkSession, tables_dir: str, source: str = "Steamer", k: int = 10) -> DataFrame:
    """For every team, the unowned players whose addition would raise its projected points most."""
    t = Tables(spark, tables_dir)
    return pickups.best_pickups(t.rosters, t.player_ids,
                                fc.current_forecasts(t.bat_projections, ["player_name", *st.BAT_TOTALS]),
                                fc.current_forecasts(t.pit_projections, ["player_name", *st.PIT_TOTALS]), source, k)


@job
def unprojected_roster_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active players with no current forecast of their kind (the null-source group), and why."""
    t = Tables(spark, tables_dir)
    return roles.unprojected_roster_players(
        st.active_roster(t.rosters, t.player_ids),
        fc.current_forecasts(t.bat_projections, []), fc.current_forecasts(t.pit_projections, []))


@job
def reliever_reclassification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row with its forecast ID and corrected pitcher role."""
    t = Tables(spark, tables_dir)
    return roles.reclassify_relievers(t.rosters, t.player_ids,
                                      fc.current_forecasts(t.pit_projections, ["GS"]))


@job
def owner_spend_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current team: batting and pitching share of salary and relief spend after role correction."""
    return sp.owner_spend_current(reliever_reclassification(spark, tables_dir))


# -- keepers and roster history ----------------------------------------------

@job
def keeper_history_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands the keeper table (by season), its quarantine and archive; returns the table."""
    t = Tables(spark, tables_dir)
    out = landing.land_keepers(spark, t.keeper_files, t.legacy_keepers,
                               out_dir or work_dir(spark, "keeper_history_build"))
    return landing.read_keepers(spark, out["keepers"])


@job
def historical_rosters_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands the roster table (upsert by league, season, player) and returns it."""
    t = Tables(spark, tables_dir)
    out = landing.land_rosters(spark, t.auction_results, t.keeper_files, t.legacy_keepers,
                               out_dir or work_dir(spark, "historical_rosters_build"))
    return landing.read_rosters(spark, out["rosters"])


@job
def team_identity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names used by each league team ID per season, exposing renames."""
    return ro.team_identity_history(Tables(spark, tables_dir).keeper_files)


@job
def keeper_rollover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rostered player's salary, owner and contract year rolled to next season."""
    return ro.keeper_rollover(Tables(spark, tables_dir).rosters)


@job
def auction_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the quarantine of repeated, superseded and flawed purchases; returns the counts."""
    t = Tables(spark, tables_dir)
    landing.land_auction_quarantine(t.auction_results, out_dir or work_dir(spark, "auction_quality_report"))
    return qa.auction_quality_report(t.auction_results)


# -- spending ----------------------------------------------------------------

@job
def big_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league, season and team: top salary and players at 30+ and 40+."""
    return sp.big_spend_profile(_history(Tables(spark, tables_dir)))


@job
def league_spend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting and pitching share of money per league and season 2019-2023, plus a mean row."""
    return sp.league_spend_split(_history(Tables(spark, tables_dir)))


@job
def league_spend_split_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The league spending split as whole-percent text."""
    return sp.league_spend_split_percent(league_spend_split(spark, tables_dir))


@job
def owner_spend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's batting share of spending per season, one column per season."""
    return sp.owner_spend_history(_history(Tables(spark, tables_dir)))


@job
def reliever_spend_vs_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relief spend and count per team and season beside its saves-plus-holds result."""
    return sp.reliever_spend_vs_result(_history(Tables(spark, tables_dir)),
                                       _standings_history(Tables(spark, tables_dir)))


@job
def reliever_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves and saves-plus-holds produced by each team's rostered relievers."""
    t = Tables(spark, tables_dir)
    return sp.reliever_production(_history(Tables(spark, tables_dir)), t.player_ids,
                                  t.pitching_actuals)


@job
def priciest_relievers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relievers whose salary rank in their league-season is below 5."""
    return sp.priciest_relievers(_history(Tables(spark, tables_dir)))


@job
def reliever_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per league and season: average and top reliever salary and counts at 10, 15 and 20."""
    return sp.reliever_market(_history(Tables(spark, tables_dir)))


@job
def auction_timeline(spark: SparkSession, tables_dir: str, budget: int = 270) -> DataFrame:
    """Every purchase in the order bought, with what its team and league had spent by then."""
    t = Tables(spark, tables_dir)
    return sp.auction_timeline(ro.clean_auction_results(t.auction_results), _keepers(t), budget)


@job
def cross_league_player_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and player: purchases across leagues and the price paid."""
    return sp.cross_league_player_prices(_purchases(Tables(spark, tables_dir)))


@job
def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile salary per season and position."""
    return sp.approx_salary_quantiles(_history(Tables(spark, tables_dir)))


@job
def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct players each league has rostered."""
    return sp.approx_distinct_players(_history(Tables(spark, tables_dir)))


@job
def most_bought_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 players bought in the most league-seasons."""
    return sp.most_bought_players(_purchases(Tables(spark, tables_dir)))


# -- standings history -------------------------------------------------------

@job
def standings_history_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands standings long (by season) and wide; returns the long table."""
    t = Tables(spark, tables_dir)
    out = landing.land_standings(spark, t.team_standings, out_dir or work_dir(spark, "standings_history_load"))
    return spark.read.parquet(out["standings"]).select(
        "league_id", F.col("season").cast("int"), "cbs_team_name", "stat_type", "value",
        "stat_rank", "scraped_at")


@job
def standings_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final standings with one value column per scoring category."""
    return hi.standings_wide(_standings_history(Tables(spark, tables_dir)))


@job
def multi_league_standings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category points recomputed from scraped values, beside the reported points."""
    return hi.recomputed_points(_standings_history(Tables(spark, tables_dir)))


@job
def season_total_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final points total and place per league, season and team."""
    return hi.season_total_points(_standings_history(Tables(spark, tables_dir)))


@job
def category_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one standings point costs in each league and category."""
    return hi.category_gaps(_standings_history(Tables(spark, tables_dir)))


@job
def champions_roll(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Champions of every league and season, with owner, margin and titles so far.

    The roll in ``out_dir`` is loaded again until standings or team listings change.
    """
    t = Tables(spark, tables_dir)
    return load_or_compute(
        spark, out_dir or work_dir(spark, "champions_roll"),
        lambda: hi.champions_roll(hi.season_total_points(_standings_history(t)), hi.first_team_listing(t.historical_teams)),
        inputs=[table_path(tables_dir, name) for name in ("team_standings", "historical_teams")])


@job
def standings_gain_values(spark: SparkSession, tables_dir: str, source: str = "Steamer") -> DataFrame:
    """Every forecast of one source in each league's currency: the standings points it adds."""
    t = Tables(spark, tables_dir)
    return gains.standings_gain_values(
        st.active_roster(t.rosters, t.player_ids), fc.current_forecasts(t.bat_projections, ["player_name", *st.BAT_TOTALS]),
        fc.current_forecasts(t.pit_projections, ["player_name", *st.PIT_TOTALS]),
        hi.category_gaps(_standings_history(t)), t.rosters, source)


@job
def title_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's chance to win its league when any forecast of a player may come true."""
    t = Tables(spark, tables_dir)
    return odds.title_odds(st.active_roster(t.rosters, t.player_ids), fc.current_forecasts(t.bat_projections, st.BAT_TOTALS),
                           fc.current_forecasts(t.pit_projections, st.PIT_TOTALS))


# -- identity ----------------------------------------------------------------

@job
def player_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ID crosswalk with each player's league rosters attached."""
    t = Tables(spark, tables_dir)
    return ident.player_master(t.player_ids, t.rosters)


@job
def name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded names shared by several recent players (unsafe for matching)."""
    return ident.name_duplicates(Tables(spark, tables_dir).player_ids)


@job
def player_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile and photo links per player; null when the ID is missing."""
    return ident.player_links(Tables(spark, tables_dir).player_ids)


@job
def player_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's age in completed years on the as-of date."""
    return ident.player_age(Tables(spark, tables_dir).player_ids)


@job
def unmatched_roster_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League player IDs the crosswalk cannot resolve, with how often they occur."""
    t = Tables(spark, tables_dir)
    return ident.unmatched_roster_ids(t.rosters, t.auction_results, t.player_ids)


@job
def prospect_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prospect's forecast-site ID paired with its MLB ID."""
    return ident.prospect_id_map(Tables(spark, tables_dir).prospects)


@job
def prospect_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current prospects in rank order with each league's owner, salary and contract year."""
    t = Tables(spark, tables_dir)
    return ident.prospect_board(t.prospects, t.player_ids, t.rosters)


@job
def player_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every provider identifier with the player cluster it belongs to."""
    t = Tables(spark, tables_dir)
    return ident.player_identity_clusters(t.player_ids, t.prospects)


@job
def pitching_actual_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season pitching actuals cut to the scoring categories, IDs as text."""
    return ident.pitching_actual_lines(Tables(spark, tables_dir).pitching_actuals)


# -- valuations --------------------------------------------------------------

@job
def valuation_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands valuations by source (quarantining failures); returns the valuation rows."""
    t = Tables(spark, tables_dir)
    out = landing.land_valuations(spark, t.valuation_payloads, out_dir or work_dir(spark, "valuation_ingest"))
    return spark.read.parquet(out["valuations"]).select(
        *[F.col(c).cast("string").alias(c) if c == "projection_source" else F.col(c)
          for c in va.VALUE_COLUMNS])


@job
def valuation_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valuation request setting: responses, failures, empties and whether the latest is usable."""
    return va.valuation_fetch_audit(Tables(spark, tables_dir).valuation_payloads)


@job
def value_summary_with_history(spark: SparkSession, tables_dir: str, teams: int = 12, budget: int = 270,
                               bat_split: int = 60) -> DataFrame:
    """Per player: dollars summarised over sources beside past seasons' dollars."""
    return va.value_summary_with_history(_values(Tables(spark, tables_dir)), teams, budget, bat_split)


@job
def value_vs_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each valuation response: dollar rank, draft-position rank and their gap."""
    return va.value_vs_market(_values(Tables(spark, tables_dir)))


@job
def split_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How batter dollars change between a 61% and a 64% batting split, at global ranks 1, 25, 50, 100."""
    return va.split_sensitivity(_values(Tables(spark, tables_dir)))


@job
def rest_of_season_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each player's dollars changed from the preseason to the rest-of-season forecast of a source."""
    return va.rest_of_season_changes(_values(Tables(spark, tables_dir)))


@job
def auction_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This season's auction buys with positive modelled dollars: dollars minus price."""
    t = Tables(spark, tables_dir)
    return va.auction_surplus(_values(Tables(spark, tables_dir)), t.player_ids,
                              _purchases(Tables(spark, tables_dir)))


@job
def keeper_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This season's keepers valued against their salary, per valuation response."""
    t = Tables(spark, tables_dir)
    return va.keeper_surplus(_values(Tables(spark, tables_dir)), t.player_ids,
                             _keepers(Tables(spark, tables_dir)))


@job
def league_spend_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each league's money of this season, keepers and auction, spent on batters and pitchers."""
    return sp.league_spend_season(_history(Tables(spark, tables_dir)))


@job
def first_team_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team of a league and season as its first listing names it."""
    return hi.first_team_listing(Tables(spark, tables_dir).historical_teams)


# -- prices in context -------------------------------------------------------

@job
def forecast_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's forecast line beside draft position and dollars, with both ranks and their gap."""
    t = Tables(spark, tables_dir)
    return market.forecast_value_lines(fc.forecast_ingest(t.bat_projections, t.pit_projections), _values(t))


@job
def reliever_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rostered reliever since 2022 with salary, contract and that season's pitching line."""
    t = Tables(spark, tables_dir)
    return market.reliever_detail(_history(t), t.player_ids, t.pitching_actuals)


@job
def prospect_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed prospect's price, contract and owner in every league that held them that season."""
    t = Tables(spark, tables_dir)
    return market.prospect_prices(t.prospects, _history(t), t.player_ids)


@job
def spending_and_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every team of a past season spent its money beside where it finished."""
    t = Tables(spark, tables_dir)
    return market.spending_and_finish(_history(t), season_total_points(spark, tables_dir))


@job
def keeper_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keepers' salaries against the dollars they turned out to be worth, per league and season."""
    t = Tables(spark, tables_dir)
    return market.keeper_value_history(_keepers(t), t.player_ids, _values(t))


@job
def inflated_auction_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices of the players still open in each league once keepers are paid for."""
    t = Tables(spark, tables_dir)
    return market.inflated_auction_prices(_keepers(t), t.rosters, t.player_ids, _values(t))


# -- expert sheets and boards ------------------------------------------------

@job
def rank_sheet_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every expert ranking sheet as typed rows; writes the lines that do not fit to a quarantine."""
    return landing.land_rank_sheets(Tables(spark, tables_dir).rank_sheets,
                                    out_dir or work_dir(spark, "rank_sheet_rows")).select(
        "sheet_id", "player_name", "expert_rank", "injury_risk", "blurb", "stuff_plus",
        "location_plus", "pitching_plus", "dollars")


@job
def resolve_player_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked pitchers of every expert sheet with an MLB ID where one is certain; exports them as sorted CSV."""
    return expert_rank_resolution(spark, tables_dir, out_dir)


@job
def missing_id_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with nearly the same name for each ranked pitcher whose name led to no ID."""
    t = Tables(spark, tables_dir)
    return bd.missing_id_suggestions(bd.resolve_player_ids(t.rank_sheets, t.player_ids), t.player_ids)


@job
def pitcher_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ranked pitcher once per league with owner or Free Agent, salary, age and metrics."""
    t = Tables(spark, tables_dir)
    return bd.pitcher_board(bd.resolve_player_ids(t.rank_sheets, t.player_ids), t.player_ids, t.rosters)


@job
def free_agent_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unowned ranked pitchers with stuff, location and pitching metrics above 100."""
    return bd.free_agent_screen(pitcher_board(spark, tables_dir)).select(
        "league_id", "sheet_id", "expert_rank", "mlb_id", "name", "age", "stuff_plus",
        "location_plus", "pitching_plus")


@job
def board_range_filter(spark: SparkSession, tables_dir: str, stuff: tuple[float, float] = (100, 130),
                       age: tuple[int, int] = (21, 30)) -> DataFrame:
    """The pitcher board within stuff-metric and age ranges."""
    return bd.pitcher_board_range(pitcher_board(spark, tables_dir), stuff, age).select(
        "league_id", "sheet_id", "expert_rank", "mlb_id", "age", "stuff_plus")


@job
def pitcher_board_with_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pitcher board with each pitcher's dollar summary and last season's dollars."""
    t = Tables(spark, tables_dir)
    valued = bd.with_pitcher_values(bd.resolve_player_ids(t.rank_sheets, t.player_ids), t.player_ids,
                                    value_summary_with_history(spark, tables_dir))
    return bd.pitcher_board(valued, t.player_ids, t.rosters, details=bd.PITCHER_VALUES).select(
        "league_id", "sheet_id", "expert_rank", "mlb_id", "owner", *bd.PITCHER_VALUES)


@job
def batter_board(spark: SparkSession, tables_dir: str, source: str = "Steamer", teams: int = 12, budget: int = 270,
                 bat_split: int = 60) -> DataFrame:
    """One source's batting forecasts once per league with dollars, owner, position and age."""
    t = Tables(spark, tables_dir)
    return bd.batter_board(_batters(t, source, teams, budget, bat_split), t.player_ids, t.rosters).drop("team")


def _batters(t: Tables, source: str = "Steamer", teams: int = 12, budget: int = 270, bat_split: int = 60) -> DataFrame:
    return bd.batters(fc.current_forecasts(t.bat_projections, ["player_name", "team", *bd.BOARD_STATS, "OBP"]),
                      _values(t), t.player_ids, source, teams, budget, bat_split)


@job
def board_facet_filter(spark: SparkSession, tables_dir: str, owners: tuple[str, ...] = ("Free Agent",),
                       positions: tuple[str, ...] = ("OF", "SS"), **board) -> DataFrame:
    """The batter board (its settings in ``board``) filtered by chosen owners and positions."""
    return bd.board_facet_filter(batter_board(spark, tables_dir, **board), owners, positions)


@job
def board_text_search(spark: SparkSession, tables_dir: str, term: str = "ar", **board) -> DataFrame:
    """The batter board (its settings in ``board``) searched for a term in name, owner, team and position."""
    t = Tables(spark, tables_dir)
    return bd.board_text_search(bd.batter_board(_batters(t, **board), t.player_ids, t.rosters), term)


@job
def board_filter_choices(spark: SparkSession, tables_dir: str, owners: tuple[str, ...] = ("Free Agent",),
                         positions: tuple[str, ...] = ("OF", "SS"), **board) -> DataFrame:
    """The owners and positions to choose from on the batter board, with the players each choice would show."""
    t = Tables(spark, tables_dir)
    return bd.board_filter_choices(_batters(t, **board), t.player_ids, t.rosters, owners, positions)


@job
def board_slider_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range that each slider of the pitcher board must reach, taken from the data."""
    t = Tables(spark, tables_dir)
    return bd.board_slider_bounds(bd.resolve_player_ids(t.rank_sheets, t.player_ids))


@job
def pitcher_panels(spark: SparkSession, tables_dir: str, seen_since: int = 2018) -> DataFrame:
    """Ranked pitchers as pages of photo panels, with details only for those seen since a season."""
    t = Tables(spark, tables_dir)
    seen = t.player_ids.where(F.col("season") >= seen_since)
    placed = bd.on_panels(bd.resolve_player_ids(t.rank_sheets, seen))
    # Repeated rows of a player or roster would show a panel twice.
    return bd.pitcher_panels(bd.pitcher_board(placed, seen.distinct(), t.rosters.distinct(), details=["page", "panel"]))


@job
def pitcher_column_search(spark: SparkSession, tables_dir: str, name: str = "ar", injury_risk: str = "o",
                          owner: str = "free", out_dir: str | None = None) -> DataFrame:
    """The pitcher board searched with a term for each text column, by an index stored with the board.

    Board and index in ``out_dir`` serve all searches until an input table changes.
    The stored board has one row for all leagues in which a pitcher is free; those
    that a search finds are then listed for each league.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "pitcher_column_search")
    state = {"inputs": [table_path(tables_dir, table) for table in ("rank_sheets", "player_ids", "rosters")],
             "settings": {"as_of": bd.AS_OF, "rows": "pitcher_list"}}
    terms = {"name": name, "injury_risk": injury_risk, "owner": owner}
    board = load_or_compute(spark, f"{out}/board", lambda: in_blocks(
        bd.pitcher_list(bd.resolve_player_ids(t.rank_sheets, t.player_ids), t.player_ids, t.rosters),
        "name", "league_id"), partition_by=["block"], **state)
    index = load_or_compute(spark, f"{out}/index", lambda: block_index(board, list(terms)), partition_by=["field"], **state)
    return bd.in_all_leagues(search_columns(board, index, terms), t.rosters).select(
        "league_id", "sheet_id", "expert_rank", "mlb_id", "name", "injury_risk", "owner")


@job
def board_sorted_page(spark: SparkSession, tables_dir: str, page: int = 1, page_size: int = 25, **board) -> DataFrame:
    """One page of batter-board rows per league, by dollars; ``board`` holds the board's settings."""
    t = Tables(spark, tables_dir)
    return bd.board_sorted_page(_batters(t, **board), t.rosters, page, page_size)


@job
def projected_standings_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes batting, pitching, per-league and consensus standings; returns the standings."""
    t = Tables(spark, tables_dir)
    out = landing.publish_projected_standings(
        spark, st.active_roster(t.rosters, t.player_ids),
        fc.current_forecasts(t.bat_projections, st.BAT_TOTALS),
        fc.current_forecasts(t.pit_projections, st.PIT_TOTALS),
        out_dir or work_dir(spark, "projected_standings_refresh"))
    return spark.read.parquet(out["standings"]).select(
        F.col("league_id").cast("bigint"), "projection_source", "cbs_team_name", "bat_points",
        "pitch_points", "total_points", "bat_rank", "pitch_rank", "rank")


@job
def expert_rank_resolution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the resolved expert ranks (sorted CSV export and table); returns them."""
    t = Tables(spark, tables_dir)
    out = landing.export_expert_ranks(spark, t.rank_sheets, t.player_ids,
                                      out_dir or work_dir(spark, "expert_rank_resolution"))
    return spark.read.parquet(out["expert_ranks"])


# -- streaming ingests -------------------------------------------------------

# Landed files consumed per micro-batch: bounds batch size when one league's
# purchases arrive in a burst.
STREAM_FILES_PER_BATCH = 200


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream checkpoint: one per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


@job
def forecast_stream_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams batting forecast pulls into the current-forecast table; returns the table."""
    from rotolake.streaming import streams

    work = out_dir or work_dir(spark, "forecast_stream_latest")
    pulls = streams.table_stream(spark, tables_dir, "bat_projections")
    streams.forecast_stream(spark, pulls, f"{work}/current", f"{work}/checkpoint").awaitTermination()
    current = spark.read.parquet(f"{work}/current")
    return current.select("projection_source", "fangraphs_id", "player_name", "pulled_at",
                          "PA", "R", "HR", "RBI", "SB", "OBP")


@job
def auction_stream_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams purchases into the roster table (repeats once, corrections applied)."""
    from rotolake.streaming import streams

    work = out_dir or work_dir(spark, "auction_stream_upsert")
    purchases = streams.table_stream(spark, tables_dir, "auction_results",
                                     max_files_per_trigger=STREAM_FILES_PER_BATCH)
    streams.auction_stream(spark, purchases, f"{work}/rosters", f"{work}/checkpoint").awaitTermination()
    table = spark.read.parquet(f"{work}/rosters")
    return table.select("league_id", F.col("season").cast("int"), "cbs_id", "cbs_team_name",
                        "primary_position", "salary", "recorded_at")


@job
def keeper_file_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams landed keeper documents into the keeper table; returns the keeper rows."""
    from rotolake.streaming import streams

    work = out_dir or work_dir(spark, "keeper_file_stream_ingest")
    files = streams.table_stream(spark, tables_dir, "keeper_files")
    streams.keeper_stream(spark, files, f"{work}/keepers", f"{work}/quarantine",
                          f"{work}/checkpoint",
                          state_partitions=_state_partitions(spark)).awaitTermination()
    rows = streams.read_keeper_stream_table(spark, f"{work}/keepers")
    return rows.select(F.col("league_id").cast("bigint"), F.col("season").cast("int"), "cbs_id",
                       "cbs_player_name", "cbs_team_name", "cbs_team_id", "primary_position",
                       "salary")


# -- reports -----------------------------------------------------------------

@job
def pitcher_board_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds the per-league pitcher board with dollars and links, written by league."""
    t = Tables(spark, tables_dir)
    resolved = bd.resolve_player_ids(t.rank_sheets, t.player_ids)
    detailed = rp.pitcher_details(resolved, t.player_ids, va.value_summary_with_history(_values(t)))
    board = bd.pitcher_board(detailed, t.player_ids, t.rosters,
                             details=[c for c in detailed.columns if c not in resolved.columns], together=True)
    out = out_dir or work_dir(spark, "pitcher_board_build")
    # Each league's rows are made together, so they are written without moving them.
    board.write.mode("overwrite").partitionBy("league_id").parquet(out)
    return spark.read.parquet(out).select(F.col("league_id").cast("bigint"),
                                          *[c for c in board.columns if c != "league_id"])


@job
def post_auction_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team after the auction: money split, relief spend and bargains bought."""
    t = Tables(spark, tables_dir)
    return rp.post_auction_review(reliever_reclassification(spark, tables_dir), t.rosters,
                                  t.player_ids, _values(t))


@job
def draft_prep_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines for the coming draft: keepers, spending, reliever market and league-wide lists."""
    t = Tables(spark, tables_dir)
    return rp.draft_prep_report(
        _history(t), _standings_history(t), t.pitching_actuals, t.prospects, _values(t),
        fc.current_forecasts(t.bat_projections, ["player_name", "PA", "wRC_plus"]))
