"""Every job runs on the small tables with nulls, repeated rows and repeated keys,
and returns one row per key where the job promises a key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rotolake import jobs
from tests.conftest import tables

KEYS = {
    "active_roster": ["league_id", "cbs_id", "mlb_id"],
    "batting_standings": ["league_id", "projection_source", "cbs_team_name"],
    "pitching_standings": ["league_id", "projection_source", "cbs_team_name"],
    "overall_standings": ["league_id", "projection_source", "cbs_team_name"],
    "consensus_bat_ranks": ["league_id", "cbs_team_name"],
    "consensus_pitch_ranks": ["league_id", "cbs_team_name"],
    "consensus_overall_ranks": ["league_id", "cbs_team_name"],
    "forecast_ingest": ["stats_type", "projection_source", "fangraphs_id"],
    "forecast_source_partitions": ["stats_type", "projection_source", "fangraphs_id"],
    "forecast_stream_latest": ["projection_source", "fangraphs_id"],
    "projection_rates": ["projection_source", "fangraphs_id"],
    "batting_category_lines": ["projection_source", "fangraphs_id"],
    "category_stat_lines": ["projection_source", "fangraphs_id"],
    "projection_disagreement": ["player_name"],
    "keeper_history_build": None,
    "keeper_file_stream_ingest": ["league_id", "season", "cbs_id"],
    "historical_rosters_build": ["league_id", "season", "cbs_id", "draft_type"],
    "auction_stream_upsert": ["league_id", "season", "cbs_id"],
    "auction_quality_report": ["league_id", "season"],
    "team_identity_history": ["league_id", "cbs_team_id", "season", "team_name"],
    "keeper_rollover": ["league_id", "cbs_id"],
    "reliever_reclassification": ["league_id", "cbs_id"],
    "owner_spend_current": ["league_id", "cbs_team_name"],
    "unprojected_roster_players": ["league_id", "cbs_id", "fangraphs_id"],
    "big_spend_profile": ["league_id", "season", "cbs_team_name"],
    "league_spend_split": ["league_id", "season"],
    "league_spend_split_percent": ["league_id", "season"],
    "owner_spend_history": ["league_id", "cbs_team_name"],
    "reliever_spend_vs_result": ["league_id", "season", "cbs_team_name"],
    "reliever_production": ["league_id", "season", "cbs_team_name"],
    "priciest_relievers": None,
    "reliever_market": ["league_id", "season"],
    "cross_league_player_prices": ["season", "cbs_id"],
    "approx_salary_quantiles": ["season", "primary_position"],
    "approx_distinct_players": ["league_id"],
    "most_bought_players": ["cbs_id"],
    "standings_history_load": ["league_id", "season", "cbs_team_name", "stat_type"],
    "standings_wide": ["league_id", "season", "cbs_team_name"],
    "multi_league_standings_history": ["league_id", "season", "cbs_team_name", "stat_type"],
    "season_total_points": ["league_id", "season", "cbs_team_name"],
    "player_master": ["mlb_id", "league_id"],
    "name_duplicates": ["folded_name"],
    "player_links": ["mlb_id"],
    "player_age": ["mlb_id"],
    "unmatched_roster_ids": ["cbs_id"],
    "player_identity_clusters": ["identifier"],
    "prospect_id_map": ["player_key", "mlbamid"],
    "prospect_board": ["minormasterid", "league_id"],
    "pitching_actual_lines": ["mlb_id", "season"],
    "valuation_ingest": ["request_id", "playerid"],
    "valuation_fetch_audit": ["source_code", "stats_type", "teams", "budget", "bat_split"],
    "value_summary_with_history": ["stats_type", "playerid"],
    "value_vs_market": ["request_id", "playerid"],
    "split_sensitivity": None,
    "auction_surplus": ["league_id", "request_id", "cbs_id"],
    "keeper_surplus": None,
    "rank_sheet_rows": None,
    "resolve_player_ids": None,
    "expert_rank_resolution": None,
    "pitcher_board": None,
    "pitcher_board_build": None,
    "pitcher_board_with_values": None,
    "free_agent_screen": None,
    "board_range_filter": None,
    "batter_board": ["league_id", "projection_source", "fangraphs_id"],
    "board_facet_filter": ["league_id", "projection_source", "fangraphs_id"],
    "board_text_search": ["league_id", "projection_source", "fangraphs_id"],
    "board_sorted_page": ["league_id", "projection_source", "page_position"],
    "projected_standings_refresh": ["league_id", "projection_source", "cbs_team_name"],
    "post_auction_review": ["league_id", "cbs_team_name"],
    "draft_prep_report": None,
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, tables("odd"))
    keys = KEYS[name]
    if keys is None:
        df.count()
        return
    dup = df.groupBy(*[F.col(k) for k in keys]).count().where("count > 1")
    assert dup.count() == 0, dup.limit(5).collect()
