"""Second loads into stored tables: new keys are added, old ones stay, newer rows win."""

from __future__ import annotations

import datetime
import json

from rotolake.plans import landing
from rotolake.plans.landing import land_rank_sheets, land_valuations
from rotolake.plans.spending import league_spend_season
from tests.support import table


def _pulls(spark, *rows):
    return spark.createDataFrame(
        [(s, p, datetime.datetime(2024, 3, d), v) for s, p, d, v in rows],
        "source string, player string, pulled_at timestamp_ntz, value int")


def _stored(spark, table):
    return {(r.source, r.player): r.value for r in spark.read.parquet(table).collect()}


def test_season_spend_counts_missing_positions_as_batting(spark):
    rows = spark.createDataFrame([(1, 2024, "SP", 10), (1, 2024, None, 30), (1, 2023, "RP", 99), (2, 2024, "C", None)],
                                 "league_id long, season int, primary_position string, salary int")
    found = {r.league_id: (r.batting_pct, r.pitching_pct) for r in league_spend_season(rows).collect()}
    assert found == {1: (0.75, 0.25), 2: (None, None)}


def test_valuations_keep_every_category_that_arrives(spark, tmp_path):
    body = '{"data": [{"playerid": "1", "PlayerName": "A", "ADP": null, "Dollars": 3.5, "mHR": 1.25, "mTB": -2}]}'
    payloads = table(spark, "valuation_payloads", [{
        "request_id": 1, "source_code": "steamer", "stats_type": "bat", "teams": 12, "budget": 270, "bat_split": 60,
        "status_code": 200, "body": body, "fetched_at": datetime.datetime(2024, 3, 1)}])
    out = land_valuations(spark, payloads, str(tmp_path))
    row = spark.read.parquet(out["valuations"]).first()
    assert (row.dollars, row.adp, row.mHR, row.mTB) == (3.5, None, 1.25, -2.0)


def test_sheet_lines_that_do_not_fit_are_written_to_quarantine(spark, tmp_path):
    header = "player_name,expert_rank,injury_risk,blurb,stuff_plus,location_plus,pitching_plus,dollars"
    sheets = table(spark, "rank_sheets", [{
        "sheet_id": 1, "expert": "e", "edition": 1, "sheet_kind": "ranks",
        "content": f"{header}\r\nA,1,,,1,2,3,4\r\nB,first,,,1,2,3,4\r\n"}])
    assert [r.player_name for r in land_rank_sheets(sheets, str(tmp_path)).collect()] == ["A"]
    assert [r.line for r in spark.read.parquet(f"{tmp_path}/sheet_quarantine").collect()] == ["B,first,,,1,2,3,4"]


def test_a_corrected_keeper_replaces_the_stored_row(spark, tmp_path):
    """Keeper documents made up for this test: a later one corrects one player's salary."""
    def document(*keepers):
        body = {"keepers": [{"player_id": p, "name": p, "team_id": "1", "team_name": "A", "pri_pos": "OF", "pro_team": "X",
                             "salary": s} for p, s in keepers]}
        return table(spark, "keeper_files", [{"path": "keepers/2021_keepers(l7).json", "content": json.dumps({"body": body}),
                                              "landed_at": datetime.datetime(2021, 3, 1)}])

    none = table(spark, "auction_results", []), table(spark, "legacy_keepers", [])
    for files in (document(("1", "5"), ("2", "6"), ("2", "9")), document(("1", "8"))):
        out = landing.land_rosters(spark, none[0], files, none[1], str(tmp_path))
    rows = landing.read_rosters(spark, out["rosters"]).collect()
    assert sorted((r.cbs_id, r.salary) for r in rows) == [("1", 8), ("2", 6), ("2", 9)]
