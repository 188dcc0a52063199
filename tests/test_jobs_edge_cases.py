"""Edge cases of the league jobs, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from rotolake.plans import boards, forecasts, roles, rosters, spending
from tests.support import table

TS = dt.datetime(2024, 3, 1, 12, 0)


def _roster(spark, players):
    """players: (team, cbs_id, eligible_position)."""
    return table(spark, "rosters", [
        {"league_id": 1, "cbs_team_name": team, "cbs_id": cid, "name": cid, "position": "X",
         "eligible_position": elig, "roster_status": "A", "salary": 1, "contract_year": 1}
        for team, cid, elig in players])


def _ids(spark, ids):
    return table(spark, "player_ids", [
        {"mlb_id": f"m{c}", "cbs_id": c, "fangraphs_id": fg, "name": c, "season": 2024}
        for c, fg in ids])


def test_reliever_reclassification(spark):
    roster = table(spark, "rosters", [
        {"league_id": 1, "cbs_team_name": "A", "cbs_id": c, "name": c, "position": pos,
         "roster_status": "A", "salary": 1, "contract_year": 1}
        for c, pos in (("r4", "RP"), ("r5", "RP"), ("rn", "RP"), ("s0", "SP"), ("c", "C"))])
    ids = _ids(spark, [("r4", "f4"), ("r5", "f5"), ("rn", None), ("s0", "f0"), ("c", "fc")])
    pulls = table(spark, "pit_projections", [
        {"projection_source": "THE BAT", "fangraphs_id": fg, "player_name": fg, "season": 2024,
         "GS": gs, "pulled_at": TS} for fg, gs in (("f4", 4.0), ("f5", 5.0), ("f0", 0.0))])
    out = roles.reclassify_relievers(roster, ids, forecasts.current_forecasts(pulls))
    got = {r.cbs_id: r.adjusted_position for r in out.collect()}
    assert got == {"r4": "RP", "r5": "SP", "rn": "SP", "s0": "SP", "c": "C"}


def test_keeper_rollover_rules(spark):
    roster = table(spark, "rosters", [
        {"league_id": 1, "cbs_team_name": "A", "cbs_id": "x", "salary": 10, "contract_year": 1},
        {"league_id": 1, "cbs_team_name": "A", "cbs_id": "y", "salary": 10, "contract_year": 3},
        {"league_id": 1, "cbs_team_name": None, "cbs_id": "z", "salary": 4, "contract_year": 1}])
    got = {r.cbs_id: (r.next_salary, r.next_owner, r.next_contract_year)
           for r in rosters.keeper_rollover(roster).collect()}
    assert got == {"x": (15, "A", 2), "y": (0, "Free Agent", 0), "z": (0, None, 1)}


def test_missing_position_counts_as_batting_money(spark):
    rows = spark.createDataFrame(
        [(1, 2021, "A", "SP", 10), (1, 2021, "A", "C", 20), (1, 2021, "A", None, 10)],
        "league_id bigint, season int, cbs_team_name string, primary_position string, salary int")
    out = spending.league_spend_split(rows).where("season = 2021").first()
    assert out.batting_pct == pytest.approx(0.75) and out.pitching_pct == pytest.approx(0.25)


def test_unknown_salary_makes_the_split_unknown(spark):
    rows = spark.createDataFrame(
        [(1, 2021, "A", "SP", 10), (1, 2021, "A", "C", None), (1, 2022, "A", "C", 5)],
        "league_id bigint, season int, cbs_team_name string, primary_position string, salary int")
    got = {r.season: r.batting_pct for r in spending.league_spend_split(rows).collect()}
    assert got == {2021: None, 2022: 1.0, None: None}


# Made-up expert sheets for the test: one ranks sheet and its stuff sheet.
RANKS = ("﻿player_name,expert_rank,injury_risk,blurb,stuff_plus,location_plus,"
         "pitching_plus,dollars\r\n"
         "José Peña,1,Low,\"Sinker, slider\",110,101,105,12.5\r\n"
         "Sam Twin,2,#N/A,,99,100,#N/A,\r\n"
         "Nobody Known,3,High,x,0,0,0,1\r\n")
STUFF = ("﻿player_name,MLBAMID,Team,stuff_plus_pitcher\r\n"
         "Ana Other,1234567.0,AAA,100\r\n")


def test_name_resolution_folds_accents_and_skips_shared_names(spark):
    sheets = table(spark, "rank_sheets", [
        {"sheet_id": 1, "expert": "E", "edition": 2024, "sheet_kind": "ranks", "content": RANKS},
        {"sheet_id": 2, "expert": "E", "edition": 2024, "sheet_kind": "stuff", "content": STUFF}])
    ids = table(spark, "player_ids", [
        {"mlb_id": "100", "name": "Jose Pena", "season": 2023},
        {"mlb_id": "200", "name": "Sam Twin", "season": 2023},
        {"mlb_id": "201", "name": "Sam Twin", "season": 2024}])
    got = {r.player_name: r.mlb_id for r in boards.resolve_player_ids(sheets, ids).collect()}
    assert got == {"José Peña": "100", "Sam Twin": None, "Nobody Known": None}


def test_keeper_documents_and_quarantine(spark):
    # Made-up keeper documents: one valid, one truncated, one without keepers.
    good = ('{"body":{"keepers":[{"player_id":"7","name":"N\\u00f1","team_id":"1",'
            '"team_name":" Hawks","pri_pos":"LF","pro_team":"X","salary":"12",'
            '"icons.injury":"IL"}]}}')
    files = table(spark, "keeper_files", [
        {"path": "keepers/2022_keepers(l55).json", "content": good, "landed_at": TS},
        {"path": "keepers/2023_keepers(l55).json", "content": good[:40], "landed_at": TS},
        {"path": "keepers/2024_keepers(l55).json", "content": '{"body":{"keepers":[]}}',
         "landed_at": TS}])
    legacy = table(spark, "legacy_keepers", [
        {"idLeague": 55, "yearSeason": 2016, "typeTransaction": "Keeper", "idPlayerCBS": "9",
         "namePlayerCBS": "Old", "nameTeamCBS": "Hawks", "slugPositionCBS": None,
         "salaryPlayer": 3, "contractPlayer": 2}] * 2)
    keepers = rosters.keeper_history(files, legacy).collect()
    assert len(keepers) == 2
    doc = [r for r in keepers if r.season == 2022][0]
    assert (doc.league_id, doc.cbs_player_name, doc.cbs_team_name, doc.primary_position,
            doc.salary) == (55, "Nñ", " Hawks", "OF", 12)
    from rotolake.sources.documents import keeper_quarantine, parse_keeper_files
    bad = keeper_quarantine(parse_keeper_files(files)).collect()
    assert [r.path for r in bad] == ["keepers/2023_keepers(l55).json"]


def test_dropped_keepers_leave_the_current_season_only(spark):
    # Made-up keeper documents for the test.
    doc = ('{"body":{"keepers":[{"player_id":"7","name":"Gone","team_id":"1","team_name":"H",'
           '"pri_pos":"C","pro_team":"X","salary":"5"}]}}')
    files = table(spark, "keeper_files", [
        {"path": "keepers/2024_keepers(l1).json", "content": doc, "landed_at": TS},
        {"path": "keepers/2023_keepers(l1).json", "content": doc, "landed_at": TS}])
    legacy = table(spark, "legacy_keepers", [])
    seasons = [r.season for r in rosters.keeper_history(files, legacy, dropped=["Gone"]).collect()]
    assert seasons == [2023]
