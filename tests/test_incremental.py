"""Reruns and restarts: landing jobs and streams neither lose nor double input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rotolake.plans import landing
from rotolake.streaming import streams
from tests.support import table

T0 = dt.datetime(2024, 3, 1)


def _pull(fg, days, pa, source="ZiPS"):
    return {"projection_source": source, "fangraphs_id": fg, "player_name": fg, "season": 2024,
            "PA": pa, "pulled_at": T0 + dt.timedelta(days=days)}


def test_forecast_stream_resumes_and_never_takes_an_older_pull(spark, tmp_path):
    landing_dir, work = str(tmp_path / "landing"), str(tmp_path / "work")
    table(spark, "bat_projections", [_pull("a", 1, 500.0), _pull("a", 1, 500.0),
                                     _pull("b", 1, 300.0)]) \
        .write.mode("append").parquet(f"{landing_dir}/bat_projections")
    run = lambda: streams.forecast_stream(
        spark, streams.table_stream(spark, landing_dir, "bat_projections"),
        f"{work}/current", f"{work}/checkpoint").awaitTermination()
    run()
    # A later file holds an older pull of "a" and a newer pull of "b".
    table(spark, "bat_projections", [_pull("a", 0, 100.0), _pull("b", 2, 350.0),
                                     _pull("c", 0, 50.0)]) \
        .write.mode("append").parquet(f"{landing_dir}/bat_projections")
    run()
    run()  # nothing new: the table stays the same
    got = {r.fangraphs_id: r.PA for r in spark.read.parquet(f"{work}/current").collect()}
    assert got == {"a": 500.0, "b": 350.0, "c": 50.0}


def test_auction_stream_applies_late_corrections(spark, tmp_path):
    landing_dir, work = str(tmp_path / "landing"), str(tmp_path / "work")
    row = {"league_id": 1, "season": 2024, "draft_type": "auction ", "cbs_id": "p",
           "cbs_player_name": "P", "cbs_team_name": "Hawks ", "primary_position": "CF",
           "salary": 10, "contract_year": 1, "recorded_at": T0}
    table(spark, "auction_results", [row, row]).write.mode("append").parquet(f"{landing_dir}/auction_results")
    run = lambda: streams.auction_stream(
        spark, streams.table_stream(spark, landing_dir, "auction_results"),
        f"{work}/rosters", f"{work}/checkpoint").awaitTermination()
    run()
    newer = {**row, "salary": 12, "recorded_at": T0 + dt.timedelta(hours=1)}
    older = {**row, "salary": 3, "recorded_at": T0 - dt.timedelta(hours=1)}
    table(spark, "auction_results", [newer, older]).write.mode("append").parquet(f"{landing_dir}/auction_results")
    run()
    out = spark.read.parquet(f"{work}/rosters").collect()
    assert [(r.salary, r.cbs_team_name, r.primary_position, r.draft_type) for r in out] == \
        [(12, "Hawks", "OF", "Auction")]


def test_keeper_stream_processes_each_path_once(spark, tmp_path):
    landing_dir, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # Made-up keeper document for the test.
    doc = ('{"body":{"keepers":[{"player_id":"7","name":"A","team_id":"1","team_name":"H",'
           '"pri_pos":"C","pro_team":"X","salary":"5"}]}}')
    first = {"path": "keepers/2024_keepers(l9).json", "content": doc, "landed_at": T0}
    table(spark, "keeper_files", [first, {"path": "keepers/2023_keepers(l9).json",
                                          "content": doc[:30], "landed_at": T0}]) \
        .write.mode("append").parquet(f"{landing_dir}/keeper_files")
    run = lambda: streams.keeper_stream(
        spark, streams.table_stream(spark, landing_dir, "keeper_files"), f"{work}/keepers",
        f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    run()
    table(spark, "keeper_files", [first]).write.mode("append").parquet(f"{landing_dir}/keeper_files")
    run()
    assert streams.read_keeper_stream_table(spark, f"{work}/keepers").count() == 1
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_roster_landing_rerun_applies_corrections(spark, tmp_path):
    out = str(tmp_path)
    row = {"league_id": 1, "season": 2023, "draft_type": "Auction", "cbs_id": "p",
           "cbs_player_name": "P", "cbs_team_name": "H", "primary_position": "C", "salary": 10,
           "contract_year": 1, "recorded_at": T0}
    empty_files = table(spark, "keeper_files", [])
    legacy = table(spark, "legacy_keepers", [
        {"idLeague": 1, "yearSeason": 2019, "typeTransaction": "Keeper", "idPlayerCBS": "k",
         "namePlayerCBS": "K", "nameTeamCBS": "H", "salaryPlayer": 4, "contractPlayer": 1},
        {"idLeague": 1, "yearSeason": 2019, "typeTransaction": "Keeper", "idPlayerCBS": "k",
         "namePlayerCBS": "K", "nameTeamCBS": "H", "salaryPlayer": 6, "contractPlayer": 1}])
    landing.land_rosters(spark, table(spark, "auction_results", [row]), empty_files, legacy, out)
    fixed = {**row, "salary": 14, "recorded_at": T0 + dt.timedelta(days=1)}
    result = landing.land_rosters(spark, table(spark, "auction_results", [fixed]), empty_files,
                                  legacy, out)
    stored = landing.read_rosters(spark, result["rosters"])
    assert stored.where("draft_type = 'Auction'").first().salary == 14
    assert stored.where("draft_type = 'Keeper'").count() == 2


def test_keeper_landing_rerun_skips_written_seasons(spark, tmp_path):
    out = str(tmp_path)
    files = table(spark, "keeper_files", [])
    legacy = table(spark, "legacy_keepers", [
        {"idLeague": 1, "yearSeason": 2018, "typeTransaction": "Keeper", "idPlayerCBS": "k",
         "namePlayerCBS": "K", "nameTeamCBS": "H", "salaryPlayer": 4, "contractPlayer": 1}])
    first = landing.land_keepers(spark, files, legacy, out)
    landing.land_keepers(spark, files, legacy, out)
    assert landing.read_keepers(spark, first["keepers"]).count() == 1


def test_valuation_landing_skips_loaded_responses(spark, tmp_path):
    out = str(tmp_path)
    body = '{"data":[{"playerid":"1","PlayerName":"A","Dollars":5.0}]}'
    payloads = table(spark, "valuation_payloads", [
        {"request_id": 1, "fetched_at": T0, "source_code": "steamer", "stats_type": "bat",
         "teams": 12, "budget": 270, "bat_split": 60, "status_code": 200, "body": body},
        {"request_id": 2, "fetched_at": T0, "source_code": "atc", "stats_type": "bat",
         "teams": 12, "budget": 270, "bat_split": 60, "status_code": 500,
         "body": "<html>error</html>"}])
    landing.land_valuations(spark, payloads, out)
    result = landing.land_valuations(spark, payloads, out)
    assert spark.read.parquet(result["valuations"]).count() == 1
    assert spark.read.parquet(result["quarantine"]).select("request_id").collect()[0][0] == 2
    assert spark.read.parquet(result["valuations"]).select(F.col("mRBI")).count() == 1
