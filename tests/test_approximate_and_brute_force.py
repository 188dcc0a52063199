"""Jobs without reference SQL, checked against exact or brute-force answers."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rotolake import jobs
from rotolake.plans import rosters
from rotolake.sources.tables import Tables
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_players_within_two_percent(spark, scale):
    t = Tables(spark, tables(scale))
    hist = rosters.historical_rosters(t.auction_results, t.keeper_files, t.legacy_keepers)
    exact = {r.league_id: r.n for r in
             hist.groupBy("league_id").agg(F.count_distinct("cbs_id").alias("n")).collect()}
    got = {r.league_id: r.players for r in jobs.approx_distinct_players(spark, tables(scale)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_salary_quantiles_rank_error(spark, scale):
    t = Tables(spark, tables(scale))
    hist = rosters.historical_rosters(t.auction_results, t.keeper_files, t.legacy_keepers) \
        .where("salary is not null").toPandas()
    got = jobs.approx_salary_quantiles(spark, tables(scale)).toPandas()
    for r in got.itertuples():
        grp = hist[(hist.season == r.season) & (
            hist.primary_position.isna() if r.primary_position is None
            else hist.primary_position == r.primary_position)].salary.sort_values().tolist()
        assert r.n == len(grp)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in grp
            target = q * len(grp)
            lo, hi = grp.index(v), len(grp) - grp[::-1].index(v)   # ranks holding v
            assert lo - 0.01 * len(grp) - 1 <= target <= hi + 0.01 * len(grp) + 1


def test_most_bought_players_are_the_exact_top(spark):
    d = tables("sf0.1")
    got = jobs.most_bought_players(spark, d).toPandas()
    a = pq.read_table(f"{d}/auction_results.parquet").to_pandas()
    latest = a.drop_duplicates(["league_id", "season", "cbs_id"])
    counts = latest.groupby("cbs_id").size()
    assert len(got) == 100
    assert all(counts[r.cbs_id] == r["count"] for _, r in got.iterrows())
    assert got["count"].min() >= counts.sort_values(ascending=False).iloc[99]


def test_rank_sheet_rows_match_python_csv(spark):
    d = tables("sf0.1")
    sheets = pq.read_table(f"{d}/rank_sheets.parquet").to_pylist()
    expected = []
    for s in sheets:
        if s["sheet_kind"] != "ranks":
            continue
        reader = csv.DictReader(io.StringIO(s["content"].lstrip("﻿"), newline=""))
        for row in reader:
            def cell(k, cast=str):
                v = row[k]
                return None if v in ("#N/A", "") else cast(v)
            expected.append((s["sheet_id"], cell("player_name"), cell("expert_rank", int),
                             cell("injury_risk"), cell("blurb"), cell("stuff_plus", float),
                             cell("location_plus", float), cell("pitching_plus", float),
                             cell("dollars", float)))
    got = [tuple(r) for r in jobs.rank_sheet_rows(spark, d).collect()]
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_pitcher_board_matches_pandas(spark):
    d = tables("sf0.01")
    resolved = jobs.resolve_player_ids(spark, d).toPandas()
    ids = pq.read_table(f"{d}/player_ids.parquet").to_pandas()
    ros = pq.read_table(f"{d}/rosters.parquet").to_pandas()
    leagues = pd.DataFrame({"league_id": ros.league_id.unique()})
    b = leagues.merge(resolved, how="cross").merge(
        ids[["mlb_id", "cbs_id", "name", "birthdate"]], on="mlb_id", how="left")
    b = b.merge(ros[["league_id", "cbs_id", "cbs_team_name", "salary"]].dropna(subset=["cbs_id"]),
                on=["league_id", "cbs_id"], how="left")
    b["owner"] = b.cbs_team_name.fillna("Free Agent")
    as_of = dt.date(2024, 3, 26)
    b["age"] = [None if pd.isna(x) else as_of.year - x.year - ((as_of.month, as_of.day) < (x.month, x.day))
                for x in b.birthdate]
    exp = sorted((int(r.league_id), int(r.sheet_id), int(r.expert_rank), r.owner,
                  None if pd.isna(r.age) else int(r.age)) for r in b.itertuples())
    got = sorted((r.league_id, r.sheet_id, r.expert_rank, r.owner, r.age)
                 for r in jobs.pitcher_board(spark, d).collect())
    assert got == exp
