"""Name resolution and board derivatives against plain-Python versions."""

from __future__ import annotations

import csv
import io
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rotolake import jobs
from tests.conftest import tables


def fold(s: str) -> str:
    out = []
    for ch in s:
        base = unicodedata.normalize("NFD", ch)[0]
        out.append(base if base != ch and base.isascii() and base.isalpha() else ch)
    return "".join(out)


def _sheets(tables_dir):
    for s in pq.read_table(f"{tables_dir}/rank_sheets.parquet").to_pylist():
        rows = list(csv.DictReader(io.StringIO(s["content"].lstrip("﻿"), newline="")))
        yield s, rows


def _null(v):
    return None if v in ("#N/A", "") else v


def expected_resolution(tables_dir):
    stuff = defaultdict(set)
    sheets = list(_sheets(tables_dir))
    for s, rows in sheets:
        if s["sheet_kind"] == "stuff":
            for r in rows:
                name, mlb = _null(r["player_name"]), _null(r["MLBAMID"])
                if name is None:
                    continue
                key = (s["expert"], s["edition"], fold(name))
                stuff.setdefault(key, set())
                m = re.match(r"^(\d+)(\.0*)?$", (mlb or "").strip())
                if m:
                    stuff[key].add(m.group(1))
    by_name = defaultdict(list)
    for p in pq.read_table(f"{tables_dir}/player_ids.parquet").to_pylist():
        if p["season"] >= 2022:
            by_name[fold(p["name"])].append(p["mlb_id"])
    out = {}
    for s, rows in sheets:
        if s["sheet_kind"] != "ranks":
            continue
        for r in rows:
            name, rank = _null(r["player_name"]), _null(r["expert_rank"])
            if name is None or rank is None:
                continue
            ids = stuff.get((s["expert"], s["edition"], fold(name)), set())
            if len(ids) == 1:
                mlb = next(iter(ids))
            else:
                cands = by_name.get(fold(name), [])
                mlb = cands[0] if len(cands) == 1 else None
            out[(s["sheet_id"], int(rank), name)] = mlb
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_resolution_matches_python(spark, scale):
    d = tables(scale)
    got = {(r.sheet_id, r.expert_rank, r.player_name): r.mlb_id
           for r in jobs.resolve_player_ids(spark, d).collect()}
    assert got == expected_resolution(d)


def test_board_filters_and_values_follow_the_board(spark):
    d = tables("sf0.01")
    board = jobs.pitcher_board(spark, d).toPandas()
    key = ["league_id", "sheet_id", "expert_rank", "mlb_id"]

    def keys(df):
        return sorted(tuple(None if v != v else v for v in row) for row in df[key].itertuples(index=False))

    fa = board[(board.owner == "Free Agent") & (board.stuff_plus > 100)
               & (board.location_plus > 100) & (board.pitching_plus > 100)]
    assert keys(jobs.free_agent_screen(spark, d).toPandas()) == keys(fa)
    rng = board[board.stuff_plus.between(100, 130) & board.age.between(21, 30)]
    assert keys(jobs.board_range_filter(spark, d).toPandas()) == keys(rng)
    with_values = jobs.pitcher_board_with_values(spark, d).toPandas()
    assert keys(with_values) == keys(board)


def test_expert_rank_export_is_the_resolution_sorted(spark, tmp_path):
    from rotolake.plans import landing
    from rotolake.sources.tables import Tables

    d = tables("sf0.1")
    t = Tables(spark, d)
    out = landing.export_expert_ranks(spark, t.rank_sheets, t.player_ids, str(tmp_path))
    stored = {(r.sheet_id, r.expert_rank, r.player_name): r.mlb_id
              for r in spark.read.parquet(out["expert_ranks"]).collect()}
    assert stored == expected_resolution(d)
    exported = spark.read.option("header", True).csv(out["csv"]).collect()
    order = [(int(r.sheet_id), int(r.expert_rank)) for r in exported]
    assert order == sorted(order) and len(order) == len(stored)


def test_board_build_carries_board_rows_and_value_summary(spark):
    d = tables("sf0.1")
    key = ("league_id", "sheet_id", "expert_rank", "mlb_id")
    built = {tuple(getattr(r, k) for k in key): (r.owner, r.dollars_mean, r.x2023_ytd)
             for r in jobs.pitcher_board_build(spark, d).collect()}
    with_values = {tuple(getattr(r, k) for k in key): (r.owner, r.dollars_mean, r.x2023_ytd)
                   for r in jobs.pitcher_board_with_values(spark, d).collect()}
    assert built == with_values
