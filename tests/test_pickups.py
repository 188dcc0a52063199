"""Best pickups against a plain version that scores every league anew for every player and team."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pyarrow as pa
import pytest

from rotolake import jobs
from tests.conftest import tables
from tests.support import table

BAT = ["H", "BB", "HBP", "AB", "SF", "PA", "R", "HR", "RBI", "SB"]
PIT = ["IP", "H", "BB", "W", "ER", "SO", "SV", "HLD"]


def rounded(value, digits: int):
    return None if value is None else Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_EVEN)


def figures(kind: str, s: dict) -> list:
    """Scoring figures, each such that a smaller one ranks first."""
    def total(*names):
        return None if any(s[n] is None for n in names) else sum(s[n] for n in names)

    def ratio(top, bottom):
        return None if top is None or not bottom else float(top) / float(bottom)

    if kind == "bat":
        return [*[rounded(s[c], 0) for c in ("R", "HR", "RBI", "SB")],
                rounded(ratio(total("H", "BB", "HBP"), total("AB", "BB", "HBP", "SF")), 3)]
    era = rounded(ratio(None if s["ER"] is None else 9 * s["ER"], s["IP"]), 2)
    whip = rounded(ratio(total("BB", "H"), s["IP"]), 2)
    return [rounded(s["W"], 0), rounded(s["SO"], 0), rounded(total("SV", "HLD"), 0),
            None if era is None else -era, None if whip is None else -whip]


def points(league: dict, kind: str, team: str) -> float:
    lines = {name: figures(kind, s) for name, s in league.items()}
    result = 0.0
    for i, mine in enumerate(lines[team]):
        column = {name: line[i] for name, line in lines.items()}
        present = [v for v in column.values() if v is not None]
        if mine is None:
            result += len(present) + sum(v is None and name <= team for name, v in column.items())
        else:
            result += sum(v < mine for v in present) + (present.count(mine) + 1) / 2
    return result


def expected(spark, tables_dir: str) -> dict:
    links = defaultdict(set)
    for p in spark.read.parquet(f"{tables_dir}/player_ids.parquet").collect():
        if p.cbs_id is not None:
            links[p.cbs_id].add(p.fangraphs_id)
    owned = defaultdict(set)
    for r in spark.read.parquet(f"{tables_dir}/rosters.parquet").collect():
        owned[r.league_id] |= links[r.cbs_id]
    active = jobs.active_roster(spark, tables_dir).collect()
    forecasts = [f for f in jobs.forecast_ingest(spark, tables_dir).collect() if f.projection_source == "Steamer"]
    found = defaultdict(list)
    for kind, group, stats in (("bat", "Batters", BAT), ("pit", "Pitchers", PIT)):
        lines = {f.fangraphs_id: (f.player_name, {c: None if f[c] is None else Decimal(str(f[c])) for c in stats})
                 for f in forecasts if f.stats_type == kind}
        leagues: dict = defaultdict(dict)
        for r in active:
            if r.roster_group == group and r.fangraphs_id in lines:
                sums = leagues[r.league_id].setdefault(r.cbs_team_name, dict.fromkeys(stats, Decimal(0)))
                for c, v in lines[r.fangraphs_id][1].items():
                    sums[c] = None if sums[c] is None or v is None else sums[c] + v
        for league_id, league in leagues.items():
            for team, sums in league.items():
                before = points(league, kind, team)
                for player, (name, line) in lines.items():
                    if player in owned[league_id] or None in line.values():
                        continue
                    more = {c: None if sums[c] is None else sums[c] + line[c] for c in stats}
                    gain = points({**league, team: more}, kind, team) - before
                    found[league_id, team].append((-gain, kind, player, name))
    return {(*key, i): (kind, player, name, -loss) for key, all_of in found.items()
            for i, (loss, kind, player, name) in enumerate(sorted(all_of)[:10], 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pickups_match_scoring_every_league_anew(spark, scale):
    tables_dir = tables(scale)
    got = {(r.league_id, r.cbs_team_name, r.pickup): (r.stats_type, r.fangraphs_id, r.player_name, r.gain)
           for r in jobs.best_pickups(spark, tables_dir).collect()}
    assert got and got == expected(spark, tables_dir)


def test_timeline_keeps_a_corrected_purchase_in_its_place(spark):
    from datetime import datetime

    from rotolake.plans.rosters import clean_auction_results
    from rotolake.plans.spending import auction_timeline

    def bought(player, team, salary, hour, minute=0):
        return {"league_id": 1, "season": 2024, "draft_type": "Auction", "cbs_id": player, "cbs_team_name": team,
                "salary": salary, "recorded_at": datetime(2024, 3, 1, hour, minute)}

    auctions = table(spark, "auction_results", [
        bought("a", "Red ", 10, 9), bought("b", "Blue", None, 9, 5), bought("c", "Red", 300, 11),
        bought("a", "Red", 12, 20)])
    keepers = spark.createDataFrame([(1, 2024, " Blue", 7), (1, 2024, "Green", 3), (1, 2024, "Blue", None)],
                                    "league_id long, season int, cbs_team_name string, salary int")
    rows = auction_timeline(clean_auction_results(auctions), keepers).orderBy("pick").collect()
    assert [(r.cbs_id, r.pick, r.bought_at.hour, r.salary, r.team_spent, r.team_left, r.league_spent) for r in rows] \
        == [("a", 1, 9, 12, 12, 258, 22), ("b", 2, 9, None, 7, 263, 22), ("c", 3, 11, 300, 312, -42, 322)]
