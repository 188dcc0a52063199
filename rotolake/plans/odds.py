"""Each team's chance to win its league when any source's forecast of a player may come true.

A season is drawn many times: each active player gets one of the forecasts made
for them, and the league is rounded and scored as in the projected standings.
Players go to their league, where teams are drawn one by one and scored together
in blocks of seasons.  The more teams a league has, the fewer of its blocks a task
holds, down to one; drawn seasons never move between tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.operators.joins import lookup_join
from rotolake.plans.standings import BAT_CATEGORIES, BAT_TOTALS, LEAGUE, PIT_CATEGORIES, PIT_TOTALS, TEAM

#: With so many seasons the standard error of a chance is at most 0.0036.
SEASONS = 20_000
SEASONS_PER_BLOCK = 2_000
#: All seasons of so many teams are held at once.
TEAMS_AT_ONCE = 32
#: Sums are kept in whole thousandths, so that they are exact and round as decimals do.
_UNIT = 1000
_TOTALS = [*[f"bat_{c}" for c in BAT_TOTALS], *[f"pit_{c}" for c in PIT_TOTALS]]


def title_odds(roster: DataFrame, bat_current: DataFrame, pit_current: DataFrame) -> DataFrame:
    """``title_chance`` and ``mean_points`` per league and team.

    All current forecasts of a player are equally likely, and players are
    independent of each other.  Forecasts with a missing stat are left out, and
    players without a forecast add nothing.  Tied leaders share the title.  A
    team needs a batter and a pitcher with a forecast to take part.
    """
    def choices(current: DataFrame, group: str, totals: list[str]) -> DataFrame:
        return current.select("fangraphs_id", F.lit(group).alias("roster_group"), F.array(*totals).alias("line")) \
            .where(F.col("fangraphs_id").isNotNull() & ~F.exists("line", lambda x: x.isNull())) \
            .groupBy("fangraphs_id", "roster_group").agg(F.array_sort(F.collect_list("line")).alias("lines"))

    known = choices(bat_current, "Batters", BAT_TOTALS).unionByName(choices(pit_current, "Pitchers", PIT_TOTALS))
    players = roster.select(LEAGUE, TEAM, "roster_group", "fangraphs_id").join(known, ["fangraphs_id", "roster_group"])
    # A large league's seasons are shared out; each share draws them anew, which costs less than moving them.
    shares = players.groupBy(LEAGUE).agg(F.least(
        F.ceil(F.count_distinct(TEAM) / TEAMS_AT_ONCE), F.lit(SEASONS // SEASONS_PER_BLOCK)).cast("int").alias("shares"))
    scored = lookup_join(players, shares, [LEAGUE], "inner") \
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))) \
        .groupBy(LEAGUE, "share").applyInArrow(_play, f"{LEAGUE} bigint, {TEAM} string, titles double, points double")
    return scored.groupBy(LEAGUE, TEAM).agg((F.sum("titles") / SEASONS).alias("title_chance"),
                                            (F.sum("points") / SEASONS).alias("mean_points"))


def _play(players: pa.Table) -> pa.Table:
    """Titles and points of a league's teams in one share of the seasons."""
    teams: dict[str, list[dict]] = {}
    for row in players.to_pylist():
        teams.setdefault(row[TEAM], []).append(row)
    first = players.slice(0, 1).to_pylist()[0]
    blocks = range(first["share"], SEASONS // SEASONS_PER_BLOCK, first["shares"])
    sums = {team: _drawn_sums(rows, blocks) for team, rows in teams.items()
            if len({row["roster_group"] for row in rows}) == 2}
    names = list(sums)
    results = [_scored(np.stack([sums[team][at] for team in names], 1)) for at in range(len(blocks))] if names else []
    titles, points = (sum(r[i] for r in results) if results else [] for i in (0, 1))
    return pa.table({LEAGUE: pa.array([first[LEAGUE]] * len(names), pa.int64()), TEAM: pa.array(names, pa.string()),
                     "titles": pa.array(titles, pa.float64()), "points": pa.array(points, pa.float64())})


def _drawn_sums(rows: list[dict], blocks: range) -> list[np.ndarray]:
    """The sums of one team in the drawn seasons of some blocks."""
    rows = sorted(rows, key=lambda r: (r["roster_group"], r["fangraphs_id"]))
    draw = np.random.default_rng(zlib.crc32(f"{rows[0][LEAGUE]} {rows[0][TEAM]}".encode()))
    sums = [np.zeros((len(_TOTALS), SEASONS_PER_BLOCK), np.int64) for _ in blocks]
    for row in rows:
        lines = np.rint(np.array(row["lines"]) * _UNIT).astype(np.int64)
        part = slice(0, len(BAT_TOTALS)) if row["roster_group"] == "Batters" else slice(len(BAT_TOTALS), None)
        drawn = draw.integers(0, len(lines), SEASONS)
        for block, total in zip(blocks, sums):
            total[part] += lines.T[:, drawn[block * SEASONS_PER_BLOCK:(block + 1) * SEASONS_PER_BLOCK]]
    return sums


def _scored(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Titles and points of a league's teams, summed over one block of seasons."""
    t = dict(zip(_TOTALS, sums / _UNIT))
    with np.errstate(divide="ignore", invalid="ignore"):
        on_base = t["bat_H"] + t["bat_BB"] + t["bat_HBP"]
        figures = {c: np.round(t[f"bat_{c}"]) for c in ("R", "HR", "RBI", "SB")} | {
            "OBP": np.round(on_base / (t["bat_AB"] + t["bat_BB"] + t["bat_HBP"] + t["bat_SF"]), 3),
            "W": np.round(t["pit_W"]), "SO": np.round(t["pit_SO"]), "SOLDS": np.round(t["pit_SV"] + t["pit_HLD"]),
            "ERA": np.round(9 * t["pit_ER"] / t["pit_IP"], 2),
            "WHIP": np.round((t["pit_BB"] + t["pit_H"]) / t["pit_IP"], 2)}
    points = np.zeros(sums.shape[1:])
    for category, largest_first in [*BAT_CATEGORIES, *PIT_CATEGORIES]:
        values = np.where(np.isfinite(figures[category]), figures[category], np.nan)
        points += pd.DataFrame(values).rank(ascending=not largest_first, na_option="bottom").to_numpy()
    leads = points == points.max(0)
    return (leads / leads.sum(0)).sum(1), points.sum(1)
