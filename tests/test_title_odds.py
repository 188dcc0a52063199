"""Title chances: with one forecast a player they are the projected standings, else they follow the odds."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from rotolake import jobs
from rotolake.plans import odds
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chances_of_a_league_add_up_to_one(spark, scale):
    rows = jobs.title_odds(spark, tables(scale)).groupBy("league_id").agg(F.sum("title_chance").alias("all")).collect()
    assert rows and all(r["all"] == pytest.approx(1) for r in rows)


def test_seasons_are_drawn_where_they_are_scored(spark, monkeypatch):
    """Drawn seasons never move, and sharing them out changes no chance."""
    found = jobs.title_odds(spark, tables("sf0.001"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FlatMapGroupsInArrow") == 1
    whole = {(r.league_id, r.cbs_team_name): (r.title_chance, r.mean_points) for r in found.collect()}
    monkeypatch.setattr(odds, "TEAMS_AT_ONCE", 4)
    shared = {(r.league_id, r.cbs_team_name): (r.title_chance, r.mean_points)
              for r in jobs.title_odds(spark, tables("sf0.001")).collect()}
    assert whole and set(shared) == set(whole) and all(shared[k] == pytest.approx(v) for k, v in whole.items())
