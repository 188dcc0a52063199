"""Close names against a comparison of all pairs, titles, and snapshots named by what is stored."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest

from rotolake import jobs
from rotolake.functions.expressions import plain_name
from rotolake.operators.names import close_names
from rotolake.plans import boards, landing
from tests.conftest import tables
from tests.support import table


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_names_are_those_that_comparing_all_pairs_finds(spark):
    draw = random.Random(3)
    names = ["", "a", "ab", "ba", "łuk", *{"".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(120)}]
    wanted, known = names[::2] + [None], names[1::2] + names[:4] + [None]
    found = close_names(*[spark.createDataFrame([(n,) for n in some], "n string") for some in (wanted, known)], "n")
    expected = {(a, b, _distance(a, b)) for a, b in itertools.product(wanted, known)
                if a is not None and b is not None and _distance(a, b) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_plain_names(spark):
    names = {" José  PEÑA ": "jose pena", "Groß": "gross", "GROẞ": "gross", "Æsir Œuf": "aesir oeuf", "Łukasz Đoð": "lukasz dod",
             "Þór Sørensen": "thor sorensen", "José": "jose", "İnan": "inan", None: None}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(plain_name("n")).collect()] == list(names.values())


def test_suggestions_for_names_without_an_id(spark):
    """Pitchers and players made up for this test."""
    resolved = spark.createDataFrame(
        [(1, 1, "Jon Grosz", None), (1, 1, "Jon Grosz", None), (1, 2, "Nobody Else", None), (1, 3, "Has Id", "9")],
        "sheet_id long, expert_rank int, player_name string, mlb_id string")
    players = table(spark, "player_ids", [
        {"cbs_id": "1", "mlb_id": "11", "name": "JON GROß", "season": 2023}, {"cbs_id": "2", "mlb_id": "12", "name": "Jón Grosz", "season": 2022},
        {"cbs_id": "3", "mlb_id": "13", "name": "Jon Grosz", "season": 2021}])
    found = {tuple(r) for r in boards.missing_id_suggestions(resolved, players).collect()}
    assert found == {(1, 1, "Jon Grosz", "11", "JON GROß", 1), (1, 1, "Jon Grosz", "12", "Jón Grosz", 0),
                     (1, 2, "Nobody Else", None, None, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_name_without_an_id_has_a_row(spark, scale):
    asked = jobs.expert_rank_resolution(spark, tables(scale)).where("mlb_id is null") \
        .select("sheet_id", "expert_rank", "player_name").distinct().count()
    rows = jobs.missing_id_suggestions(spark, tables(scale))
    assert rows.select("sheet_id", "expert_rank", "player_name").distinct().count() == asked


def test_snapshot_is_named_by_the_seasons_of_all_stored_forecasts(spark, tmp_path):
    def load(season, player):
        pull = {"projection_source": "ZiPS", "fangraphs_id": player, "season": season,
                "pulled_at": datetime.datetime(season, 3, 1)}
        return landing.land_forecasts(spark, table(spark, "bat_projections", [pull]), table(spark, "pit_projections", []),
                                      str(tmp_path))["snapshot"]

    assert load(2024, "1").endswith("forecasts_2024-2024")
    later = load(2029, "2")
    assert later.endswith("forecasts_2024-2029") and spark.read.parquet(later).count() == 2
