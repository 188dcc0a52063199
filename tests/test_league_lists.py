"""Lists that hold every player once per league: right rows, made where they are needed."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from rotolake import jobs
from rotolake.operators import filters, joins
from tests.conftest import tables


def test_items_of_every_key_with_their_matches(spark):
    """Nulls never match, repeated matches and items repeat, and keys without items of their own have all of them."""
    keys, items = [1, 2, 3, None], ["a", "b", "b", None]
    matches = [(1, "a", 5), (1, "a", 6), (2, "b", 7), (None, "a", 8), (1, None, 9), (3, "other", 10)]
    want = collections.Counter()
    for k in keys:
        for i in items:
            want.update([(k, i, v) for at, j, v in matches if at == k and j == i and None not in (at, j)] or [(k, i, None)])
    known = spark.createDataFrame(matches, "k int, i string, v int")
    listed = joins.matched_or_everywhere(spark.createDataFrame([(i,) for i in items], "i string"), known, "k", "i")
    found = joins.over_keys(listed, spark.createDataFrame([(k,) for k in keys], "k int"), known, "k", "i")
    assert collections.Counter(map(tuple, found.select("k", "i", "v").collect())) == want


def test_a_league_is_written_where_its_rows_are_made(spark, tmp_path):
    found = jobs.pitcher_board_build(spark, tables("sf0.01"), out_dir=str(tmp_path))
    assert found.count() == jobs.pitcher_board(spark, tables("sf0.01")).count()
    assert max(len(list(league.glob("*.parquet"))) for league in tmp_path.glob("league_id=*")) <= 2
    keys, items = spark.range(50).toDF("k"), spark.range(40).toDF("i")
    listed = joins.once_per_key_except(keys, items, keys.select("k", F.lit(3).alias("i")), "k", "i", together=True)
    rows = listed.select("k", "i", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 50 * 39 and len({(r.k, r.task) for r in rows}) == 50


def test_few_leagues_with_many_players_are_listed_by_many_tasks(spark):
    """The leagues' figures come from one small task, and the players fit into a broadcast."""
    leagues = spark.range(0, 50, 1, 1).toDF("k")
    listed = joins.once_per_key(leagues, spark.range(40).toDF("i").hint("broadcast"))
    found = listed.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows")).collect()
    assert sum(r.rows for r in found) == 50 * 40 and max(r.rows for r in found) < 1000


def test_a_player_s_rows_for_many_leagues_follow_each_other(spark):
    """Values that repeat in long runs take almost no room in files."""
    keys, items = spark.range(500).toDF("k"), spark.range(40).toDF("i")
    listed = joins.once_per_key_except(keys, items, keys.select("k", F.lit(3).alias("i")), "k", "i")
    rows = [(r.task, r.i) for r in listed.select("i", F.spark_partition_id().alias("task")).collect()]
    runs = 1 + sum(a != b for a, b in zip(rows, rows[1:]))
    assert len(rows) == 500 * 39 and runs <= 39 * joins.grid_side(keys)


def moved_after(found) -> list[bool]:
    """For each join that multiplies players by leagues, whether its rows are sent to other tasks afterwards."""
    above, result = [], []
    for line in found._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        above = [x for x in above if x[0] < depth]
        if "Join [" in line and "_row#" in line:
            result.append(any("Exchange" in text for _, text in above))
        above.append((depth, line))
    return result


@pytest.mark.parametrize("name", [
    "inflated_auction_prices",
    "standings_gain_values",
    "pitcher_panels",
    "board_text_search",
    "batter_board",
    "board_sorted_page",
    "pitcher_board",
    "pitcher_board_with_values",
])
def test_rows_of_all_leagues_stay_where_they_are_made(spark, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert False in moved_after(getattr(jobs, name)(spark, tables("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_players_are_cut_to_the_best_for_each_team_before_rows_move(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert True not in moved_after(jobs.best_pickups(spark, tables("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_choices_are_counted_from_rows_that_stand_for_several(spark):
    rows = [(1, "x", "p", 3), (1, "y", "p", 2), (1, "y", None, 4)]
    found = filters.facet_counts(spark.createDataFrame(rows, "k int, a string, b string, n long"), ["k"],
                                 {"a": ["x"], "b": []}, rows="n").collect()
    assert {(r.control, r.choice): r.players for r in found} == {("a", "x"): 3, ("a", "y"): 6, ("b", "p"): 3}


def test_the_searched_board_is_stored_without_its_repeats(spark, tmp_path):
    found = jobs.pitcher_column_search(spark, tables("sf0.01"), name="", injury_risk="", owner="", out_dir=str(tmp_path))
    stored = spark.read.parquet(*map(str, tmp_path.glob("board/*")))
    assert 2 * stored.count() < found.count() == jobs.pitcher_board(spark, tables("sf0.01")).count()
