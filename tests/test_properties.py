"""Properties that hold whatever the data: point totals, share sums, partition-independence."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotolake import jobs
from rotolake.operators.ranking import with_average_rank
from tests.conftest import tables
from tests.support import assert_same_rows, rows_of


def test_category_points_sum_to_five_triangle_numbers(spark):
    df = jobs.batting_standings(spark, tables("sf0.01"))
    groups = df.groupBy("league_id", "projection_source").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bat_points").alias("points"),
        F.sum("bat_rank").alias("ranks")).collect()
    assert groups
    for g in groups:
        assert g.points == pytest.approx(5 * g.n * (g.n + 1) / 2)
        assert g.ranks == pytest.approx(g.n * (g.n + 1) / 2)


def test_spending_shares_sum_to_one(spark):
    df = jobs.league_spend_split(spark, tables("sf0.01")).where("batting_pct is not null")
    assert df.count() > 0
    assert all(r.s == pytest.approx(1.0) for r in
               df.select((F.col("batting_pct") + F.col("pitching_pct")).alias("s")).collect())


def test_left_lookup_on_unique_key_keeps_row_count(spark):
    ids_unique_cbs = spark.read.parquet(f"{tables('sf0.01')}/player_ids.parquet") \
        .where("cbs_id is not null").groupBy("cbs_id").count().where("count > 1").count() == 0
    roster = spark.read.parquet(f"{tables('sf0.01')}/rosters.parquet").where("roster_status = 'A'")
    if ids_unique_cbs:
        assert jobs.active_roster(spark, tables("sf0.01")).count() == roster.count()


@pytest.mark.parametrize("name", ["overall_standings", "reliever_production", "split_sensitivity"])
def test_partitioning_changes_nothing(spark, name):
    scale = "sf0.1" if name == "split_sensitivity" else "sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(getattr(jobs, name)(spark, tables(scale)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(getattr(jobs, name)(spark, tables(scale)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, one, name)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=25),
       st.booleans())
def test_average_rank_matches_pandas(spark, values, descending):
    rows = [("g", f"t{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, team string, v int")
    got = {r.team: r.rk for r in with_average_rank(df, "rk", "v", ["g"], ["team"],
                                                   descending=descending).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "team", "v"])
    present = pdf[pdf.v.notna()]
    expected = dict(zip(present.team, present.v.rank(method="average", ascending=not descending)))
    for k, team in enumerate(sorted(pdf[pdf.v.isna()].team)):
        expected[team] = len(present) + k + 1
    assert got == pytest.approx(expected)
