"""Hand-worked edge cases of the generic operators and column functions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rotolake.functions.expressions import (
    age_years, ascii_fold, cast_id_text, collapse_outfield, format_percent, if_else,
    in_list, round_half_even, safe_divide, source_label, template_column,
)
from rotolake.operators.aggregates import (
    grand_summary_row, latest_per_key, pivot_wider, strict_sum,
)
from rotolake.operators.filters import facet_filter, range_filter, text_search
from rotolake.operators.joins import lookup_join, null_safe_left_join
from rotolake.operators.ranking import (
    average_rank, category_points, first_row_per_group, global_average_rank,
    top_k_by_average_rank, with_average_rank,
)

VALUES = [10, 20, 20, 30, None, None]


def _values_df(spark):
    return spark.createDataFrame([("g", i, v) for i, v in enumerate(VALUES)],
                                 "g string, t int, v int")


def test_average_rank_ties_share_mean_and_nulls_rank_last(spark):
    df = _values_df(spark)
    out = df.withColumn("asc", average_rank("v", ["g"], ["t"])) \
        .withColumn("desc", average_rank("v", ["g"], ["t"], descending=True))
    got = {r.t: (r.asc, r.desc) for r in out.collect()}
    assert [got[i][0] for i in range(6)] == [1, 2.5, 2.5, 4, 5, 6]
    assert [got[i][1] for i in range(6)] == [4, 2.5, 2.5, 1, 5, 6]


def test_materialised_rank_key_gives_the_same_ranks(spark):
    df = _values_df(spark)
    out = with_average_rank(df, "asc", "v", ["g"], ["t"])
    out = with_average_rank(out, "desc", "v", ["g"], ["t"], descending=True)
    got = {r.t: (r.asc, r.desc) for r in out.collect()}
    assert [got[i] for i in range(6)] == [(1, 4), (2.5, 2.5), (2.5, 2.5), (4, 1), (5, 5), (6, 6)]


def test_null_ranks_can_be_kept_null(spark):
    out = _values_df(spark).withColumn("r", average_rank("v", ["g"], ["t"], nulls="keep"))
    assert [r.r for r in out.orderBy("t").collect()][4:] == [None, None]


def test_global_rank_matches_pandas_average_rank(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, *range(40)])) for i in range(500)]
    df = spark.createDataFrame(rows, "t int, v int")
    got = {r.t: r.value_rank for r in
           global_average_rank(df, "v", ["t"], descending=True, partitions=5).collect()}
    pdf = pd.DataFrame(rows, columns=["t", "v"])
    present = pdf[pdf.v.notna()]
    expected = dict(zip(present.t, present.v.rank(method="average", ascending=False)))
    n_present = len(present)
    for k, t in enumerate(sorted(pdf[pdf.v.isna()].t)):
        expected[t] = n_present + k + 1
    assert len(got) == len(rows)
    assert all(got[t] == pytest.approx(expected[t]) for t in expected)


def test_ranks_of_n_rows_sum_to_triangle_number(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.choice([None, 1.5, 2.0, 3.0, 4.5])) for g in range(4) for i in range(9)]
    df = spark.createDataFrame(rows, "g int, t int, v double")
    scored = category_points(df, [("v", False)], ["g"], ["t"])
    sums = scored.groupBy("g").agg(F.sum("v_points").alias("s")).collect()
    assert all(r.s == 9 * 10 / 2 for r in sums)


@pytest.mark.parametrize("values,kept", [([30, 25, 20, 15, 15], 5),
                                         ([30, 25, 20, 15, 15, 15], 3)])
def test_top_k_keeps_or_drops_whole_tie_groups(spark, values, kept):
    df = spark.createDataFrame([("x", i, v) for i, v in enumerate(values)],
                               "g string, t int, v int")
    assert top_k_by_average_rank(df, "v", ["g"], ["t"], 5).count() == kept


def test_top_k_null_values_rank_after_present_ones(spark):
    df = spark.createDataFrame([("x", 0, 10), ("x", 1, None), ("x", 2, None)],
                               "g string, t int, v int")
    got = {r.t: r.value_rank for r in top_k_by_average_rank(df, "v", ["g"], ["t"], 3).collect()}
    assert got == {0: 1.0, 1: 2.0}


def test_strict_sum_is_null_when_any_addend_is_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 2), ("b", 4)], "k string, x int")
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("x").alias("s")).collect()}
    assert got == {"a": None, "b": 4}
    assert df.where("k = 'a'").agg(F.sum("x")).first()[0] == 3


def test_null_safe_join_matches_null_keys_and_lookup_join_does_not(spark):
    left = spark.createDataFrame([(1,), (None,)], "k int")
    right = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "k int, v string")
    assert null_safe_left_join(left, right, ["k"]).count() == 3
    assert lookup_join(left, right, ["k"]).count() == 2


def test_membership_is_never_null(spark):
    df = spark.createDataFrame([("SP",), ("C",), (None,)], "p string")
    got = [r.b for r in df.select(in_list("p", ["SP", "RP"]).alias("b")).collect()]
    assert got == [True, False, False]


def test_if_else_with_unknown_condition_is_null(spark):
    df = spark.createDataFrame([("P",), ("1B",), (None,)], "e string")
    got = [r.g for r in df.select(if_else(F.col("e") == "P", "Pitchers", "Batters")
                                  .alias("g")).collect()]
    assert got == ["Pitchers", "Batters", None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r.y for r in df.select(round_half_even("x", 0).alias("y")).collect()] == [0, 2, 2]
    assert spark.range(1).select(round_half_even(F.lit(4.25), 1)).first()[0] == 4.2


def test_safe_divide_by_zero_is_null(spark):
    df = spark.createDataFrame([(3.0, 0.0), (3.0, None), (3.0, 1.5)], "a double, b double")
    assert [r.q for r in df.select(safe_divide("a", "b").alias("q")).collect()] == [None, None, 2.0]


def test_pivot_refuses_two_rows_for_one_cell(spark):
    df = spark.createDataFrame([("t", "R", 1.0), ("t", "R", 2.0)], "team string, k string, v double")
    with pytest.raises(Exception, match="two rows for one cell"):
        pivot_wider(df, ["team"], "k", "v", ["R", "HR"], ["r", "hr"]).collect()


def test_pivot_fills_gaps_with_null(spark):
    df = spark.createDataFrame([("t", "R", 1.0), ("u", "HR", 2.0), ("u", "XX", 9.0)],
                               "team string, k string, v double")
    got = {r.team: (r.r, r.hr) for r in pivot_wider(df, ["team"], "k", "v", ["R", "HR"],
                                                     ["r", "hr"]).collect()}
    assert got == {"t": (1.0, None), "u": (None, 2.0)}


def test_first_row_per_group_uses_the_ordinal(spark):
    df = spark.createDataFrame([(2023, "A", 7, "late"), (2023, "A", 3, "early")],
                               "season int, team string, ordinal int, note string")
    assert first_row_per_group(df, ["season", "team"], "ordinal").first().note == "early"


def test_latest_per_key_takes_latest_and_collapses_repeats(spark):
    ts = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame(
        [("A", ts, 1), ("A", ts, 1), ("A", ts + dt.timedelta(days=1), 2), ("B", ts, 5)],
        "k string, at timestamp_ntz, v int")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["at"]).collect()}
    assert got == {"A": 2, "B": 5}


def test_grand_summary_row_is_an_unweighted_mean(spark):
    df = spark.createDataFrame([(1, 2022, 60 / 100), (1, 2023, 240 / 300)],
                               "league int, season int, share double")
    out = grand_summary_row(df, ["league"], ["season"], ["share"])
    assert out.where("season is null").first().share == pytest.approx(0.7)


def test_cast_id_text_drops_decimal_zero(spark):
    df = spark.createDataFrame([(12345678.0,)], "x double")
    assert df.select(cast_id_text("x")).first()[0] == "12345678"
    assert spark.range(1).select(cast_id_text(F.lit("1234567.0"))).first()[0] == "1234567"


def test_template_with_missing_id_is_null(spark):
    df = spark.createDataFrame([("1",), (None,)], "mlb_id string")
    got = [r.u for r in df.select(template_column("https://x/{mlb_id}.png").alias("u")).collect()]
    assert got == ["https://x/1.png", None]


@pytest.mark.parametrize("born,as_of,age", [("2000-03-27", "2024-03-26", 23),
                                           ("2000-02-29", "2023-02-28", 22),
                                           ("2000-03-26", "2024-03-26", 24)])
def test_age_in_completed_years(spark, born, as_of, age):
    df = spark.createDataFrame([(dt.date.fromisoformat(born),)], "b date")
    assert df.select(age_years("b", as_of)).first()[0] == age


def test_ascii_fold_keeps_case_and_spaces(spark):
    df = spark.createDataFrame([("José Peña",), ("ÓSCAR  Núñez",)], "n string")
    assert [r[0] for r in df.select(ascii_fold("n")).collect()] == ["Jose Pena", "OSCAR  Nunez"]


def test_collapse_outfield(spark):
    df = spark.createDataFrame([("LF",), ("CF",), ("RF",), ("C",), (None,)], "p string")
    assert [r[0] for r in df.select(collapse_outfield("p")).collect()] == \
        ["OF", "OF", "OF", "C", None]


def test_source_labels_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("steamer",), ("steamerr",), ("rsteamer",), ("Steamer",),
                                ("2021",), ("zipsdc",)], "c string")
    assert [r[0] for r in df.select(source_label("c")).collect()] == \
        ["Steamer", "Steamer (RoS)", "Steamer (RoS)", None, "2021 YTD", "ZiPS DC"]


def test_format_percent(spark):
    df = spark.createDataFrame([(0.6,), (0.587,), (None,)], "s double")
    assert [r[0] for r in df.select(format_percent("s")).collect()] == ["60%", "59%", None]


def test_board_filters(spark):
    df = spark.createDataFrame(
        [("Free Agent", "OF", 110.0, 25, "Marco"), ("Team A", "SS", 90.0, 31, "Lee"),
         (None, None, None, None, None)],
        "owner string, pos string, stuff double, age int, name string")
    assert facet_filter(df, {"owner": ["Free Agent"], "pos": []}).count() == 1
    assert facet_filter(df, {"owner": [], "pos": []}).count() == 3
    assert range_filter(df, {"stuff": (100, 130), "age": (21, 30)}).count() == 1
    assert text_search(df, "AR", ["name"]).count() == 1


def test_strict_sum_can_skip_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 2)], "k string, x int")
    assert df.groupBy("k").agg(strict_sum("x", skip_nulls=True).alias("s")).first().s == 3
