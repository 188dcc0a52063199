"""Column-set helpers, join variants and file scans."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rotolake.functions.columns import (
    clean_names, map_columns, relocate, select_by_pattern, snake_case,
)
from rotolake.operators.joins import (
    anti_join_values, join_coalesce, left_join_mapped, left_join_natural, left_join_suffixed,
    mark_membership, union_by_name_checked,
)
from rotolake.sources.files import read_csv_files, read_keeper_snapshots, read_sources


def test_select_relocate_map_and_clean(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, "x")], "id int, dollars_a double, Dollars_b double, n string")
    assert select_by_pattern(df, prefix="dollars", keep=["id"]).columns == ["id", "dollars_a", "Dollars_b"]
    assert relocate(df, ["n"], after="id").columns == ["id", "n", "dollars_a", "Dollars_b"]
    out = map_columns(df, ["dollars_a"], lambda c: c * 2, "{col}_x2")
    assert out.first().dollars_a_x2 == 4.0
    assert snake_case("2023 YTD") == "x2023_ytd"
    assert clean_names(spark.createDataFrame([(1, 2)], "`2023 YTD` int, `K%` int")).columns == \
        ["x2023_ytd", "k_percent"]


def test_join_variants(spark):
    x = spark.createDataFrame([(1, "a", 10), (2, "b", None), (None, "c", 5)], "k int, name string, v int")
    y = spark.createDataFrame([(1, "A", 7), (None, "Z", 9)], "k int, name string, v int")
    s = left_join_suffixed(x, y, ["k"])
    assert set(s.columns) == {"k", "name_x", "v_x", "name_y", "v_y"} and s.count() == 3
    assert left_join_natural(x.select("k"), y.select("k", "v")).count() == 3
    m = left_join_mapped(x, y.select(F.col("k").alias("kk"), F.col("v").alias("w")), "k", "kk")
    assert {r.k: r.w for r in m.collect()} == {1: 7, 2: None, None: None}
    c = join_coalesce(x, y.select("k", "v"), ["k"])
    assert {r.name: r.v for r in c.collect()} == {"a": 10, "b": None, "c": 5}
    assert anti_join_values(x, y, "k").count() == 1
    flags = {r.name: r.hit for r in mark_membership(x, y, "k", "hit").collect()}
    assert flags == {"a": True, "b": False, "c": False}


def test_union_refuses_mixed_id_types(spark):
    a = spark.createDataFrame([("1",)], "id string")
    b = spark.createDataFrame([(1,)], "id int")
    try:
        union_by_name_checked(a, b)
        raise AssertionError("expected a type error")
    except TypeError:
        pass


def test_csv_file_with_bom_crlf_and_na(spark, tmp_path):
    path = tmp_path / "ranks.csv"
    path.write_bytes("﻿RANK,PITCHER,IP\r\n1,Ana,#N/A\r\n2,Bo,150.5\r\n".encode("utf-8"))
    rows = read_csv_files(spark, str(path), "RANK int, PITCHER string, IP double").collect()
    assert [(r.RANK, r.PITCHER, r.IP) for r in rows] == [(1, "Ana", None), (2, "Bo", 150.5)]


def test_keeper_snapshot_files(spark, tmp_path):
    # Made-up keeper snapshot for the test.
    doc = {"statusCode": [200], "body": {"keepers": [
        {"player_id": "5", "name": "A", "team_id": "1", "team_name": "H", "pri_pos": "RF",
         "pro_team": "X", "salary": "7", "icons.headline": "note"}]}}
    (tmp_path / "2021_keepers(l42).json").write_text(json.dumps(doc))
    rows = read_keeper_snapshots(spark, str(tmp_path)).collect()
    assert [(r.league_id, r.season, r.cbs_id, r.salary) for r in rows] == [(42, 2021, "5", 7)]


def test_read_sources_prunes_partitions(spark, tmp_path):
    df = spark.createDataFrame([("ZiPS", 1), ("ATC", 2), ("Steamer", 3)], "projection_source string, v int")
    df.write.partitionBy("projection_source").parquet(str(tmp_path / "t"))
    out = read_sources(spark, str(tmp_path / "t"), df.where("v < 3").select("projection_source"))
    assert sorted(r.v for r in out.collect()) == [1, 2]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_schema_check_refuses_a_changed_column_type(spark, tmp_path):
    import pytest

    from rotolake.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([(1, "x")], "mlb_id bigint, name string") \
        .write.parquet(str(tmp_path / "player_ids.parquet"))
    with pytest.raises(SchemaMismatch, match="mlb_id is bigint, declared string"):
        read_table(spark, str(tmp_path), "player_ids")
