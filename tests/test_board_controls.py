"""Choices, sliders, searches and pages of the draft boards against plain versions."""

from __future__ import annotations

import collections
import itertools

import pytest

from rotolake import jobs
from rotolake.operators import filters, search
from rotolake.sources.documents import is_json
from tests.conftest import tables


@pytest.mark.parametrize("choices", [{"a": ["x"], "b": ["p", "q"]}, {"a": [], "b": ["p"]}, {"a": [], "b": []}, {"a": ["none"], "b": []}])
def test_facet_counts(spark, choices):
    rows = [(k, a, b) for k, (a, b) in itertools.product((1, 2), itertools.product(("x", "y", None), ("p", "q", "r", None)))] * 2
    rows.append((3, None, "p"))
    passes = {c: lambda v, c=c: not choices[c] or v in choices[c] for c in choices}
    want = collections.Counter()
    for k, a, b in rows:
        if a is not None:
            want[k, "a", a, a in choices["a"]] += passes["b"](b)
        if b is not None:
            want[k, "b", b, b in choices["b"]] += passes["a"](a)
    found = filters.facet_counts(spark.createDataFrame(rows, "league int, a string, b string"), ["league"], choices)
    assert {tuple(r)[:4]: r.players for r in found.collect()} == dict(want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_slider_bounds(spark, scale):
    metrics, seen = ("stuff_plus", "location_plus", "pitching_plus"), {}
    for r in jobs.resolve_player_ids(spark, tables(scale)).collect():
        for m in metrics:
            told = [] if all(r[x] == 0 for x in metrics) or r[m] is None else [r[m]]
            seen.setdefault((r.sheet_id, m), []).extend(told)
    found = jobs.board_slider_bounds(spark, tables(scale)).collect()
    assert {(r.sheet_id, r.metric): (r.low, r.high, r.pitchers) for r in found} \
        == {k: (min(v, default=None), max(v, default=None), len(v)) for k, v in seen.items()}
    assert len(found) == len(seen) > 0


TERMS = [{}, {"name": "", "injury_risk": "", "owner": ""}, {"name": "ARTI", "injury_risk": "", "owner": "agent"},
         {"name": ".", "injury_risk": "", "owner": "e a"}, {"name": "no such name", "injury_risk": "", "owner": ""},
         {"name": "é", "injury_risk": "", "owner": ""}, {"name": "anan", "injury_risk": "", "owner": ""}]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_column_search(spark, tmp_path, scale):
    """One stored index serves all searches, and gives what reading the whole board gives."""
    columns = ["league_id", "sheet_id", "expert_rank", "mlb_id", "name", "injury_risk", "owner"]
    board = jobs.pitcher_board(spark, tables(scale)).select(columns).collect()
    for terms in TERMS:
        asked = {"name": "ar", "injury_risk": "o", "owner": "free"} | terms
        want = [tuple(r) for r in board if all(not t or t.lower() in (r[c] or "").lower() for c, t in asked.items())]
        found = jobs.pitcher_column_search(spark, tables(scale), out_dir=str(tmp_path), **terms).collect()
        assert collections.Counter(map(tuple, found)) == collections.Counter(want), terms
    assert len(list(tmp_path.glob("board/*/_SUCCESS"))) == 1


def test_column_search_reads_only_blocks_that_can_match(spark, tmp_path):
    """The names are made up so that each block holds other letters."""
    rows = spark.createDataFrame([(f"{c * 3}{i}", None) for c in "abcdefgh" for i in range(50)], "name string, other string")
    search.in_blocks(rows, "name").write.partitionBy("block").parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    search.block_index(stored, ["name", "other"]).write.partitionBy("field").parquet(f"{tmp_path}/index")
    found = search.search_columns(stored, spark.read.parquet(f"{tmp_path}/index"), {"name": "CC4", "other": ""})
    assert sorted(r.name for r in found.collect()) == ["ccc4", *sorted(f"ccc4{i}" for i in range(10))]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pitcher_panels(spark, scale):
    found = jobs.pitcher_panels(spark, tables(scale)).collect()
    columns = ["league_id", "sheet_id", "expert_rank", "mlb_id", "injury_risk", "stuff_plus", "location_plus", "pitching_plus"]
    want = {tuple(r[c] for c in columns) for r in jobs.pitcher_board(spark, tables(scale)).collect()}
    assert {tuple(r[c] for c in columns) for r in found} == want
    sheets = collections.defaultdict(list)
    for r in found:
        sheets[r.league_id, r.sheet_id].append(((r.page, r.panel), [(v is None, v) for v in (r[c] for c in columns[2:])]))
        assert (r.photo_url is None) == (r.mlb_id is None)
    for panels in sheets.values():
        panels.sort(key=lambda x: x[0])
        assert [place for place, _ in panels] == [(i // 27 + 1, i % 27 + 1) for i in range(len(panels))]
        assert [rank for _, rank in panels] == sorted(rank for _, rank in panels)


def test_valued_forecasts(spark):
    """Only sources with modelled dollars, and no folder of another source is read."""
    valued = {(r.stats_type, r.projection_source) for r in jobs.valuation_ingest(spark, tables("sf0.01")).where(
        "dollars IS NOT NULL").select("stats_type", "projection_source").distinct().collect()}
    everything = jobs.forecast_ingest(spark, tables("sf0.01"))
    found = jobs.valued_forecasts(spark, tables("sf0.01"))
    want = [r for r in everything.collect() if (r.stats_type, r.projection_source) in valued]
    assert 0 < len(want) < everything.count()
    assert collections.Counter(found.select(everything.columns).collect()) == collections.Counter(want)
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()


def test_json_with_text_after_it_is_invalid(spark):
    """The texts are made up, some of them broken on purpose."""
    good = ['{}', ' {"a": [1, "]}"]} \n', '[1, 2]', '3', '"x"']
    bad = ['', ' ', '{} <html>', '{}{}', '{},{}', '{}] [', '{}}', '{},"b":1', '{"a": 1', '<html>', '{"a": }']
    rows = spark.createDataFrame([(t, t in good) for t in [*good, *bad]], "text string, good boolean")
    assert [r.text for r in rows.where(is_json(rows.text) != rows.good).collect()] == []
