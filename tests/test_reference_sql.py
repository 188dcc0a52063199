"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from rotolake import jobs
from rotolake.plans.sql import available, reference_sql
from tests.conftest import tables
from tests.support import assert_matches_sql

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = tables(scale)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_matches_sql(df, reference_sql(name), tables_dir, f"{name}@{scale}")


VALUATION_JOBS = ["valuation_ingest", "valuation_fetch_audit", "value_vs_market",
                  "value_summary_with_history", "split_sensitivity", "auction_surplus",
                  "keeper_surplus", "batter_board", "board_facet_filter", "board_text_search",
                  "board_sorted_page", "post_auction_review", "most_bought_players", "forecast_value_lines",
                  "keeper_value_history", "inflated_auction_prices", "rest_of_season_changes"]
