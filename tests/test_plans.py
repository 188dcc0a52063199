"""Physical plans stay on the JVM and never pair rows blindly.

No job may run a Python UDF, and no job may use a cartesian product except
the per-league boards, whose item side is broadcast behind a size check.
"""

from __future__ import annotations

import pytest

from rotolake import jobs
from rotolake.__main__ import job_names
from tests.conftest import tables

PER_LEAGUE_BOARDS = {"pitcher_board", "free_agent_screen", "board_range_filter",
                     "pitcher_board_with_values", "batter_board", "board_facet_filter",
                     "board_text_search", "board_sorted_page"}
PLAN_JOBS = job_names()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables("sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    if name not in PER_LEAGUE_BOARDS:
        assert "BroadcastNestedLoopJoin" not in plan


def test_forecast_scan_reads_only_needed_columns(spark):
    df = jobs.batting_standings(spark, tables("sf0.001"))
    plan = _plan(df)
    assert "wRC_plus" not in plan and "pulled_at" in plan


def test_roster_scan_pushes_status_filter(spark):
    plan = _plan(jobs.active_roster(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(roster_status), EqualTo(roster_status,A)]" in plan


def test_every_job_is_listed_by_the_command_line(capsys):
    from rotolake.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "overall_standings" in listed and len(listed) == len(PLAN_JOBS) >= 71
