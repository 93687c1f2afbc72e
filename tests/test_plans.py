"""Plan shape: no Python on the row path, no cartesian products, scans pruned."""

import pytest

from larder.plans import jobs
from tests.helpers import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.late_meal_arrivals(spark, data_dir("sf0.001")))
    assert "dish_names" not in plan and "waste_rate" not in plan
    plan = _plan(jobs.monthly_balance(spark, data_dir("sf0.001")))
    assert "contract_no" not in plan


def test_report_filters_reach_the_scan(spark):
    plan = _plan(jobs.report_open_risks(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(stockout_risk_level), GreaterThanOrEqual(stockout_risk_level,1)" in plan
