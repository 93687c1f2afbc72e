"""Sketch-based statistics against brute-force answers and their error bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from larder.plans import jobs
from larder.plans.inputs import Inputs
from tests.helpers import data_dir


def _within_rank(value, ordered, q, slack=0.01):
    n = len(ordered)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(p - target) <= slack * n for p in positions)


def test_supplier_reach_is_close_to_exact(spark):
    folder = data_dir("sf0.01")
    approx = {r["supplier_name"]: (r["school_count"], r["delivery_count"])
              for r in jobs.supplier_reach_approx(spark, folder).collect()}
    exact = {r["supplier_name"]: (r["school_count"], r["delivery_count"])
             for r in jobs.report_supplier_performance(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(a[0] - exact[k][0]) / exact[k][0] for k, a in approx.items()]
    assert all(a[1] == exact[k][1] for k, a in approx.items())
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_daily_demand_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    values = defaultdict(list)
    for r in jobs.ingredient_demand(spark, folder).select("ingredient_id", "estimated_demand").collect():
        values[r[0]].append(r[1])
    for r in jobs.daily_demand_quantiles(spark, folder).collect():
        ordered = sorted(values[r["ingredient_id"]])
        assert r["rows"] == len(ordered)
        assert _within_rank(r["p50"], ordered, 0.5) and _within_rank(r["p90"], ordered, 0.9)


def test_contract_amount_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    values = defaultdict(list)
    clean = Inputs(spark, folder).clean_contracts
    for r in clean.select("category", "contract_amount").collect():
        values[r[0]].append(r[1])
    result = jobs.contract_amount_quantiles(spark, folder).collect()
    assert {r["category"] for r in result} == set(values)
    for r in result:
        ordered = sorted(values[r["category"]])
        assert r["rows"] == len(ordered)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(r[col], ordered, q), (r["category"], col)


def test_quantiles_are_values_of_the_group(spark):
    folder = data_dir("sf0.001")
    demand = jobs.ingredient_demand(spark, folder)
    q = jobs.daily_demand_quantiles(spark, folder)
    missing = q.join(demand.select("ingredient_id", F.col("estimated_demand").alias("p50")),
                     ["ingredient_id", "p50"], "left_anti")
    assert missing.count() == 0
