"""Backtest, weekly forecast, contingency and rule checks on rows worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.config import ModelConfig
from larder.operators import backtest, contingency, quality, reconcile
from larder.plans import jobs
from larder.plans.inputs import Inputs
from tests.helpers import data_dir

D = dt.date


def test_backtest_needs_a_year_before(spark):
    cfg = ModelConfig(lag_days=5)
    features = jobs._features(Inputs(spark, data_dir("sf0.001")), cfg).filter("base_date < '2023-09-01'")
    with pytest.raises(ValueError, match="12 earlier months"):
        backtest.demand_backtest(features, cfg)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, scale):
    folder = data_dir(scale)
    rows = jobs.ingredient_forecast(spark, folder).toPandas()
    demand = jobs.ingredient_demand(spark, folder)
    past = demand.groupBy("school_id", "ingredient_id", F.date_trunc("week", "base_date").cast("date").alias("week")).agg(
        F.sum("estimated_demand").alias("need")).toPandas()
    latest = past[past.need > 0].week.max()
    assert rows.groupby(["school_id", "ingredient_id"]).size().eq(8).all()
    assert len(rows) == 8 * len(past[["school_id", "ingredient_id"]].drop_duplicates())
    assert rows.week_start.min() == latest - dt.timedelta(weeks=3) and rows.week_start.max() == latest + dt.timedelta(weeks=4)
    assert (rows.predicted >= 0).all() and rows.predicted.map(math.isfinite).all()
    held = rows[rows.part == "holdout"]
    old = past[(past.week < latest - dt.timedelta(weeks=3)) & (past.need > 0)].groupby(["school_id", "ingredient_id"])
    weeks = old.week.min().map(lambda w: (latest - dt.timedelta(weeks=3) - w).days // 7)
    means = (old.need.sum() / weeks).rename("mean").reset_index()
    both = held.merge(means, how="left").fillna({"mean": 0.0})
    assert ((both.actual - both.predicted) ** 2).mean() <= ((both.actual - both["mean"]) ** 2).mean()


def contracts(spark, *rows):
    return spark.createDataFrame([(1, s, 1, a, b, Decimal(amount)) for s, a, b, amount in rows],
                                 "school_id long, supplier_name string, category_id long, delivery_start date, delivery_end date, "
                                 "contract_amount decimal(15,2)")


def meals(spark, *rows):
    return spark.createDataFrame([(1, d, n) for d, n in rows], "school_id long, meal_date date, actual_meal_cnt int")


def test_a_long_contract_covers_months_it_delivers_in(spark):
    categories = spark.createDataFrame([(1, Decimal(2))], "category_id long, cost_per_person decimal(10,2)")
    held = contracts(spark, ("a", D(2020, 1, 1), D(2024, 2, 3), 1), ("b", D(2024, 3, 9), D(2024, 3, 1), 1),
                     ("c", D(2024, 4, 2), D(2024, 4, 4), 1))
    eaten = meals(spark, (D(2024, 1, 5), 3), (D(2024, 2, 5), 4), (D(2024, 2, 6), 5), (D(2024, 2, 6), 1), (D(2024, 3, 5), 6),
                  (D(2024, 4, 3), 7))
    found = contingency.contract_coverage_gaps(held, eaten, categories).orderBy("month").collect()
    assert [tuple(r) for r in found] == [(1, 1, D(2024, 2, 1), 2, 10, Decimal(20)), (1, 1, D(2024, 3, 1), 1, 6, Decimal(12))]


def test_outage_counts_only_months_after_the_supplier_starts(spark):
    held = contracts(spark, ("big", D(2024, 2, 1), D(2024, 3, 1), 90), ("small", D(2024, 1, 1), D(2024, 1, 2), 60),
                     ("idle", D(2024, 4, 1), D(2024, 4, 1), 0))
    risk = spark.createDataFrame([(1, 1, D(2024, 1, 31), Decimal(50), Decimal(10), 0), (1, 1, D(2024, 2, 29), Decimal(100), Decimal(40), 0)],
                                 "school_id long, category_id long, log_date date, stock_diff decimal(38,2), "
                                 "demand_cost decimal(38,2), stockout_risk_level int")
    found = {r[0]: tuple(r)[2:] for r in contingency.supplier_outage_impact(held, risk).collect()}
    assert found == {"big": (1, 1, 1), "small": (2, 1, 1), "idle": (0, 0, 0)}


def test_spellings_of_one_supplier(spark):
    names = ["(주)한빛 푸드", "한빛푸드", "한빛푸드　주식회사", "Café A", "CAFE A", "cafe a", "(주)", "㈜"]
    found = reconcile.supplier_merge_candidates(contracts(spark, *[(n, D(2024, 1, 1), D(2024, 1, 1), 5) for n in names])).collect()
    assert {r["supplier_name"]: (r["match_name"], r["spellings"], r["group_amount"]) for r in found} == {
        **{n: ("한빛푸드", 3, 15) for n in names[:3]}, "CAFE A": ("cafea", 2, 10), "cafe a": ("cafea", 2, 10)}


def test_every_rule_of_the_fact_tables_is_counted(spark):
    schools = spark.createDataFrame([(7, "가")], "school_id long, school_name string")
    # Made-up meals: one good, one repeated, one with a negative count, one with everything wrong.
    rows = [("가", "20240102", "5", "중식", "3"), (" 가 ", "20240102", "6", "중식", None), ("가", "20240103", "-7", "중식", "130"),
            ("나", "2024-01-02", "1.5", None, "NaN"), ("가", "20240104", "0", "x" * 101, "0")]
    feed = spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)],
                                 "src_file string, line_no long, school_name string, meal_date string, actual_meal_cnt string, "
                                 "menu_type string, waste_rate string")
    meals_ = quality.uncleaned_meals(feed, schools)
    found = {r["rule"]: r["violations"] for r in quality.fact_table_rules({"meal_records": meals_}).collect()}
    assert found == {"not_null:school_id": 1, "not_null:meal_date": 1, "not_null:actual_meal_cnt": 1, "not_null:menu_type": 1,
                     "count": 1, "waste": 1, "length": 1, "unique": 1}
    reasons = {r["line_no"]: r["reasons"] for r in quality.broken_rows("meal_records", meals_).collect()}
    assert reasons == {1: ["unique"], 2: ["count", "waste"], 4: ["length"],
                       3: ["not_null:school_id", "not_null:meal_date", "not_null:actual_meal_cnt", "not_null:menu_type"]}


def test_receipts_are_held_against_their_contract(spark):
    clean = spark.createDataFrame([("A", Decimal(100), D(2024, 1, 31), "f", 2), ("A", Decimal(7), D(2024, 5, 1), "f", 3),
                                   ("B", Decimal(50), D(2024, 1, 31), "f", 4), (None, Decimal(9), D(2024, 1, 1), "f", 5)],
                                  "contract_no string, contract_amount decimal(15,2), delivery_end date, src_file string, line_no long")
    receipts = spark.createDataFrame([("A", D(2024, 1, 31), "1.5", "10.01"), ("A", D(2024, 2, 1), "-0.5", "10"), ("Z", D(2024, 1, 1), "1", "3"),
                                      (None, D(2024, 1, 1), "1", "1")], "contract_no string, receipt_date date, quantity string, unit_price string")
    receipts = receipts.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("quantity", "unit_price")})
    found = {r[0]: tuple(None if v is None else float(v) for v in r[1:]) for r in reconcile.contract_fulfilment(clean, receipts).collect()}
    assert found == {"A": (100, 2, 10.02, -5, 89.98), "B": (50, 0, 0, 0, 50), "Z": (None, 1, 3, None, None)}
    assert reconcile.receipts_without_contract(receipts).count() == 1
