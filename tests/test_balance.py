"""Monthly balance and risk grading on a hand-worked series."""

import datetime as dt
from decimal import Decimal

import pytest

from larder.operators import balance as bal

D = dt.date


def _inputs(spark, cost=Decimal("100.00")):
    categories = spark.createDataFrame([(1, "곡류", cost)], "category_id long, category_name string, cost_per_person decimal(10,2)")
    contracts = spark.createDataFrame([
        (7, 1, D(2024, 1, 5), Decimal("2200.00")),
        (7, 1, D(2024, 2, 1), Decimal("600.00")),
        (7, 1, D(2024, 4, 9), Decimal("200.00")),
        (7, 1, D(2024, 6, 30), Decimal("1500.00")),
        (7, 1, D(2024, 6, 1), Decimal("1000.00")),
    ], "school_id long, category_id long, delivery_start date, contract_amount decimal(15,2)")
    meals = spark.createDataFrame([
        (7, D(2024, 1, 10), 6), (7, D(2024, 1, 11), 4),
        (7, D(2024, 2, 29), 10),
        (7, D(2024, 3, 4), 20),
        (7, D(2024, 6, 3), 10),
    ], "school_id long, meal_date date, actual_meal_cnt int")
    return contracts, meals, categories


def test_worked_series(spark):
    contracts, meals, categories = _inputs(spark)
    risk = bal.grade_risk(bal.monthly_balance(contracts, meals, categories))
    rows = {r["log_date"]: r for r in risk.collect()}
    assert sorted(rows) == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30), D(2024, 6, 30)]
    expect = {  # stock_diff, estimated_stock, ratio, level
        D(2024, 1, 31): (Decimal("1200"), Decimal("1200"), 1.2, 0),
        D(2024, 2, 29): (Decimal("800"), Decimal("800"), 0.8, 1),
        D(2024, 3, 31): (Decimal("-1200"), Decimal("0"), 0.0, 2),
        D(2024, 4, 30): (Decimal("-1000"), Decimal("0"), float("inf"), 0),
        D(2024, 6, 30): (Decimal("500"), Decimal("500"), 0.5, 2),
    }
    for day, (diff, stock, ratio, level) in expect.items():
        r = rows[day]
        assert r["stock_diff"] == diff and r["estimated_stock"] == stock
        assert r["demand_ratio"] == pytest.approx(ratio) if ratio != float("inf") else r["demand_ratio"] == ratio
        assert r["stockout_risk_level"] == level
    assert rows[D(2024, 4, 30)]["actual_meal_cnt"] is None
    assert rows[D(2024, 3, 31)]["supply_cost"] == Decimal("0")
    assert rows[D(2024, 6, 30)]["cum_supply"] == Decimal("5500")


def test_last_cumulative_supply_is_total_contract_value(spark):
    contracts, meals, categories = _inputs(spark)
    balance = bal.monthly_balance(contracts, meals, categories)
    last = balance.orderBy("log_date").collect()[-1]
    assert last["cum_supply"] == sum(r["contract_amount"] for r in contracts.collect())


def test_fails_without_costed_category(spark):
    contracts, meals, _ = _inputs(spark)
    none = spark.createDataFrame([(1, "곡류", Decimal("0.00"))], "category_id long, category_name string, cost_per_person decimal(10,2)")
    with pytest.raises(ValueError):
        bal.monthly_balance(contracts, meals, none)


def test_result_does_not_depend_on_partitioning(spark):
    contracts, meals, categories = _inputs(spark)
    a = sorted(bal.monthly_balance(contracts, meals, categories).collect())
    b = sorted(bal.monthly_balance(contracts.repartition(5), meals.repartition(3), categories).collect())
    assert a == b
