"""Several streams in one store, repeated loads, large amounts and many categories."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from larder.config import ModelConfig
from larder.functions import parse_decimal_amount, parse_number
from larder.operators import balance, demand, reports
from larder.session import shared_dir

DAY = dt.date(2024, 3, 4)
NOW = dt.datetime(2024, 1, 1)


@pytest.fixture
def root(spark):
    return f"{shared_dir(spark)}/test-limits-{uuid.uuid4().hex[:8]}"


def test_large_delivery_lines(spark):
    deliveries = spark.createDataFrame(
        [(1, 7, DAY, Decimal("20000.00"), Decimal("1000000.00")), (1, 7, DAY, Decimal("0.05"), Decimal("0.10"))],
        "school_id long, supplier_id long, delivery_date date, quantity decimal(10,2), unit_price decimal(10,2)")
    schools = spark.createDataFrame([(1, "가초등학교", "서울")], "school_id long, school_name string, region string")
    suppliers = spark.createDataFrame([(7, "나상사", "부산")], "supplier_id long, supplier_name string, region string")
    total = Decimal("20000000000.01")  # 0.005 rounds half up to 0.01
    assert [tuple(r) for r in reports.report_monthly_deliveries(deliveries, schools).collect()] == [
        ("가초등학교", "서울", "2024-03", total, 2)]
    assert [tuple(r) for r in reports.report_supplier_performance(deliveries, suppliers).collect()] == [
        ("나상사", "부산", 1, 2, total)]


def test_any_number_of_categories(spark):
    headcount = spark.createDataFrame([(1, DAY, 10)], "school_id long, month date, actual_meal_cnt long")
    categories = spark.range(10_001).selectExpr("id AS category_id", "CAST(2.5 AS decimal(10,2)) AS cost_per_person")
    rows = balance.category_demand(headcount, categories)
    assert rows.count() == 10_001 and rows.first().demand_cost == 25
    with pytest.raises(ValueError, match="positive cost"):
        balance.category_demand(headcount, categories.filter("false"))


def test_numbers_with_exponents(spark):
    df = spark.createDataFrame([("1e1",), (" 4.2 ",), ("1e2147483647",), ("NaN",), ("1" * 50,), (None,)], "v string")
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [10.0, 4.2, None, None, float("1" * 50), None]
    assert [r[0] for r in df.select(parse_decimal_amount("v")).collect()] == [10, Decimal("4.20"), None, None, None, None]


def test_features_follow_the_lag(spark):
    rows = [(1, 1, DAY + dt.timedelta(i), 10, 20, float(i), 3, i % 7) for i in range(9)]
    series = spark.createDataFrame(rows, "school_id long, ingredient_id long, base_date date, actual_meal_cnt int, "
                                         "student_cnt int, estimated_demand double, month int, day_of_week int")
    cfg = ModelConfig(lag_days=5)
    features = demand.demand_features(series, cfg)
    assert set(cfg.features) <= set(features.columns) and "lag_5" in cfg.features
    assert sorted(r.lag_5 for r in features.collect()) == [0.0, 1.0, 2.0, 3.0]
