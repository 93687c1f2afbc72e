"""Missing meal records and ingredient stock on rows worked out by hand."""

import datetime as dt
import re
from decimal import Decimal

from larder.operators import common, kitchens

D = dt.date


def test_gaps_span_weekends_and_end_at_a_record(spark):
    """School 3 misses Thursday to Monday and, after a record, Wednesday; school 4 is alone in its region."""
    week = [D(2024, 3, d) for d in (6, 7, 8, 11, 12, 13, 14)]
    rows = [(s, d, "lunch", 100) for s in (1, 2) for d in week]
    rows += [(3, D(2024, 3, d), menu, 30) for d in (6, 12, 14) for menu in ("lunch", "dinner")]
    rows += [(1, D(2024, 3, 9), "lunch", 5), (4, week[0], "lunch", 9), (4, week[-1], "lunch", 9)]
    meals = spark.createDataFrame(rows, "school_id long, meal_date date, menu_type string, actual_meal_cnt int")
    schools = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "a")], "school_id long, region string")
    got = sorted(map(tuple, kitchens.unreported_meals(meals, schools).collect()))
    assert got == [(3, D(2024, 3, 7), D(2024, 3, 11), 3, 180.0), (3, D(2024, 3, 13), D(2024, 3, 13), 1, 60.0)]
    assert kitchens.unreported_meals(meals.filter("false"), schools).count() == 0


def test_a_deficit_carries_into_the_next_week(spark):
    meals = spark.createDataFrame([(1, D(2024, 3, 4), "lunch", 10), (1, D(2024, 3, 10), "lunch", 10), (1, D(2024, 3, 5), "none", 9)],
                                  "school_id long, meal_date date, menu_type string, actual_meal_cnt int")
    recipes = spark.createDataFrame([(" lunch ", 7, Decimal("0.5")), ("lunch", 7, Decimal("0.1")), ("lunch", 8, Decimal("0"))],
                                    "menu_type string, ingredient_id long, qty_per_meal decimal(8,4)")
    deliveries = spark.createDataFrame([(1, 7, D(2024, 3, 6), Decimal("3")), (1, 7, D(2024, 3, 11), Decimal("4")), (2, 7, D(2024, 3, 6), Decimal("9"))],
                                       "school_id long, ingredient_id long, delivery_date date, quantity decimal(10,2)")
    schools = spark.createDataFrame([(1,)], "school_id long")
    got = kitchens.ingredient_stock_cover(deliveries, meals, recipes, schools).orderBy("week_start").collect()
    assert [tuple(r) for r in got] == [(1, 7, D(2024, 3, 4), 3, 12, -9, 0.25), (1, 7, D(2024, 3, 11), 4, 0, -5, None)]


def test_a_task_takes_a_share_of_the_schools_not_a_region(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PARTITION", 10)
    days = [D(2024, 3, d) for d in (4, 5, 6, 7, 8)]
    rows = [(s, d, 10) for s in range(40) for d in days if s or d != days[2]]
    meals = spark.createDataFrame(rows, "school_id long, meal_date date, actual_meal_cnt int")
    schools = spark.createDataFrame([(s, "a") for s in range(40)], "school_id long, region string")
    gaps = kitchens.unreported_meals(meals, schools)
    assert [tuple(r) for r in gaps.collect()] == [(0, days[2], days[2], 1, 10.0)]
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    # 199 records in partitions of 10, and three times as many rows where expected days join them.
    assert "RepartitionByExpression [school_id" in plan and {"20", "60"} <= set(re.findall(r"\], (\d+)", plan))
