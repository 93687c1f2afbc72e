"""Data-quality checks on hand-built tables with known violations."""

import datetime as dt
from decimal import Decimal

from larder import schemas
from larder.operators import quality
from larder.plans import jobs
from tests.helpers import data_dir

T = dt.datetime(2024, 1, 1)


def _tables(spark):
    schools = spark.createDataFrame([
        (1, "가초등학교", "서울", 10, "초등학교", T),
        (2, "가초등학교", "부산", -1, "유치원", T),       # duplicate name, negative count, unknown type
        (2, "나중학교", None, 5, "중학교", T),           # duplicate id, missing region
    ], schemas.SCHOOLS)
    categories = spark.createDataFrame([(1, "곡류", Decimal("10.00"), T)],
                                       "category_id long, category_name string, cost_per_person decimal(10,2), created_at timestamp")
    ingredients = spark.createDataFrame([(1, "쌀", "곡류", "kg", 30, Decimal("0.00"), T)],
                                        "ingredient_id long, ingredient_name string, category string, unit string, "
                                        "shelf_life int, min_stock decimal(10,2), created_at timestamp")
    suppliers = spark.createDataFrame([(1, "공급사", None, None, 1, T)], schemas.SUPPLIERS)
    deliveries = spark.createDataFrame([
        (1, 1, 1, 1, dt.date(2024, 1, 2), Decimal("1.00"), Decimal("2.00"), T),
        (2, 9, 1, 7, dt.date(2024, 1, 2), Decimal("0.00"), Decimal("2.00"), T),   # orphans, zero quantity
        (3, 9, 1, 1, dt.date(2024, 1, 3), Decimal("1.00"), Decimal("2.00"), T),   # same orphan school
    ], "delivery_id long, school_id long, ingredient_id long, supplier_id long, delivery_date date, "
       "quantity decimal(10,2), unit_price decimal(10,2), created_at timestamp")
    recipes = spark.createDataFrame([(1, "중식", 1, Decimal("0.1000"), T)],
                                    "recipe_id long, menu_type string, ingredient_id long, qty_per_meal decimal(8,4), "
                                    "created_at timestamp")
    log = spark.createDataFrame([(1, 1, 4, dt.date(2024, 1, 31), Decimal("1.00"), None, 3, None, T)], schemas.RISK_LOG)
    return {"schools": schools, "food_categories": categories, "ingredients": ingredients,
            "supplier_master": suppliers, "deliveries": deliveries, "menu_recipe": recipes, "risk_log": log}


def test_constraint_violations(spark):
    got = {(r["table"], r["row_id"], r["rule"]) for r in quality.constraint_violations(_tables(spark)).collect()}
    assert got == {
        ("schools", 2, "student_cnt >= 0"), ("schools", 2, "school_type is a known type"),
        ("schools", 2, "region not null"),
        ("schools", 2, "unique (school_id)"), ("schools", 1, "unique (school_name)"),
        ("schools", 2, "unique (school_name)"),
        ("deliveries", 2, "quantity > 0"),
        ("risk_log", 1, "stockout_risk_level in (0, 1, 2)"),
    }


def test_orphan_counts(spark):
    got = {r["child"]: (r["orphan_rows"], r["orphan_values"]) for r in quality.orphan_counts(_tables(spark)).collect()}
    assert got == {"deliveries.school_id": (2, 1), "deliveries.ingredient_id": (0, 0),
                   "deliveries.supplier_id": (1, 1), "risk_log.school_id": (0, 0),
                   "risk_log.category_id": (1, 1), "menu_recipe.ingredient_id": (0, 0)}


def test_rules_of_stored_meals_and_contracts(spark):
    day = dt.date(2024, 1, 2)
    meals = spark.createDataFrame([
        (1, 1, day, 10, "중식", Decimal("3.50"), None, T),
        (2, 1, day, -1, "중식", Decimal("101.00"), None, T),   # same key, negative count, rate out of range
        (3, None, day, 10, "석식", None, None, T),
    ], schemas.MEAL_RECORDS)
    contracts = spark.createDataFrame([
        (1, 1, 1, "공급사", 1, day, day, day, Decimal("5.00"), None, T),
        (2, 1, 1, "공급사", 1, day, day, day, Decimal("0.00"), "가" * 256, T),
    ], schemas.CONTRACTS)
    found = quality.constraint_violations({"meal_records": meals, "contracts": contracts}).collect()
    assert {(r["table"], r["row_id"], r["rule"]) for r in found} == {
        ("meal_records", 1, "unique (school_id, meal_date, menu_type)"),
        ("meal_records", 2, "unique (school_id, meal_date, menu_type)"),
        ("meal_records", 2, "actual_meal_cnt >= 0"), ("meal_records", 2, "waste_rate in 0-100"),
        ("meal_records", 3, "school_id not null"),
        ("contracts", 2, "contract_amount > 0"), ("contracts", 2, "raw_contract_name at most 255 characters"),
    }


def test_fact_rules_parse_the_feeds_once(spark):
    plan = jobs.fact_table_rules(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "meal_feed.parquet" not in plan and "contract_feed.parquet" not in plan
