"""Demand expansion, features, splits, metrics and models on small inputs."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from larder.operators import demand as dem
from larder.operators.common import keep_rows

D = dt.date


def _series(spark, n, start=D(2024, 3, 4)):
    days = [start + dt.timedelta(days=3 * i + (i % 2)) for i in range(n)]
    rows = [(1, 5, d, 100, 500, float(10 * (i + 1)), d.month, d.weekday()) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "school_id long, ingredient_id long, base_date date, actual_meal_cnt int, "
                                       "student_cnt int, estimated_demand double, month int, day_of_week int")


def test_lags_count_rows_and_trailing_mean_excludes_current(spark):
    feats = dem.demand_features(_series(spark, 9)).orderBy("base_date").collect()
    assert len(feats) == 6
    assert (feats[0]["lag_1"], feats[0]["lag_3"], feats[0]["rolling_7_mean"]) == (30.0, 10.0, 20.0)
    assert (feats[-1]["lag_1"], feats[-1]["lag_3"], feats[-1]["rolling_7_mean"]) == (80.0, 60.0, 50.0)


@pytest.mark.parametrize("n,train_dates", [(2, 1), (3, 2), (4, 3), (5, 4), (10, 8)])
def test_ratio_split_counts_distinct_dates(spark, n, train_dates):
    df = _series(spark, n)
    train_end, test_start, count = dem.split_dates(df)
    assert count == n
    assert df.filter(F.col("base_date") <= train_end).count() == train_dates
    assert test_start > train_end


def test_ratio_split_needs_two_dates(spark):
    with pytest.raises(ValueError):
        dem.split_dates(_series(spark, 1))


def test_daily_demand_takes_max_headcount_and_sums_demand(spark):
    meals = spark.createDataFrame([("가초등학교", D(2024, 3, 4), 100, "중식"), ("가초등학교", D(2024, 3, 4), 40, "석식")],
                                  "school_name string, meal_date date, actual_meal_cnt int, menu_type string")
    recipes = spark.createDataFrame([(1, "중식", 9, Decimal("0.1500")), (2, " 석식\t", 9, Decimal("0.1500")),
                                     (3, "석식", 8, Decimal("0.0000"))],
                                    "recipe_id long, menu_type string, ingredient_id long, qty_per_meal decimal(8,4)")
    schools = spark.createDataFrame([(3, "가초등학교", 640)], "school_id long, school_name string, student_cnt int")
    rows = dem.ingredient_demand(meals, recipes, schools).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["actual_meal_cnt"], r["estimated_demand"], r["student_cnt"], r["day_of_week"]) == (100, 21.0, 640, 0)


def _counted(df, read):
    """The rows of ``df``, each added to ``read`` when taken."""
    def count(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame
    return df.mapInPandas(count, df.schema)


def test_ratio_split_reads_the_features_once(spark):
    read = spark.sparkContext.accumulator(0)
    row = dem.train_test_split_dates(_counted(_series(spark, 10), read)).first()
    assert (row["n_dates"], row["train_rows"], row["test_rows"]) == (10, 8, 2)
    assert read.value == 10


def test_manual_split_reads_the_features_once(spark):
    read = spark.sparkContext.accumulator(0)
    rows = dem.manual_date_split(_counted(_series(spark, 10), read), D(2024, 3, 10), D(2024, 3, 10)).collect()
    assert sorted(r["split"] for r in rows) == ["test"] * 8 + ["train"] * 3
    assert read.value == 10


def test_features_move_meals_between_tasks_once(spark, monkeypatch):
    monkeypatch.setattr(dem, "MEALS_PER_PARTITION", 2)
    meals = keep_rows(spark.createDataFrame([("가초등학교", D(2024, 3, n), 100, "중식") for n in range(4, 9)],
                                            "school_name string, meal_date date, actual_meal_cnt int, menu_type string"))
    recipes = keep_rows(spark.createDataFrame([("중식", 9, Decimal("0.1500")), ("중식", 8, Decimal("0.2000"))],
                                              "menu_type string, ingredient_id long, qty_per_meal decimal(8,4)"))
    schools = keep_rows(spark.createDataFrame([(3, "가초등학교", 640)], "school_id long, school_name string, student_cnt int"))
    feats = dem.demand_features(dem.ingredient_demand(meals, recipes, schools))
    plan = feats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted((r["ingredient_id"], r["lag_1"]) for r in feats.collect()) == [(8, 20.0)] * 2 + [(9, 15.0)] * 2
