"""Daily ingredient demand, its model features and the chronological split."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window, functions as F

from larder.config import ModelConfig
from larder.functions import day_of_week, strip_text
from larder.functions import sql_text as _q
from larder.operators.common import keep_rows, materialize, require_rows
from larder.operators.meals import MEAL_STAGE_CTE

SERIES = ("school_id", "ingredient_id")
MEALS_PER_PARTITION = 40_000


def usable_recipes(menu_recipe: DataFrame) -> DataFrame:
    """Recipe lines with trimmed menu_type and a positive quantity."""
    return (menu_recipe.select(strip_text("menu_type").alias("menu_type"), "ingredient_id", "qty_per_meal")
                       .filter(F.col("qty_per_meal") > 0))


def meals_without_recipe(clean_meals: DataFrame, menu_recipe: DataFrame) -> DataFrame:
    """Cleaned meals whose menu has no usable recipe, counted per menu."""
    menus = usable_recipes(menu_recipe).select("menu_type").distinct()
    return (clean_meals.join(menus, "menu_type", "left_anti")
                       .groupBy("menu_type").agg(F.count(F.lit(1)).alias("meal_rows")))


def ingredient_demand(clean_meals: DataFrame, menu_recipe: DataFrame, schools: DataFrame,
                      check_nonempty: bool = True) -> DataFrame:
    """Daily demand per (school, ingredient, day) from this run's meals.

    Each meal joins every recipe line of its menu. Per school, day and
    ingredient: the largest headcount over its menus and the sum of
    headcount x qty_per_meal. Schools resolve by exact name; unknown ones
    drop out. Fails when no meal matches a recipe.

    Meals are partitioned by school before recipes multiply them, so neither
    the daily sums nor windows over a school's series move the longer rows.
    The number of partitions follows the meals, which are counted first: pass
    rows that are already kept.
    """
    meals = clean_meals.select("school_name", "meal_date", "menu_type", "actual_meal_cnt")
    recipes = usable_recipes(menu_recipe)
    if check_nonempty:
        require_rows(meals.join(recipes, "menu_type"), "ingredient demand: no meal matches a recipe")
    parts = max(1, math.ceil(meals.count() / MEALS_PER_PARTITION))
    served = meals.join(schools.select("school_name", "school_id", "student_cnt"), "school_name").drop("school_name")
    daily = served.repartition(parts, "school_id").join(recipes, "menu_type").groupBy(
        "school_id", "student_cnt", "meal_date", "ingredient_id").agg(
        F.max("actual_meal_cnt").alias("actual_meal_cnt"),
        F.sum(F.col("actual_meal_cnt").cast("decimal(10,0)") * F.col("qty_per_meal")).alias("_demand"))
    return daily.select(
        "school_id", "ingredient_id", F.col("meal_date").alias("base_date"), "actual_meal_cnt",
        "student_cnt", F.col("_demand").cast("double").alias("estimated_demand"),
        F.month("meal_date").alias("month"), day_of_week("meal_date").alias("day_of_week"))


def demand_features(demand: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Lag and trailing-mean features per (school, ingredient) series.

    lag_1 and lag_N count rows, not days. rolling_7_mean averages up to the
    seven preceding rows, excluding the current one, and is computed before
    the warm-up rows lacking a lag are dropped. All columns share one
    window specification, so one sort serves them all.
    """
    w = Window.partitionBy(*SERIES).orderBy("base_date")
    lag_n = f"lag_{cfg.lag_days}"
    lags = {"lag_1": F.lag("estimated_demand", 1).over(w)}
    lags[lag_n] = F.lag("estimated_demand", cfg.lag_days).over(w)
    trailing = F.avg("estimated_demand").over(w.rowsBetween(-cfg.trailing_rows, -1))
    out = demand.select("*", *[expr.alias(name) for name, expr in lags.items()],
                        trailing.alias(f"rolling_{cfg.trailing_rows}_mean"),
                        F.when(F.col("day_of_week") >= 5, 1).otherwise(0).alias("is_weekend"))
    return out.dropna(subset=list(lags))


def _rows_per_date(features: DataFrame) -> DataFrame:
    """Feature rows of every date, counted in one pass over the features."""
    return materialize(features.groupBy("base_date").agg(F.count(F.lit(1)).alias("rows")))


def _split_at(dates: DataFrame, ratio: float) -> tuple[dt.date, dt.date, int]:
    numbered = dates.select("base_date", (F.row_number().over(Window.orderBy("base_date")) - 1).alias("i"))
    n = dates.count()
    if n < 2:
        raise ValueError(f"chronological split needs at least 2 distinct dates, found {n}")
    i = max(0, min(int(n * ratio) - 1, n - 2))
    picked = {r["i"]: r["base_date"] for r in numbered.filter(F.col("i").isin(i, i + 1)).collect()}
    return picked[i], picked[i + 1], n


def split_dates(features: DataFrame, ratio: float = 0.8) -> tuple[dt.date, dt.date, int]:
    """(train_end, test_start, n) at ``ratio`` of the distinct dates.

    With n distinct dates ascending, train ends at index
    max(0, min(floor(n x ratio) - 1, n - 2)). The distinct dates are few
    (one per calendar day), so numbering them needs no partitioning.
    """
    return _split_at(_rows_per_date(features), ratio)


def split_by_dates(features: DataFrame, train_end: dt.date, test_start: dt.date) -> tuple[DataFrame, DataFrame]:
    """Train rows are dated <= train_end, test rows >= test_start."""
    train = features.filter(F.col("base_date") <= F.lit(train_end))
    test = features.filter(F.col("base_date") >= F.lit(test_start))
    return train, test


def train_test_split_dates(features: DataFrame, ratio: float = 0.8) -> DataFrame:
    """One row describing the ratio split: dates and row counts."""
    dates = _rows_per_date(features)
    train_end, test_start, n = _split_at(dates, ratio)
    counts = dates.agg(
        F.sum(F.when(F.col("base_date") <= F.lit(train_end), F.col("rows"))).alias("train_rows"),
        F.sum(F.when(F.col("base_date") >= F.lit(test_start), F.col("rows"))).alias("test_rows"))
    return counts.select(F.lit(n).cast("long").alias("n_dates"), F.lit(train_end).alias("train_end"),
                         F.lit(test_start).alias("test_start"), "train_rows", "test_rows")


def manual_date_split(features: DataFrame, train_end: dt.date, test_start: dt.date) -> DataFrame:
    """Each feature row tagged with the split(s) it falls in; fails if one is empty.

    Overlapping dates put a row in both splits; a gap leaves it in neither.
    """
    key = [*SERIES, "base_date"]
    train, test = split_by_dates(keep_rows(features.select(*key)), train_end, test_start)
    if train.isEmpty() or test.isEmpty():
        raise ValueError("manual split: the train or test split is empty")
    return (train.select(*key, F.lit("train").alias("split"))
                 .unionByName(test.select(*key, F.lit("test").alias("split"))))


# Reference SQL (DuckDB) for demand, features and splits; tests compare with it.
DEMAND_CTE = f"""{MEAL_STAGE_CTE},
recipes AS (SELECT {_q.trim('menu_type')} AS menu_type, ingredient_id, qty_per_meal FROM menu_recipe
            WHERE qty_per_meal > 0),
daily AS (
  SELECT m.school_name, m.meal_date, r.ingredient_id, max(m.actual_meal_cnt) AS actual_meal_cnt,
         sum(m.actual_meal_cnt * r.qty_per_meal) AS demand
  FROM clean_meals m JOIN recipes r ON r.menu_type = m.menu_type GROUP BY ALL),
demand AS (
  SELECT s.school_id, d.ingredient_id, d.meal_date AS base_date, d.actual_meal_cnt, s.student_cnt,
         d.demand::DOUBLE AS estimated_demand, month(d.meal_date) AS month, isodow(d.meal_date) - 1 AS day_of_week
  FROM daily d JOIN schools s ON s.school_name = d.school_name),
lagged AS (
  SELECT *, lag(estimated_demand, 1) OVER w AS lag_1, lag(estimated_demand, 3) OVER w AS lag_3,
         avg(estimated_demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7_mean,
         CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend
  FROM demand WINDOW w AS (PARTITION BY school_id, ingredient_id ORDER BY base_date)),
features AS (SELECT * FROM lagged WHERE lag_1 IS NOT NULL AND lag_3 IS NOT NULL),
dates AS (SELECT base_date, row_number() OVER (ORDER BY base_date) - 1 AS i, count(*) OVER () AS n
          FROM (SELECT DISTINCT base_date FROM features)),
cut AS (SELECT greatest(0, least(floor(n * 0.8)::BIGINT - 1, n - 2)) AS i, n FROM dates LIMIT 1),
split AS (SELECT c.n, (SELECT base_date FROM dates WHERE dates.i = c.i) AS train_end,
                 (SELECT base_date FROM dates WHERE dates.i = c.i + 1) AS test_start FROM cut c)"""

INGREDIENT_DEMAND_SQL = f"WITH {DEMAND_CTE} SELECT * FROM demand"

MEALS_WITHOUT_RECIPE_SQL = f"""WITH {DEMAND_CTE}
SELECT menu_type, count(*) AS meal_rows FROM clean_meals
WHERE menu_type NOT IN (SELECT menu_type FROM recipes) GROUP BY menu_type"""

DEMAND_FEATURES_SQL = f"WITH {DEMAND_CTE} SELECT * FROM features"

TRAIN_TEST_SPLIT_DATES_SQL = f"""WITH {DEMAND_CTE}
SELECT s.n AS n_dates, s.train_end, s.test_start,
       (SELECT count(*) FROM features WHERE base_date <= s.train_end) AS train_rows,
       (SELECT count(*) FROM features WHERE base_date >= s.test_start) AS test_rows
FROM split s"""

MANUAL_DATE_SPLIT_SQL = f"""WITH {DEMAND_CTE}
SELECT school_id, ingredient_id, base_date, 'train' AS split FROM features WHERE base_date <= DATE '2024-10-31'
UNION ALL
SELECT school_id, ingredient_id, base_date, 'test' AS split FROM features WHERE base_date >= DATE '2024-11-01'"""

LAG_BASELINE_METRICS_SQL = f"""WITH {DEMAND_CTE},
scored AS (SELECT estimated_demand AS y, greatest(lag_1, 0) AS p FROM features, split WHERE base_date >= test_start),
agg AS (SELECT avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse, sum((y - p) * (y - p)) AS sse,
               sum((y - (SELECT avg(y) FROM scored)) * (y - (SELECT avg(y) FROM scored))) AS sst,
               min(y) AS lo, max(y) AS hi FROM scored)
SELECT mae, rmse, CASE WHEN lo = hi THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM agg"""
