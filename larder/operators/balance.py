"""Monthly supply against demand per school and food category, and risk.

Supply is the contracted amount, counted wholly in the month its delivery
starts. Demand is the month's headcount times each category's cost per
person. Running totals per (school, category) give the stock left after
each month; a deficit carries forward. Each month is then graded into three
risk levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from larder import config
from larder.functions import coverage_ratio, month_end, month_start, risk_note, risk_tier
from larder.functions import sql_text as _q
from larder.operators.common import require_rows
from larder.operators.contracts import CONTRACT_STAGE_CTE
from larder.operators.loading import STORED_MEALS_CTE
from larder.operators.meals import MEAL_STAGE_CTE

BALANCE_KEY = ("school_id", "category_id", "log_date")
MONEY = "decimal(38,2)"


def monthly_supply(contracts: DataFrame) -> DataFrame:
    """Sum of contract_amount per (school_id, category_id, delivery month)."""
    return (contracts.groupBy("school_id", "category_id",
                              month_start("delivery_start").alias("month"))
                     .agg(F.sum("contract_amount").cast(MONEY).alias("supply_cost")))


def monthly_headcount(meals: DataFrame) -> DataFrame:
    """Sum of actual_meal_cnt per (school_id, month) over all menus."""
    return (meals.groupBy("school_id", month_start("meal_date").alias("month"))
                 .agg(F.sum("actual_meal_cnt").cast("long").alias("actual_meal_cnt")))


def category_demand(headcount: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly demand cost per costed category: headcount x cost_per_person.

    Every costed category gets demand, contracted or not. The categories
    form one array (a scalar subquery) that ``explode`` expands per month, so
    no cartesian join appears in the plan. Fails when no category has a
    positive cost, since demand could not be estimated.
    """
    costed = categories.filter(F.col("cost_per_person") > 0)
    require_rows(costed, "monthly balance: no food category has a positive cost_per_person")
    pairs = costed.agg(F.collect_list(F.struct(
        F.col("category_id").cast("long").alias("category_id"),
        F.col("cost_per_person").cast("decimal(10,2)").alias("cost")))).scalar()
    expanded = headcount.select("school_id", "month", "actual_meal_cnt",
                                F.explode(pairs).alias("_c"))
    return expanded.select(
        "school_id", F.col("_c.category_id").alias("category_id"), "month", "actual_meal_cnt",
        (F.col("actual_meal_cnt") * F.col("_c.cost")).cast(MONEY).alias("demand_cost"))


def monthly_balance(contracts: DataFrame, meals: DataFrame, categories: DataFrame) -> DataFrame:
    """Cumulative monthly balance per (school_id, category_id).

    One row per (school, category, month) with supply or meals. Both sides
    are aggregated before they meet; aligning them by union and aggregate
    equals a full outer join with zero fill. Running
    totals are a window per series, whose length is bounded by the number
    of months, so a large school never builds an oversized window.
    """
    supply = monthly_supply(contracts).select(
        "school_id", "category_id", "month", "supply_cost",
        F.lit(None).cast("long").alias("actual_meal_cnt"), F.lit(None).cast(MONEY).alias("demand_cost"))
    demand = category_demand(monthly_headcount(meals), categories).select(
        "school_id", "category_id", "month", F.lit(None).cast(MONEY).alias("supply_cost"),
        "actual_meal_cnt", "demand_cost")
    # One exchange by series serves both the monthly aggregate and the
    # running-total window; both inputs are already aggregated, so little
    # is lost by skipping a map-side combine here.
    aligned = (supply.unionByName(demand)
               .repartition("school_id", "category_id")
               .groupBy("school_id", "category_id", "month")
               .agg(F.coalesce(F.sum("supply_cost"), F.lit(0)).cast(MONEY).alias("supply_cost"),
                    F.sum("actual_meal_cnt").cast("long").alias("actual_meal_cnt"),
                    F.coalesce(F.sum("demand_cost"), F.lit(0)).cast(MONEY).alias("demand_cost")))
    series = (Window.partitionBy("school_id", "category_id").orderBy("month")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum_supply = F.sum("supply_cost").over(series).cast(MONEY)
    cum_demand = F.sum("demand_cost").over(series).cast(MONEY)
    out = (aligned.select("*", cum_supply.alias("cum_supply"), cum_demand.alias("cum_demand"))
                  .withColumn("stock_diff", (F.col("cum_supply") - F.col("cum_demand")).cast(MONEY)))
    return out.select(
        "school_id", "category_id", month_end("month").alias("log_date"),
        "supply_cost", "actual_meal_cnt", "demand_cost", "cum_supply", "cum_demand", "stock_diff",
        F.when(F.col("stock_diff") < 0, F.lit(0)).otherwise(F.col("stock_diff")).cast(MONEY)
         .alias("estimated_stock"))


def grade_risk(balance: DataFrame) -> DataFrame:
    """Add demand_ratio, stockout_risk_level and note to balance rows.

    demand_ratio is leftover stock over the month's demand (+Infinity
    without demand). The level compares stock with 0.8x and 1.2x demand in
    exact decimals, so boundaries are exact.
    """
    level = risk_tier("estimated_stock", "demand_cost")
    return balance.select(
        "*",
        coverage_ratio("estimated_stock", "demand_cost").alias("demand_ratio"),
        level.alias("stockout_risk_level"),
    ).withColumn("note", risk_note("stockout_risk_level"))


# Reference SQL (DuckDB) restating the balance and the grading; tests compare with it.
BALANCE_CTE = f"""{MEAL_STAGE_CTE},{STORED_MEALS_CTE},{CONTRACT_STAGE_CTE},
supply AS (
  SELECT school_id, category_id, date_trunc('month', delivery_start)::DATE AS m, sum(contract_amount) AS supply_cost
  FROM stored_contracts GROUP BY ALL),
heads AS (
  SELECT school_id, date_trunc('month', meal_date)::DATE AS m, sum(actual_meal_cnt) AS cnt
  FROM stored_meals GROUP BY ALL),
demand AS (
  SELECT h.school_id, c.category_id, h.m, h.cnt, h.cnt * c.cost_per_person AS demand_cost
  FROM heads h, food_categories c WHERE c.cost_per_person > 0),
aligned AS (
  SELECT coalesce(s.school_id, d.school_id) AS school_id, coalesce(s.category_id, d.category_id) AS category_id,
         coalesce(s.m, d.m) AS m, coalesce(s.supply_cost, 0) AS supply_cost, d.cnt AS actual_meal_cnt,
         coalesce(d.demand_cost, 0) AS demand_cost
  FROM supply s FULL JOIN demand d ON s.school_id = d.school_id AND s.category_id = d.category_id AND s.m = d.m),
running AS (
  SELECT *, sum(supply_cost) OVER w AS cum_supply, sum(demand_cost) OVER w AS cum_demand
  FROM aligned WINDOW w AS (PARTITION BY school_id, category_id ORDER BY m
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
balance AS (
  SELECT school_id, category_id, last_day(m) AS log_date, supply_cost::DECIMAL(38,2) AS supply_cost,
         actual_meal_cnt::BIGINT AS actual_meal_cnt, demand_cost::DECIMAL(38,2) AS demand_cost,
         cum_supply::DECIMAL(38,2) AS cum_supply, cum_demand::DECIMAL(38,2) AS cum_demand,
         (cum_supply - cum_demand)::DECIMAL(38,2) AS stock_diff,
         greatest(cum_supply - cum_demand, 0)::DECIMAL(38,2) AS estimated_stock
  FROM running),
risk AS (
  SELECT *, CASE WHEN demand_cost > 0 THEN estimated_stock::DOUBLE / demand_cost::DOUBLE
                 ELSE 'Infinity'::DOUBLE END AS demand_ratio,
         CASE WHEN estimated_stock < 0.8 * demand_cost THEN 2 WHEN estimated_stock < 1.2 * demand_cost THEN 1
              ELSE 0 END AS stockout_risk_level
  FROM balance),
graded AS (SELECT *, {_q.labels('stockout_risk_level', config.RISK_NOTES)} AS note FROM risk)"""

MONTHLY_BALANCE_SQL = f"WITH {BALANCE_CTE} SELECT * FROM balance"
STOCKOUT_RISK_SQL = f"WITH {BALANCE_CTE} SELECT * FROM graded"
