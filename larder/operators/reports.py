"""Operational reports over stored meals, contracts, deliveries and the risk log.

Fact tables are aggregated by id before names are attached, so the joins
with dimensions see one row per group rather than one per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder import config
from larder.functions import month_label, month_start, risk_status, strip_text
from larder.functions import sql_text as _q
from larder.operators.balance import BALANCE_CTE, category_demand, monthly_headcount, monthly_supply
from larder.operators.loading import STORED_MEALS_CTE
from larder.operators.meals import MEAL_STAGE_CTE


def report_ingredient_demand(meal_records: DataFrame, schools: DataFrame, menu_recipe: DataFrame,
                             ingredients: DataFrame) -> DataFrame:
    """Expected quantity of each recipe ingredient for every stored meal.

    Menus match after trimming white space (recipes may store padded menu
    names). Quantity = headcount x qty_per_meal, rounded half up to 2.
    """
    recipes = menu_recipe.select(strip_text("menu_type").alias("_menu"), "ingredient_id", "qty_per_meal")
    meals = meal_records.select("school_id", "meal_date", "menu_type", "actual_meal_cnt",
                                strip_text("menu_type").alias("_menu"))
    lines = meals.join(recipes, "_menu")
    ing = ingredients.select("ingredient_id", "ingredient_name", "category", "unit")
    out = (lines.join(schools.select("school_id", "school_name"), "school_id")
                .join(ing, "ingredient_id")
                .select("school_name", "meal_date", "menu_type", "actual_meal_cnt", "ingredient_name",
                        "category",
                        F.round(F.col("actual_meal_cnt").cast("decimal(10,0)") * F.col("qty_per_meal"), 2)
                         .cast("decimal(20,2)").alias("estimated_demand"),
                        "unit"))
    return out.orderBy("meal_date", "school_name", "category")


def report_supply_vs_demand(contracts: DataFrame, meal_records: DataFrame, schools: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Monthly supply against demand cost for months that have supply.

    Demand-only months have no row. Costs are rounded half up to whole
    won; ratio_pct = supply / demand x 100 from unrounded values, rounded to
    one place, null without demand.
    """
    supply = monthly_supply(contracts)
    demand = category_demand(monthly_headcount(meal_records), categories).select(
        "school_id", "category_id", "month", "demand_cost")
    joined = supply.join(demand, ["school_id", "category_id", "month"], "left")
    ratio = F.when(F.col("demand_cost") > 0,
                   F.round(F.col("supply_cost").cast("decimal(26,2)") * 100
                           / F.col("demand_cost").cast("decimal(26,2)"), 1))
    named = (joined.join(schools.select("school_id", "school_name"), "school_id")
                   .join(categories.select("category_id", "category_name"), "category_id"))
    out = named.select(
        "school_name", "category_name", month_label("month").alias("month"),
        F.round("supply_cost", 0).cast("decimal(38,0)").alias("supply_cost"),
        F.round(F.coalesce("demand_cost", F.lit(0)), 0).cast("decimal(38,0)").alias("demand_cost"),
        ratio.cast("decimal(38,1)").alias("ratio_pct"))
    return out.orderBy("month", F.col("ratio_pct").asc_nulls_first())


def report_open_risks(risk_log: DataFrame, schools: DataFrame, categories: DataFrame) -> DataFrame:
    """Logged warning and danger entries with names, region and status."""
    open_ = risk_log.filter(F.col("stockout_risk_level") >= 1)
    named = (open_.join(schools.select("school_id", "school_name", "region"), "school_id")
                  .join(categories.select("category_id", "category_name"), "category_id"))
    return (named.orderBy(F.col("stockout_risk_level").desc(), F.col("log_date").desc())
                 .select("school_name", "region", "category_name", "estimated_stock",
                         "predicted_demand", risk_status("stockout_risk_level").alias("risk_status"),
                         "note", "log_date"))


def _line_total() -> F.Column:
    return F.round(F.col("quantity") * F.col("unit_price"), 2)


def report_monthly_deliveries(deliveries: DataFrame, schools: DataFrame) -> DataFrame:
    """Delivered value and count per known school and month."""
    per = (deliveries.groupBy("school_id", month_start("delivery_date").alias("_m"))
                     .agg(F.sum(_line_total()).cast("decimal(38,2)").alias("total_amount"),
                          F.count(F.lit(1)).alias("delivery_count")))
    named = per.join(schools.select("school_id", "school_name", "region"), "school_id")
    return (named.select("school_name", "region", month_label("_m").alias("month"), "total_amount",
                         "delivery_count")
                 .orderBy("month", F.col("total_amount").desc()))


def report_supplier_performance(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier with deliveries: schools served, deliveries and revenue."""
    per = deliveries.groupBy("supplier_id").agg(
        F.count_distinct("school_id").alias("school_count"),
        F.count(F.lit(1)).alias("delivery_count"),
        F.sum(_line_total()).cast("decimal(38,2)").alias("total_revenue"))
    named = per.join(suppliers.select("supplier_id", "supplier_name", "region"), "supplier_id")
    return (named.select("supplier_name", "region", "school_count", "delivery_count", "total_revenue")
                 .orderBy(F.col("total_revenue").desc()))


def report_latest_risk(risk_log: DataFrame) -> DataFrame:
    """Entries per status on the latest logged date (an uncorrelated scalar subquery)."""
    latest = risk_log.select(F.max("log_date")).scalar()
    return (risk_log.filter(F.col("log_date") == latest)
                    .groupBy("stockout_risk_level").agg(F.count(F.lit(1)).alias("count"))
                    .select("stockout_risk_level", risk_status("stockout_risk_level").alias("risk_status"),
                            "count")
                    .orderBy(F.col("stockout_risk_level").desc()))


def supplier_category_supply(contracts: DataFrame, categories: DataFrame) -> DataFrame:
    """Contracted supply per supplier, category and delivery month."""
    per = contracts.groupBy("supplier_name", "category_id", month_start("delivery_start").alias("month")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct("school_id").alias("schools"),
        F.sum("contract_amount").cast("decimal(38,2)").alias("total_amount"))
    named = per.join(categories.select("category_id", "category_name"), "category_id")
    return named.select("supplier_name", "category_name", "month", "contracts", "schools", "total_amount")


# Reference SQL (DuckDB) for the reports; tests compare with it.
REPORT_INGREDIENT_DEMAND_SQL = f"""WITH {MEAL_STAGE_CTE},{STORED_MEALS_CTE}
SELECT s.school_name, m.meal_date, m.menu_type, m.actual_meal_cnt, i.ingredient_name, i.category,
       round(m.actual_meal_cnt * r.qty_per_meal, 2)::DECIMAL(20,2) AS estimated_demand, i.unit
FROM stored_meals m JOIN menu_recipe r ON {_q.trim('r.menu_type')} = {_q.trim('m.menu_type')}
     JOIN schools s ON s.school_id = m.school_id JOIN ingredients i ON i.ingredient_id = r.ingredient_id"""

REPORT_SUPPLY_VS_DEMAND_SQL = f"""WITH {BALANCE_CTE}
SELECT s.school_name, c.category_name, strftime(p.m, '%Y-%m') AS month,
       round(p.supply_cost, 0)::DECIMAL(38,0) AS supply_cost,
       round(coalesce(d.demand_cost, 0), 0)::DECIMAL(38,0) AS demand_cost,
       CASE WHEN d.demand_cost > 0 THEN round(p.supply_cost::DECIMAL(20,2) * 100 / d.demand_cost::DECIMAL(20,2), 1)
       END::DECIMAL(38,1) AS ratio_pct
FROM supply p LEFT JOIN demand d ON d.school_id = p.school_id AND d.category_id = p.category_id AND d.m = p.m
     JOIN schools s ON s.school_id = p.school_id JOIN food_categories c ON c.category_id = p.category_id"""

REPORT_OPEN_RISKS_SQL = f"""
SELECT s.school_name, s.region, c.category_name, l.estimated_stock, l.predicted_demand,
       {_q.labels('l.stockout_risk_level', config.RISK_STATUS)} AS risk_status, l.note, l.log_date
FROM risk_log l JOIN schools s USING (school_id) JOIN food_categories c USING (category_id)
WHERE l.stockout_risk_level >= 1"""

REPORT_MONTHLY_DELIVERIES_SQL = """
SELECT s.school_name, s.region, strftime(d.delivery_date, '%Y-%m') AS month,
       sum(round(d.quantity * d.unit_price, 2))::DECIMAL(38,2) AS total_amount, count(*) AS delivery_count
FROM deliveries d JOIN schools s USING (school_id) GROUP BY d.school_id, s.school_name, s.region, month"""

REPORT_SUPPLIER_PERFORMANCE_SQL = """
SELECT p.supplier_name, p.region, count(DISTINCT d.school_id) AS school_count, count(*) AS delivery_count,
       sum(round(d.quantity * d.unit_price, 2))::DECIMAL(38,2) AS total_revenue
FROM deliveries d JOIN supplier_master p USING (supplier_id) GROUP BY d.supplier_id, p.supplier_name, p.region"""

REPORT_LATEST_RISK_SQL = f"""
SELECT stockout_risk_level, {_q.labels('stockout_risk_level', config.RISK_STATUS)} AS risk_status, count(*) AS count
FROM risk_log WHERE log_date = (SELECT max(log_date) FROM risk_log) GROUP BY stockout_risk_level"""

SUPPLIER_CATEGORY_SUPPLY_SQL = f"""WITH {BALANCE_CTE}
SELECT p.supplier_name, c.category_name, date_trunc('month', p.delivery_start)::DATE AS month, count(*) AS contracts,
       count(DISTINCT p.school_id) AS schools, sum(p.contract_amount)::DECIMAL(38,2) AS total_amount
FROM stored_contracts p JOIN food_categories c USING (category_id) GROUP BY ALL"""


def supplier_dependency(contracts: DataFrame) -> DataFrame:
    """How much of each school's supply in a category rests on one supplier.

    Per (school_id, category_id) over stored contracts: total supply, the
    number of suppliers, the largest supplier (ties to the smaller name) and
    its share of the total. A share near 1 flags single-supplier risk.
    Supplier totals are aggregated first, so a dominant supplier is one row
    per group by the time groups are compared.
    """
    per_supplier = contracts.groupBy("school_id", "category_id", "supplier_name").agg(
        F.sum("contract_amount").cast("decimal(38,2)").alias("_amount"))
    order = F.struct((-F.col("_amount")).alias("_neg"), F.col("supplier_name"))
    grouped = per_supplier.groupBy("school_id", "category_id").agg(
        F.sum("_amount").cast("decimal(38,2)").alias("total_supply"),
        F.count(F.lit(1)).alias("suppliers"),
        F.min_by(F.struct("supplier_name", "_amount"), order).alias("_top"))
    return grouped.select(
        "school_id", "category_id", "total_supply", "suppliers",
        F.col("_top.supplier_name").alias("top_supplier"),
        (F.col("_top._amount").cast("double") / F.col("total_supply").cast("double")).alias("top_share"))


SUPPLIER_DEPENDENCY_SQL = f"""WITH {BALANCE_CTE},
per_supplier AS (SELECT school_id, category_id, supplier_name, sum(contract_amount)::DECIMAL(38,2) AS amount
                 FROM stored_contracts GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY school_id, category_id ORDER BY amount DESC, supplier_name) AS rn,
                  sum(amount) OVER (PARTITION BY school_id, category_id) AS total,
                  count(*) OVER (PARTITION BY school_id, category_id) AS n
           FROM per_supplier)
SELECT school_id, category_id, total::DECIMAL(38,2) AS total_supply, n AS suppliers, supplier_name AS top_supplier,
       amount::DOUBLE / total::DOUBLE AS top_share
FROM ranked WHERE rn = 1"""
