"""What lies ahead, and what if: future stock, lost suppliers, months without a contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from larder.functions import month_end, month_start, risk_tier
from larder.operators.balance import BALANCE_CTE, MONEY, category_demand, monthly_headcount

SERIES = ("school_id", "category_id")
MONTHS_AHEAD = 12


def supplier_outage_impact(contracts: DataFrame, risk: DataFrame) -> DataFrame:
    """Per supplier, the graded months that get worse if it alone delivers nothing.

    A supplier's amounts are summed per month in the series it serves, and
    only the months of those series are graded again, with what it had
    delivered by then taken off. A series thus meets its own suppliers only.
    """
    monthly = contracts.groupBy(*SERIES, "supplier_name", month_end("delivery_start").alias("due")).agg(
        F.sum("contract_amount").cast(MONEY).alias("amount"))
    lost = monthly.groupBy(*SERIES, "supplier_name").agg(F.collect_list(F.struct("due", "amount")).alias("parts"))
    months = risk.select(*SERIES, "log_date", "stock_diff", "demand_cost", "stockout_risk_level")
    gone = F.aggregate(F.filter("parts", lambda p: p["due"] <= F.col("log_date")), F.lit(0).cast(MONEY),
                       lambda total, p: (total + p["amount"]).cast(MONEY))
    left = F.greatest(F.col("stock_diff") - gone, F.lit(0)).cast(MONEY)
    graded = months.join(lost, list(SERIES)).withColumn("level", risk_tier(left, "demand_cost"))
    raised = graded.filter(F.col("level") > F.col("stockout_risk_level"))
    impact = raised.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("raised_rows"), F.count_if(F.col("level") == 2).alias("new_danger_rows"),
        F.count_distinct("school_id").alias("schools_hit"))
    totals = contracts.groupBy("supplier_name").agg(F.sum("contract_amount").cast(MONEY).alias("total_amount"))
    counts = ("raised_rows", "new_danger_rows", "schools_hit")
    return totals.join(impact, "supplier_name", "left").select(
        "supplier_name", "total_amount", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def shortage_outlook(balance: DataFrame, meals: DataFrame) -> DataFrame:
    """Expected stock in each of the 12 months after the last one with meals.

    Demand is taken from the same month a year earlier, supply from contracts
    already known. The stock left so far, also a deficit, carries on. Each
    series of the balance gives 12 rows; without meals there are none.
    """
    latest = meals.agg(month_start(F.max("meal_date")).alias("m")).scalar()
    month = month_start("log_date")
    past = month <= latest
    series = balance.groupBy(*SERIES).agg(
        F.sum(F.when(past, F.col("supply_cost")).otherwise(0)).cast(MONEY).alias("supplied"),
        F.sum(F.when(past, F.col("demand_cost")).otherwise(0)).cast(MONEY).alias("used"),
        F.map_from_entries(F.collect_list(F.struct(month, "demand_cost"))).alias("demands"),
        F.map_from_entries(F.collect_list(F.struct(month, "supply_cost"))).alias("supplies"))
    ahead = series.select("*", latest.alias("latest"), F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD))).alias("n"))
    ahead = ahead.filter("latest is not null").withColumn("month", F.add_months("latest", F.col("n"))).select(
        *SERIES, "month", "supplied", "used",
        F.coalesce(F.try_element_at("demands", F.add_months("month", -12)), F.lit(0)).cast(MONEY).alias("expected_demand"),
        F.coalesce(F.try_element_at("supplies", F.col("month")), F.lit(0)).cast(MONEY).alias("known_supply"))
    so_far = Window.partitionBy(*SERIES).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.sum(F.col("known_supply") - F.col("expected_demand")).over(so_far)
    out = ahead.withColumn("stock_diff", (F.col("supplied") - F.col("used") + change).cast(MONEY))
    level = risk_tier(F.greatest("stock_diff", F.lit(0)), "expected_demand")
    return out.select(*SERIES, month_end("month").alias("log_date"), "expected_demand", "known_supply", "stock_diff",
                      level.alias("stockout_risk_level"))


def contract_coverage_gaps(contracts: DataFrame, meals: DataFrame, categories: DataFrame) -> DataFrame:
    """Months with meals in which no contract of a category delivers on any meal day.

    A contract meets its school once per month it runs in, within the time
    that meals are known for, and is tested against that month's list of meal
    days. Periods that end before they start cover nothing.
    """
    days = meals.groupBy("school_id", month_start("meal_date").alias("month")).agg(F.collect_set("meal_date").alias("days"))
    first, last = (meals.agg(f("meal_date")).scalar() for f in (F.min, F.max))
    start, end = F.greatest(F.col("delivery_start"), first), F.least(F.col("delivery_end"), last)
    periods = (contracts.select(*SERIES, start.alias("start"), end.alias("end")).filter("start <= end").distinct()
                        .select("*", F.explode(F.sequence(month_start("start"), month_start("end"),
                                                          F.expr("interval 1 month"))).alias("month")))
    delivers = F.exists("days", lambda d: d.between(F.col("start"), F.col("end")))
    covered = periods.join(days, ["school_id", "month"]).filter(delivers).select(*SERIES, "month").distinct()
    wanted = category_demand(monthly_headcount(meals), categories)
    return (wanted.join(covered, [*SERIES, "month"], "left_anti")
                  .join(days.select("school_id", "month", F.size("days").cast("long").alias("meal_days")), ["school_id", "month"])
                  .select(*SERIES, "month", "meal_days", "actual_meal_cnt", "demand_cost"))


# Reference SQL (DuckDB); tests compare with it.
SUPPLIER_OUTAGE_IMPACT_SQL = f"""WITH {BALANCE_CTE},
lost AS (
  SELECT c.supplier_name, r.school_id, r.category_id, r.log_date, r.stockout_risk_level AS before, r.demand_cost,
         greatest(r.stock_diff - sum(CASE WHEN date_trunc('month', c.delivery_start) <= r.log_date THEN c.contract_amount
                                          ELSE 0 END), 0) AS stock
  FROM risk r JOIN stored_contracts c USING (school_id, category_id)
  GROUP BY c.supplier_name, r.school_id, r.category_id, r.log_date, r.stockout_risk_level, r.demand_cost, r.stock_diff),
again AS (SELECT *, CASE WHEN stock < 0.8 * demand_cost THEN 2 WHEN stock < 1.2 * demand_cost THEN 1 ELSE 0 END AS after FROM lost)
SELECT supplier_name, (SELECT sum(contract_amount) FROM stored_contracts c WHERE c.supplier_name = a.supplier_name)::DECIMAL(38,2)
         AS total_amount, count(*) FILTER (after > before) AS raised_rows,
       count(*) FILTER (after > before AND after = 2) AS new_danger_rows,
       count(DISTINCT school_id) FILTER (after > before) AS schools_hit
FROM again a GROUP BY supplier_name"""

SHORTAGE_OUTLOOK_SQL = f"""WITH {BALANCE_CTE},
latest AS (SELECT date_trunc('month', max(meal_date))::DATE AS m FROM stored_meals),
ahead AS (
  SELECT p.school_id, p.category_id, l.m, last_day((l.m + to_months(n::INT))::DATE) AS log_date
  FROM (SELECT DISTINCT school_id, category_id FROM balance) p, latest l, range(1, 13) t(n)),
filled AS (
  SELECT a.*, coalesce(d.demand_cost, 0) AS expected_demand, coalesce(s.supply_cost, 0) AS known_supply
  FROM ahead a
  LEFT JOIN balance d ON d.school_id = a.school_id AND d.category_id = a.category_id
                     AND d.log_date = last_day((date_trunc('month', a.log_date) - to_months(12))::DATE)
  LEFT JOIN balance s ON s.school_id = a.school_id AND s.category_id = a.category_id AND s.log_date = a.log_date),
stocked AS (
  SELECT f.*, (SELECT sum(b.supply_cost) FILTER (b.log_date <= f.log_date)
                      - coalesce(sum(b.demand_cost) FILTER (b.log_date <= last_day(f.m)), 0)
               FROM balance b WHERE b.school_id = f.school_id AND b.category_id = f.category_id) AS base,
         sum(expected_demand) OVER (PARTITION BY school_id, category_id ORDER BY log_date) AS expected_so_far
  FROM filled f)
SELECT school_id, category_id, log_date, expected_demand::DECIMAL(38,2) AS expected_demand,
       known_supply::DECIMAL(38,2) AS known_supply, (coalesce(base, 0) - expected_so_far)::DECIMAL(38,2) AS stock_diff,
       CASE WHEN greatest(coalesce(base, 0) - expected_so_far, 0) < 0.8 * expected_demand THEN 2
            WHEN greatest(coalesce(base, 0) - expected_so_far, 0) < 1.2 * expected_demand THEN 1 ELSE 0 END AS stockout_risk_level
FROM stocked"""

CONTRACT_COVERAGE_GAPS_SQL = f"""WITH {BALANCE_CTE},
days AS (SELECT DISTINCT school_id, meal_date, date_trunc('month', meal_date)::DATE AS m FROM stored_meals),
covered AS (
  SELECT DISTINCT d.school_id, c.category_id, d.m FROM days d JOIN stored_contracts c
  ON c.school_id = d.school_id AND d.meal_date BETWEEN c.delivery_start AND c.delivery_end)
SELECT w.school_id, w.category_id, w.m AS month,
       (SELECT count(*) FROM days d WHERE d.school_id = w.school_id AND d.m = w.m) AS meal_days,
       w.cnt::BIGINT AS actual_meal_cnt, w.demand_cost::DECIMAL(38,2) AS demand_cost
FROM demand w ANTI JOIN covered c ON c.school_id = w.school_id AND c.category_id = w.category_id AND c.m = w.m"""
