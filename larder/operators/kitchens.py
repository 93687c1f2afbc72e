"""What kitchens report and use: missing meal records, and deliveries against recipe needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from larder.operators.balance import BALANCE_CTE
from larder.operators.common import deal_by
from larder.operators.demand import SERIES, usable_recipes


def unreported_meals(meals: DataFrame, schools: DataFrame) -> DataFrame:
    """Gaps of school days on which a school sent no meal record.

    A school is open from its first to its last record. A date is a school
    day of a region if more than half of its open schools have a record. A
    region's school days are one list, as long as its calendar, so schools
    meet lists of days and never the records of other schools.

    Records and expected days are dealt out by school, in as many partitions
    as the records ask for. They are counted first: pass rows that are kept.
    """
    rows = meals.count()
    daily = (deal_by(meals.select("school_id", "meal_date", "actual_meal_cnt"), rows, "school_id")
             .groupBy("school_id", "meal_date").agg(F.sum("actual_meal_cnt").alias("served"))
             .join(schools.select("school_id", "region"), "school_id"))
    spans = daily.groupBy("region", "school_id").agg(
        F.min("meal_date").alias("opened"), F.max("meal_date").alias("closed"), F.avg("served").alias("usual"))

    # Schools that open and close change the number of open ones; records are counted on their own date.
    changes = spans.select("region", F.explode(F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("change"), F.lit(0).alias("records")),
        F.struct(F.date_add("closed", 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("records")))).alias("x"))
    records = daily.select("region", F.col("meal_date").alias("day"), F.lit(0).alias("change"), F.lit(1).alias("records"))
    calendar = (changes.select("region", "x.*").unionByName(records)
                       .groupBy("region", "day").agg(F.sum("change").alias("change"), F.sum("records").alias("records")))
    so_far = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    school_days = (calendar.withColumn("open", F.sum("change").over(so_far)).filter(F.col("records") * 2 > F.col("open"))
                           .groupBy("region").agg(F.collect_list("day").alias("days")))

    expected = spans.join(school_days, "region").select("school_id", F.explode(
        F.filter("days", lambda d: d.between(F.col("opened"), F.col("closed")))).alias("day"))
    sent = daily.select("school_id", F.col("meal_date").alias("day"), F.lit(True).alias("sent"))
    # On a school day most open schools have records, so fewer than twice the records are expected.
    marked = (deal_by(expected.withColumn("sent", F.lit(False)).unionByName(sent), 3 * rows, "school_id")
              .groupBy("school_id", "day").agg(F.max("sent").alias("sent")))
    # The number of records before a missed day is the same throughout a gap.
    before = Window.partitionBy("school_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = (marked.withColumn("gap", F.count_if("sent").over(before)).filter(~F.col("sent"))
                  .groupBy("school_id", "gap").agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                                                   F.count(F.lit(1)).alias("missed_days")))
    return gaps.join(spans.select("school_id", "usual"), "school_id").select(
        "school_id", "first_date", "last_date", "missed_days", (F.col("missed_days") * F.col("usual")).alias("estimated_meals"))


def ingredient_stock_cover(deliveries: DataFrame, meals: DataFrame, menu_recipe: DataFrame, schools: DataFrame) -> DataFrame:
    """Delivered against needed quantity per school, ingredient and week, with the running difference.

    Headcounts are summed per week and menu before they meet the recipes.
    Deliveries to unknown schools are left out. A deficit carries forward.
    """
    def week(day: str):
        return F.trunc(day, "week").alias("week_start")

    heads = meals.groupBy("school_id", week("meal_date"), "menu_type").agg(
        F.sum("actual_meal_cnt").cast("decimal(18,0)").alias("heads"))
    recipes = usable_recipes(menu_recipe).groupBy("menu_type", "ingredient_id").agg(
        F.sum("qty_per_meal").cast("decimal(18,4)").alias("per_meal"))
    nothing = F.lit(0).cast("decimal(10,2)")
    needed = heads.join(recipes, "menu_type").select(
        *SERIES, "week_start", nothing.alias("delivered"), (F.col("heads") * F.col("per_meal")).alias("needed"))
    delivered = deliveries.join(schools.select("school_id"), "school_id", "left_semi").select(
        *SERIES, week("delivery_date"), F.col("quantity").alias("delivered"), nothing.alias("needed"))
    weekly = delivered.unionByName(needed).groupBy(*SERIES, "week_start").agg(
        F.sum("delivered").cast("decimal(38,2)").alias("delivered_qty"), F.sum("needed").cast("decimal(38,4)").alias("needed_qty"))
    so_far = Window.partitionBy(*SERIES).orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum((F.col("delivered_qty") - F.col("needed_qty")).cast("decimal(28,4)")).over(so_far)
    ratio = F.col("delivered_qty").cast("double") / F.nullif(F.col("needed_qty").cast("double"), F.lit(0.0))
    return weekly.select("*", left.cast("decimal(38,4)").alias("stock_diff"), ratio.alias("cover_ratio"))


# Reference SQL (DuckDB); tests compare with it.
UNREPORTED_MEALS_SQL = f"""WITH {BALANCE_CTE},
daily AS (SELECT m.school_id, s.region, m.meal_date AS d, sum(m.actual_meal_cnt) AS served
          FROM stored_meals m JOIN schools s USING (school_id) GROUP BY ALL),
spans AS (SELECT school_id, region, min(d) AS a, max(d) AS b, avg(served) AS usual FROM daily GROUP BY ALL),
school_days AS (
  SELECT r.region, r.d FROM (SELECT region, d, count(*) AS n FROM daily GROUP BY ALL) r
  WHERE 2 * r.n > (SELECT count(*) FROM spans o WHERE o.region = r.region AND r.d BETWEEN o.a AND o.b)),
missed AS (
  SELECT o.school_id, o.usual, x.d,
         (SELECT max(y.d) FROM daily y WHERE y.school_id = o.school_id AND y.d < x.d) AS last_sent
  FROM spans o JOIN school_days x ON x.region = o.region AND x.d BETWEEN o.a AND o.b
  ANTI JOIN daily e ON e.school_id = o.school_id AND e.d = x.d)
SELECT school_id, min(d) AS first_date, max(d) AS last_date, count(*) AS missed_days, count(*) * usual AS estimated_meals
FROM missed GROUP BY school_id, last_sent, usual"""

INGREDIENT_STOCK_COVER_SQL = f"""WITH {BALANCE_CTE},
needs AS (
  SELECT m.school_id, r.ingredient_id, date_trunc('week', m.meal_date)::DATE AS w, sum(m.actual_meal_cnt * r.qty_per_meal) AS q
  FROM stored_meals m JOIN menu_recipe r ON trim(r.menu_type) = m.menu_type AND r.qty_per_meal > 0 GROUP BY ALL),
brought AS (
  SELECT school_id, ingredient_id, date_trunc('week', delivery_date)::DATE AS w, sum(quantity) AS q
  FROM deliveries WHERE school_id IN (SELECT school_id FROM schools) GROUP BY ALL),
weeks AS (SELECT school_id, ingredient_id, w AS week_start, coalesce(b.q, 0)::DECIMAL(38,2) AS delivered_qty,
                 coalesce(n.q, 0)::DECIMAL(38,4) AS needed_qty
          FROM brought b FULL JOIN needs n USING (school_id, ingredient_id, w))
SELECT *, sum(delivered_qty::DECIMAL(30,4) - needed_qty::DECIMAL(30,4)) OVER (PARTITION BY school_id, ingredient_id ORDER BY week_start)
            ::DECIMAL(38,4) AS stock_diff,
       CASE WHEN needed_qty <> 0 THEN delivered_qty::DOUBLE / needed_qty::DOUBLE END AS cover_ratio
FROM weeks"""
