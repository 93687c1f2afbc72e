"""Cleaning the raw meal feed and auditing what the cleaning removes.

Rules, in order: (1) school, menu and date present and the date exactly
eight digits forming a valid ``yyyyMMdd``; (2) the headcount a whole number
above 0; (3) names and menus trimmed of Unicode white space; (4) one row per
(school, day, menu), the first in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from larder.functions import (
    clip_column, day_of_week, parse_compact_date, parse_number,
    parse_positive_whole, strip_text,
)
from larder.functions import sql_text as _q
from larder.operators.common import (
    first_valid_by_order, reason_counts, require_columns, require_rows, stack_counts, with_optional_columns,
)

MEAL_FEED_COLUMNS = ("src_file", "line_no", "school_name", "meal_date", "actual_meal_cnt",
                     "menu_type", "waste_rate")
MEAL_KEY = ("school_name", "meal_date", "menu_type")
FILE_ORDER = ("src_file", "line_no")
MEAL_AUDIT_REASONS = ("missing_field", "bad_count", "duplicate", "unknown_school", "kept")


def stage_meal_feed(feed: DataFrame, waste_max: float | Column = 100) -> DataFrame:
    """Parse every raw row and tag the first rule it fails.

    ``stage`` is 'missing_field', 'bad_count' or 'valid'. Parsed columns keep
    the output names; the raw text is not carried further. Waste rates are
    clipped to 0-``waste_max``: 100 for percentages, 1 for ratios, or a column. A feed
    without waste rates gives nulls.
    """
    feed = with_optional_columns(feed, "waste_rate")
    require_columns(feed, MEAL_FEED_COLUMNS, "meal feed")
    meal_date = parse_compact_date("meal_date")
    count = parse_positive_whole("actual_meal_cnt")
    present = (F.col("school_name").isNotNull() & F.col("menu_type").isNotNull()
               & meal_date.isNotNull())
    waste = clip_column(parse_number("waste_rate"), 0, waste_max).cast("double")
    return feed.select(
        strip_text("school_name").alias("school_name"),
        meal_date.alias("meal_date"),
        count.alias("actual_meal_cnt"),
        strip_text("menu_type").alias("menu_type"),
        waste.alias("waste_rate"),
        "src_file", "line_no",
        F.when(~present, F.lit("missing_field"))
         .when(count.isNull(), F.lit("bad_count"))
         .otherwise(F.lit("valid")).alias("stage"),
    )


def valid_meal_rows(feed: DataFrame) -> DataFrame:
    """Rows passing rules (1) and (2), trimmed, before de-duplication."""
    return stage_meal_feed(feed).filter(F.col("stage") == "valid").drop("stage")


def clean_meal_feed(feed: DataFrame, check_nonempty: bool = True,
                    waste_max: float | Column = 100) -> DataFrame:
    """The cleaned meal feed: one row per (school_name, meal_date, menu_type).

    The surviving row is the first valid one in file order (src_file, then
    line_no) and keeps its src_file and line_no. Fails when no row survives.
    """
    require_columns(feed, ("school_name", "menu_type"), "meal feed")
    if check_nonempty:
        # A key survives whenever one of its rows is valid, so testing the
        # valid rows stops at the first one instead of running the shuffle.
        require_rows(valid_meal_rows(feed), "meal feed cleaning")
    # Rows without a name can't be valid; they would all meet in few tasks.
    named = feed.filter(F.col("school_name").isNotNull() & F.col("menu_type").isNotNull())
    return first_meals(stage_meal_feed(named, waste_max), feed.count())


def first_meals(staged: DataFrame, rows: int) -> DataFrame:
    """The first valid one of the parsed rows of each meal; ``rows`` is their number or more."""
    firsts = first_valid_by_order(staged, MEAL_KEY, FILE_ORDER, F.col("stage") == "valid",
                                  keep=["actual_meal_cnt", "waste_rate", *FILE_ORDER], rows=rows)
    return firsts.select(
        "school_name", "meal_date", "actual_meal_cnt", "menu_type", "waste_rate",
        F.month("meal_date").alias("month"), day_of_week("meal_date").alias("day_of_week"),
        "src_file", "line_no",
    )


def duplicate_meal_keys(feed: DataFrame) -> DataFrame:
    """Keys sent more than once, how their headcounts disagree, which one wins.

    Only rows passing the date and headcount rules count; the condition is
    applied inside the aggregates so the parsing runs once per row.
    """
    staged = stage_meal_feed(feed)
    ok = F.col("stage") == "valid"
    order = F.struct(F.when(ok, 0).otherwise(1), *[F.col(c) for c in FILE_ORDER])
    return (staged.groupBy(*MEAL_KEY)
                  .agg(F.count_if(ok).alias("rows"),
                       F.count_distinct(F.when(ok, F.col("src_file"))).alias("files"),
                       F.count_distinct(F.when(ok, F.col("actual_meal_cnt"))).alias("distinct_counts"),
                       F.min_by("actual_meal_cnt", order).alias("kept_count"))
                  .filter(F.col("rows") >= 2)
                  .select(*MEAL_KEY, F.col("rows").cast("long").alias("rows"), "files", "distinct_counts",
                          "kept_count"))


def late_meal_arrivals(feed: DataFrame) -> DataFrame:
    """Per meal file: rows dated before the month named in the file name."""
    require_columns(feed, ("src_file", "meal_date"), "meal feed")
    file_month = F.try_to_date(F.regexp_extract("src_file", "meal_records_([0-9]{6})", 1), "yyyyMM")
    meal_date = parse_compact_date("meal_date")
    rows = feed.select("src_file", meal_date.alias("d"), file_month.alias("file_month"))
    return (rows.groupBy("src_file", "file_month")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count("d").alias("dated_rows"),
                     F.count_if(F.col("d") < F.col("file_month")).alias("late_rows"),
                     F.min("d").alias("oldest_meal_date")))


def meal_cleaning_audit(feed: DataFrame, schools: DataFrame) -> DataFrame:
    """Count raw meal rows by the first cleaning or loading rule they fail.

    Reasons: missing_field, bad_count, duplicate, unknown_school, kept, plus
    'read' with the number of raw rows. The five reasons sum to 'read'.
    Computed from aggregates only, so a hot key never gathers in one task.
    """
    staged = stage_meal_feed(feed)
    stage_counts = stack_counts(staged, {
        "read": F.count(F.lit(1)),
        "missing_field": F.count_if(F.col("stage") == "missing_field"),
        "bad_count": F.count_if(F.col("stage") == "bad_count"),
        "duplicate": F.count_if(F.col("stage") == "valid"),
    })
    keys = (staged.groupBy(*MEAL_KEY).agg(F.max(F.col("stage") == "valid").alias("_ok"))
                  .filter(F.col("_ok")).select(*MEAL_KEY))
    known = schools.select(F.col("school_name").alias("_known")).distinct()
    resolved = keys.join(known, keys.school_name == known._known, "left")
    key_counts = stack_counts(resolved, {
        "duplicate": -F.count(F.lit(1)),
        "unknown_school": F.count_if(F.col("_known").isNull()),
        "kept": F.count_if(F.col("_known").isNotNull()),
    })
    return reason_counts([stage_counts, key_counts], MEAL_AUDIT_REASONS + ("read",))


# Reference SQL (DuckDB) restating the cleaning rules; tests compare with it.
MEAL_STAGE_CTE = f"""
meal_parsed AS (
  SELECT src_file, line_no,
         {_q.trim('school_name')} AS school_name,
         {_q.compact_date('meal_date')} AS meal_date,
         {_q.positive_whole('actual_meal_cnt')} AS actual_meal_cnt,
         {_q.trim('menu_type')} AS menu_type,
         (CASE WHEN {_q.plain_number('waste_rate')} < 0 THEN 0
               WHEN {_q.plain_number('waste_rate')} > 100 THEN 100
               ELSE {_q.plain_number('waste_rate')} END)::DOUBLE AS waste_rate,
         (school_name IS NULL OR menu_type IS NULL) AS _nulls
  FROM meal_feed),
meal_staged AS (
  SELECT *, CASE WHEN _nulls OR meal_date IS NULL THEN 'missing_field'
                 WHEN actual_meal_cnt IS NULL THEN 'bad_count' ELSE 'valid' END AS stage
  FROM meal_parsed),
clean_meals AS (
  SELECT school_name, meal_date, actual_meal_cnt, menu_type, waste_rate,
         month(meal_date) AS month, isodow(meal_date) - 1 AS day_of_week, src_file, line_no
  FROM meal_staged WHERE stage = 'valid'
  QUALIFY row_number() OVER (PARTITION BY school_name, meal_date, menu_type ORDER BY src_file, line_no) = 1)"""

MEAL_FEED_CLEAN_SQL = f"WITH {MEAL_STAGE_CTE} SELECT * FROM clean_meals"

DUPLICATE_MEAL_KEYS_SQL = f"""WITH {MEAL_STAGE_CTE}
SELECT school_name, meal_date, menu_type, count(*) AS rows, count(DISTINCT src_file) AS files,
       count(DISTINCT actual_meal_cnt) AS distinct_counts, arg_min(actual_meal_cnt, (src_file, line_no)) AS kept_count
FROM meal_staged WHERE stage = 'valid' GROUP BY ALL HAVING count(*) >= 2"""

LATE_MEAL_ARRIVALS_SQL = f"""
SELECT src_file, file_month, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE d < file_month) AS late_rows, min(d) AS oldest_meal_date
FROM (SELECT src_file, {_q.compact_date('meal_date')} AS d,
             try_strptime(regexp_extract(src_file, 'meal_records_([0-9]{{6}})', 1), '%Y%m')::DATE AS file_month
      FROM meal_feed)
GROUP BY ALL"""

MEAL_CLEANING_AUDIT_SQL = f"""WITH {MEAL_STAGE_CTE},
firsts AS (SELECT m.*, s.school_id FROM clean_meals m LEFT JOIN (SELECT DISTINCT school_name, school_id FROM schools) s
           ON s.school_name = m.school_name),
counts AS (
  SELECT 'read' AS reason, (SELECT count(*) FROM meal_feed) AS rows
  UNION ALL SELECT 'missing_field', (SELECT count(*) FROM meal_staged WHERE stage = 'missing_field')
  UNION ALL SELECT 'bad_count', (SELECT count(*) FROM meal_staged WHERE stage = 'bad_count')
  UNION ALL SELECT 'duplicate', (SELECT count(*) FROM meal_staged WHERE stage = 'valid') - (SELECT count(*) FROM clean_meals)
  UNION ALL SELECT 'unknown_school', (SELECT count(*) FROM firsts WHERE school_id IS NULL)
  UNION ALL SELECT 'kept', (SELECT count(*) FROM firsts WHERE school_id IS NOT NULL))
SELECT reason, rows::BIGINT AS rows FROM counts"""
