"""Cleaning the raw contract feed, classifying contracts, and its audits.

A row is valid when it names a school, has three parseable dates and an
amount above 0. Valid rows are trimmed, classified by keyword and reduced to
one row per distinct combination of the nine contract fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.functions import classify_contract, parse_decimal_amount, parse_flexible_date, strip_text
from larder.functions import sql_text as _q
from larder.operators.common import (
    first_valid_by_order, reason_counts, require_columns, require_rows, stack_counts, with_optional_columns,
)
from larder.operators.loading import resolve_contracts
from larder.schemas import CONTRACT_STORE_KEY

CONTRACT_FEED_COLUMNS = ("src_file", "line_no", "school_name", "supplier_name", "contract_date",
                         "delivery_start", "delivery_end", "contract_amount", "raw_contract_name",
                         "school_region", "supplier_region")
CONTRACT_KEY = ("school_name", "supplier_name", "contract_date", "delivery_start", "delivery_end",
                "contract_amount", "raw_contract_name", "school_region", "supplier_region")
FILE_ORDER = ("src_file", "line_no")
CONTRACT_AUDIT_REASONS = ("missing_field", "bad_amount", "duplicate", "unknown_school",
                          "no_supplier", "same_store_key", "kept")


def stage_contract_feed(feed: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Parse every raw row and tag the first rule it fails.

    ``stage`` is 'missing_field' (no school name or an invalid date),
    'bad_amount' or 'valid'. Names are trimmed; the contract name and both
    regions keep their text as sent, as do the columns named in ``also``. A feed without contract names gives
    nulls, which fall in the fallback category.
    """
    feed = with_optional_columns(feed, "raw_contract_name")
    require_columns(feed, CONTRACT_FEED_COLUMNS, "contract feed")
    dates = {c: parse_flexible_date(c) for c in ("contract_date", "delivery_start", "delivery_end")}
    amount = parse_decimal_amount("contract_amount", "decimal(15,2)")
    missing = F.col("school_name").isNull()
    for d in dates.values():
        missing = missing | d.isNull()
    return feed.select(
        strip_text("school_name").alias("school_name"),
        strip_text("supplier_name").alias("supplier_name"),
        *[expr.alias(name) for name, expr in dates.items()],
        amount.alias("contract_amount"),
        "raw_contract_name", "school_region", "supplier_region", "src_file", "line_no", *also,
        F.when(missing, F.lit("missing_field"))
         .when(amount.isNull() | (amount <= 0), F.lit("bad_amount"))
         .otherwise(F.lit("valid")).alias("stage"),
    )


def classified_contract_rows(feed: DataFrame) -> DataFrame:
    """Every raw row parsed, with its stage and category (no filtering)."""
    return stage_contract_feed(feed).withColumn("category", classify_contract("raw_contract_name"))


def clean_contract_feed(feed: DataFrame, check_nonempty: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned contract feed: one row per distinct nine-field contract.

    The first row in file order supplies src_file, line_no and the columns in ``also``. End dates
    before start dates are kept. Fails when no row survives.
    """
    require_columns(feed, ("school_name",), "contract feed")
    if check_nonempty:
        # Testing the plain scan stops at the first valid row.
        require_rows(stage_contract_feed(feed).filter(F.col("stage") == "valid"),
                     "contract feed cleaning")
    # Rows without a school can't be valid, and may be alike.
    staged = stage_contract_feed(feed.filter(F.col("school_name").isNotNull()), also)
    return first_contracts(staged, feed.count(), also)


def first_contracts(staged: DataFrame, rows: int, also: tuple[str, ...] = ()) -> DataFrame:
    """The first valid one of the parsed rows of each contract; ``rows`` is their number or more."""
    # Invalid rows never share all nine fields with a valid one, but keeping
    # validity inside the aggregate spares a second parse of every value.
    firsts = first_valid_by_order(staged, CONTRACT_KEY, FILE_ORDER, F.col("stage") == "valid",
                                  keep=[*FILE_ORDER, *also], rows=rows)
    return firsts.select(*CONTRACT_KEY, classify_contract("raw_contract_name").alias("category"),
                         *FILE_ORDER, *also)


def contract_categories(feed: DataFrame) -> DataFrame:
    """Category of every distinct contract name, with the rows carrying it.

    Counting first and classifying the distinct names afterwards keeps the
    keyword rules off the per-row path.
    """
    names = feed.groupBy("raw_contract_name").agg(F.count(F.lit(1)).alias("rows"))
    return names.select("raw_contract_name", classify_contract("raw_contract_name").alias("category"),
                        "rows")


def new_supplier_names(clean: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier names of cleaned contracts that the supplier master lacks.

    Exact matching: case, accents and inner spaces matter.
    """
    counts = (clean.filter(F.col("supplier_name").isNotNull())
                   .groupBy("supplier_name").agg(F.count(F.lit(1)).alias("contract_rows")))
    known = suppliers.select("supplier_name").distinct()
    return counts.join(known, "supplier_name", "left_anti")


def contract_key_collisions(resolved_clean: DataFrame) -> DataFrame:
    """Store keys carried by two or more cleaned contracts.

    ``resolved_clean`` is cleaned contracts with ids and a null ``reason``
    for rows a load would resolve. The kept name is the first row's, cut to
    255 characters.
    """
    ok = resolved_clean.filter(F.col("reason").isNull())
    order = F.struct(*[F.col(c) for c in FILE_ORDER])
    return (ok.groupBy(*CONTRACT_STORE_KEY)
              .agg(F.count(F.lit(1)).alias("clean_rows"),
                   F.count_distinct("raw_contract_name").alias("names"),
                   F.min_by(F.struct("raw_contract_name"), order).alias("_first"))
              .filter(F.col("clean_rows") >= 2)
              .select(*CONTRACT_STORE_KEY, "clean_rows", "names",
                      F.substring("_first.raw_contract_name", 1, 255).alias("kept_name")))


def contract_cleaning_audit(feed: DataFrame, schools: DataFrame, categories: DataFrame) -> DataFrame:
    """Count raw contract rows by the first cleaning or loading rule they fail.

    Reasons: missing_field, bad_amount, duplicate, unknown_school,
    no_supplier, same_store_key, kept (plus unknown_category when a
    category has no food_categories row), and 'read'. Built from aggregates
    only; the reasons sum to 'read'.
    """
    staged = stage_contract_feed(feed)
    stages = stack_counts(staged, {
        "read": F.count(F.lit(1)),
        "missing_field": F.count_if(F.col("stage") == "missing_field"),
        "bad_amount": F.count_if(F.col("stage") == "bad_amount"),
        "duplicate": F.count_if(F.col("stage") == "valid"),
    })
    clean = first_valid_by_order(staged, CONTRACT_KEY, FILE_ORDER, F.col("stage") == "valid",
                                 keep=list(FILE_ORDER)).withColumn("category", classify_contract("raw_contract_name"))
    resolved = resolve_contracts(clean, schools, categories)
    rs = F.col("reason")
    per_reason = stack_counts(resolved, {
        "duplicate": -F.count(F.lit(1)),
        "unknown_school": F.count_if(rs == "unknown_school"),
        "no_supplier": F.count_if(rs == "no_supplier"),
        "unknown_category": F.count_if(rs == "unknown_category"),
        "same_store_key": F.count_if(rs.isNull()),
    })
    keys = resolved.filter(rs.isNull()).select(*CONTRACT_STORE_KEY).distinct()
    kept = stack_counts(keys, {"same_store_key": -F.count(F.lit(1)), "kept": F.count(F.lit(1))})
    out = reason_counts([stages, per_reason, kept], CONTRACT_AUDIT_REASONS + ("read",))
    return out.filter((F.col("reason") != "unknown_category") | (F.col("rows") != 0))


# Reference SQL (DuckDB) restating the cleaning rules; tests compare with it.
_KEY = ", ".join(CONTRACT_KEY)

CONTRACT_STAGE_CTE = f"""
contract_parsed AS (
  SELECT src_file, line_no,
         {_q.trim('school_name')} AS school_name,
         {_q.trim('supplier_name')} AS supplier_name,
         {_q.flexible_date('contract_date')} AS contract_date,
         {_q.flexible_date('delivery_start')} AS delivery_start,
         {_q.flexible_date('delivery_end')} AS delivery_end,
         {_q.decimal_amount('contract_amount')} AS contract_amount,
         raw_contract_name, school_region, supplier_region,
         school_name IS NULL AS _no_school
  FROM contract_feed),
contract_staged AS (
  SELECT *, CASE WHEN _no_school OR contract_date IS NULL OR delivery_start IS NULL OR delivery_end IS NULL
                 THEN 'missing_field'
                 WHEN contract_amount IS NULL OR contract_amount <= 0 THEN 'bad_amount' ELSE 'valid' END AS stage,
            {_q.classify('raw_contract_name')} AS category
  FROM contract_parsed),
clean_contracts AS (
  SELECT {_KEY}, category, src_file, line_no FROM contract_staged WHERE stage = 'valid'
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY src_file, line_no) = 1),
resolved_contracts AS (
  SELECT c.*, s.school_id, k.category_id,
         CASE WHEN s.school_id IS NULL THEN 'unknown_school' WHEN c.supplier_name IS NULL THEN 'no_supplier'
              WHEN k.category_id IS NULL THEN 'unknown_category' END AS reason
  FROM clean_contracts c LEFT JOIN schools s ON s.school_name = c.school_name
       LEFT JOIN food_categories k ON k.category_name = c.category),
stored_contracts AS (
  SELECT school_id, supplier_name, category_id, contract_date, delivery_start, delivery_end, contract_amount,
         substring(raw_contract_name, 1, 255) AS raw_contract_name, src_file, line_no
  FROM resolved_contracts WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY school_id, supplier_name, category_id, contract_date, delivery_start,
                                          delivery_end, contract_amount ORDER BY src_file, line_no) = 1)"""

CONTRACT_FEED_CLEAN_SQL = f"WITH {CONTRACT_STAGE_CTE} SELECT * FROM clean_contracts"

CONTRACT_CATEGORIES_SQL = f"""
SELECT raw_contract_name, {_q.classify('raw_contract_name')} AS category, count(*) AS rows
FROM contract_feed GROUP BY raw_contract_name"""

NEW_SUPPLIER_NAMES_SQL = f"""WITH {CONTRACT_STAGE_CTE}
SELECT supplier_name, count(*) AS contract_rows FROM clean_contracts
WHERE supplier_name IS NOT NULL AND supplier_name NOT IN (SELECT supplier_name FROM supplier_master)
GROUP BY supplier_name"""

CONTRACT_KEY_COLLISIONS_SQL = f"""WITH {CONTRACT_STAGE_CTE}
SELECT school_id, supplier_name, category_id, contract_date, delivery_start, delivery_end, contract_amount,
       count(*) AS clean_rows, count(DISTINCT raw_contract_name) AS names,
       substring(arg_min({{'n': raw_contract_name}}, (src_file, line_no)).n, 1, 255) AS kept_name
FROM resolved_contracts WHERE reason IS NULL
GROUP BY ALL HAVING count(*) >= 2"""

CONTRACT_CLEANING_AUDIT_SQL = f"""WITH {CONTRACT_STAGE_CTE},
counts AS (
  SELECT 'read' AS reason, (SELECT count(*) FROM contract_feed) AS rows
  UNION ALL SELECT 'missing_field', (SELECT count(*) FROM contract_staged WHERE stage = 'missing_field')
  UNION ALL SELECT 'bad_amount', (SELECT count(*) FROM contract_staged WHERE stage = 'bad_amount')
  UNION ALL SELECT 'duplicate', (SELECT count(*) FROM contract_staged WHERE stage = 'valid')
                                - (SELECT count(*) FROM clean_contracts)
  UNION ALL SELECT 'unknown_school', (SELECT count(*) FROM resolved_contracts WHERE reason = 'unknown_school')
  UNION ALL SELECT 'no_supplier', (SELECT count(*) FROM resolved_contracts WHERE reason = 'no_supplier')
  UNION ALL SELECT 'same_store_key', (SELECT count(*) FROM resolved_contracts WHERE reason IS NULL)
                                     - (SELECT count(*) FROM stored_contracts)
  UNION ALL SELECT 'kept', (SELECT count(*) FROM stored_contracts))
SELECT reason, rows::BIGINT AS rows FROM counts"""
