"""Holding contracts against what was delivered, and suppliers against their other spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.functions.text import WHITESPACE_CHARS, WHITESPACE_CLASS
from larder.operators.balance import BALANCE_CTE, MONEY
from larder.operators.common import first_by_order
from larder.operators.contracts import CONTRACT_STAGE_CTE

# Ways of writing "incorporated", which suppliers leave out at will.
COMPANY_FORMS = ("(주)", "㈜", "주식회사")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def receipts_without_contract(receipts: DataFrame) -> DataFrame:
    """Receipts that name no contract; they can be held against none."""
    return receipts.filter(F.col("contract_no").isNull())


def contract_fulfilment(clean_contracts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per contract number, what was contracted and what came.

    ``clean_contracts`` carry their ``contract_no``; the first of a number in
    file order counts. Receipts are summed per number and day before they
    meet their contract. A number known to one side only has a row as well.
    """
    numbered = clean_contracts.filter(F.col("contract_no").isNotNull())
    contracts = first_by_order(numbered, ["contract_no"], ["src_file", "line_no"], ["contract_amount", "delivery_end"])
    value = F.round(F.col("quantity").cast("decimal(18,2)") * F.col("unit_price"), 2)
    daily = (receipts.filter(F.col("contract_no").isNotNull()).groupBy("contract_no", "receipt_date")
                     .agg(F.count(F.lit(1)).alias("receipts"), F.sum(value).cast(MONEY).alias("value")))
    both = (daily.unionByName(contracts.select("contract_no"), allowMissingColumns=True)
                 .join(contracts, "contract_no", "left"))
    late = F.when(F.col("receipt_date") > F.col("delivery_end"), F.col("value")).otherwise(0)
    summed = both.groupBy("contract_no").agg(
        F.max("contract_amount").alias("contract_amount"), F.coalesce(F.sum("receipts"), F.lit(0)).cast("long").alias("receipts"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("delivered_value"), F.sum(late).cast(MONEY).alias("late"))
    known = F.col("contract_amount").isNotNull()
    return summed.select("contract_no", "contract_amount", "receipts", "delivered_value",
                         F.when(known, F.col("late")).alias("late_value"),
                         (F.col("contract_amount") - F.col("delivered_value")).cast(MONEY).alias("open_amount"))


def match_name(name: str):
    """A supplier's name without white space and company form, in lower case. Accents count."""
    plain = F.translate(name, _UPPER + WHITESPACE_CHARS, _LOWER)
    for form in COMPANY_FORMS:
        plain = F.replace(plain, F.lit(form), F.lit(""))
    return plain


def supplier_merge_candidates(contracts: DataFrame) -> DataFrame:
    """Suppliers in stored contracts under several spellings, with what each and all of them hold."""
    names = contracts.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("contract_amount").cast(MONEY).alias("total_amount"))
    names = names.withColumn("match_name", match_name("supplier_name")).filter("match_name != ''")
    groups = names.groupBy("match_name").agg(F.count(F.lit(1)).alias("spellings"),
                                             F.sum("total_amount").cast(MONEY).alias("group_amount")).filter("spellings > 1")
    return names.join(groups, "match_name").select("supplier_name", "match_name", "contracts", "total_amount",
                                                   "spellings", "group_amount")


# Reference SQL (DuckDB); tests compare with it.
CONTRACT_FULFILMENT_SQL = f"""WITH {CONTRACT_STAGE_CTE},
numbered AS (
  SELECT f.contract_no, c.contract_amount, c.delivery_end,
         row_number() OVER (PARTITION BY f.contract_no ORDER BY c.src_file, c.line_no) AS place
  FROM clean_contracts c JOIN (SELECT DISTINCT src_file, line_no, contract_no FROM contract_feed) f
  ON f.src_file = c.src_file AND f.line_no = c.line_no WHERE f.contract_no IS NOT NULL),
firsts AS (SELECT * FROM numbered WHERE place = 1),
got AS (SELECT contract_no, receipt_date, round(quantity * unit_price, 2) AS value FROM contract_receipts WHERE contract_no IS NOT NULL),
sums AS (
  SELECT g.contract_no, count(*) AS n, sum(g.value) AS value, sum(CASE WHEN g.receipt_date > f.delivery_end THEN g.value ELSE 0 END) AS late
  FROM got g LEFT JOIN firsts f ON f.contract_no = g.contract_no GROUP BY g.contract_no)
SELECT coalesce(f.contract_no, s.contract_no) AS contract_no, f.contract_amount, coalesce(s.n, 0) AS receipts,
       coalesce(s.value, 0)::DECIMAL(38,2) AS delivered_value,
       CASE WHEN f.contract_no IS NOT NULL THEN coalesce(s.late, 0) END::DECIMAL(38,2) AS late_value,
       (f.contract_amount - coalesce(s.value, 0))::DECIMAL(38,2) AS open_amount
FROM firsts f FULL JOIN sums s ON s.contract_no = f.contract_no"""

SUPPLIER_MERGE_CANDIDATES_SQL = f"""WITH {BALANCE_CTE},
names AS (
  SELECT supplier_name, count(*) AS contracts, sum(contract_amount)::DECIMAL(38,2) AS total_amount,
         replace(replace(replace(translate(regexp_replace(supplier_name, '{WHITESPACE_CLASS}', '', 'g'), '{_UPPER}', '{_LOWER}'),
                                 '(주)', ''), '㈜', ''), '주식회사', '') AS match_name
  FROM stored_contracts GROUP BY supplier_name),
grouped AS (SELECT *, count(*) OVER (PARTITION BY match_name) AS spellings,
                   (sum(total_amount) OVER (PARTITION BY match_name))::DECIMAL(38,2) AS group_amount FROM names)
SELECT supplier_name, match_name, contracts, total_amount, spellings, group_amount FROM grouped
WHERE spellings > 1 AND match_name <> ''"""
