"""Checks of stored tables against their declared rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from larder import config
from larder.functions import classify_contract, parse_compact_date, parse_decimal_amount, parse_flexible_date, strip_text
from larder.functions.parse import parse_number, parse_signed_whole
from larder.schemas import CONTRACT_STORE_KEY, MEAL_STORE_KEY


@dataclass(frozen=True)
class Reference:
    """A foreign key: child table.column must exist in parent table.column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = (
    Reference("deliveries", "school_id", "schools", "school_id"),
    Reference("deliveries", "ingredient_id", "ingredients", "ingredient_id"),
    Reference("deliveries", "supplier_id", "supplier_master", "supplier_id"),
    Reference("risk_log", "school_id", "schools", "school_id"),
    Reference("risk_log", "category_id", "food_categories", "category_id"),
    Reference("menu_recipe", "ingredient_id", "ingredients", "ingredient_id"),
)


def orphan_counts(tables: dict[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """Per reference: child rows whose non-null key has no parent, and distinct keys.

    Children are first reduced to (key, rows) per distinct value, so the
    anti join sees one row per key value.
    """
    parts = []
    for ref in references:
        child = (tables[ref.child_table].filter(F.col(ref.child_column).isNotNull())
                 .groupBy(F.col(ref.child_column).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
        parent = tables[ref.parent_table].select(F.col(ref.parent_column).alias("_k")).distinct()
        orphans = child.join(parent, "_k", "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"))
        parts.append(orphans.select(F.lit(f"{ref.child_table}.{ref.child_column}").alias("child"),
                                    F.lit(f"{ref.parent_table}.{ref.parent_column}").alias("parent"),
                                    "orphan_rows", "orphan_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Rule:
    """A row-level rule: rows where ``ok`` is false violate it.

    A null result passes, as SQL CHECK constraints do.
    """

    table: str
    name: str
    ok: Column


def _not_null(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, f"{c} not null", F.col(c).isNotNull()) for c in cols]


def _max_len(table: str, col: str, n: int) -> Rule:
    return Rule(table, f"{col} at most {n} characters", F.length(col) <= n)


def stored_table_rules() -> list[Rule]:
    """Declared not-null, range, enumeration and length rules of stored tables."""
    rules: list[Rule] = []
    rules += _not_null("schools", "school_id", "school_name", "region", "student_cnt", "school_type")
    rules += [Rule("schools", "student_cnt >= 0", F.col("student_cnt") >= 0),
              Rule("schools", "school_type is a known type", F.col("school_type").isin(*config.SCHOOL_TYPES)),
              _max_len("schools", "school_name", 100), _max_len("schools", "region", 50)]
    rules += _not_null("ingredients", "ingredient_id", "ingredient_name", "category", "unit", "shelf_life",
                       "min_stock")
    rules += [Rule("ingredients", "shelf_life > 0", F.col("shelf_life") > 0),
              Rule("ingredients", "min_stock >= 0", F.col("min_stock") >= 0),
              _max_len("ingredients", "ingredient_name", 100), _max_len("ingredients", "category", 50),
              _max_len("ingredients", "unit", 20)]
    rules += _not_null("food_categories", "category_id", "category_name", "cost_per_person")
    rules += [Rule("food_categories", "cost_per_person > 0", F.col("cost_per_person") > 0),
              _max_len("food_categories", "category_name", 50)]
    rules += _not_null("supplier_master", "supplier_id", "supplier_name", "is_active")
    rules += [Rule("supplier_master", "is_active in (0, 1)", F.col("is_active").isin(0, 1)),
              _max_len("supplier_master", "supplier_name", 100), _max_len("supplier_master", "contact", 50),
              _max_len("supplier_master", "region", 50)]
    rules += _not_null("deliveries", "delivery_id", "school_id", "ingredient_id", "supplier_id",
                       "delivery_date", "quantity", "unit_price")
    rules += [Rule("deliveries", "quantity > 0", F.col("quantity") > 0),
              Rule("deliveries", "unit_price > 0", F.col("unit_price") > 0)]
    rules += _not_null("menu_recipe", "recipe_id", "menu_type", "ingredient_id", "qty_per_meal")
    rules += [Rule("menu_recipe", "qty_per_meal > 0", F.col("qty_per_meal") > 0),
              _max_len("menu_recipe", "menu_type", 100)]
    rules += _not_null("risk_log", "log_id", "school_id", "category_id", "log_date", "estimated_stock",
                       "stockout_risk_level")
    rules += [Rule("risk_log", "estimated_stock >= 0", F.col("estimated_stock") >= 0),
              Rule("risk_log", "predicted_demand >= 0", F.col("predicted_demand") >= 0),
              Rule("risk_log", "stockout_risk_level in (0, 1, 2)", F.col("stockout_risk_level").isin(0, 1, 2)),
              _max_len("risk_log", "note", 255)]
    rules += _not_null("meal_records", "meal_record_id", "school_id", "meal_date", "actual_meal_cnt", "menu_type")
    rules += [Rule("meal_records", "actual_meal_cnt >= 0", F.col("actual_meal_cnt") >= 0),
              Rule("meal_records", "waste_rate in 0-100", F.col("waste_rate").between(0, 100)),
              _max_len("meal_records", "menu_type", 100), _max_len("meal_records", "note", 255)]
    rules += _not_null("contracts", "contract_id", "school_id", "supplier_id", "category_id", "contract_date",
                       "delivery_start", "delivery_end", "contract_amount")
    rules += [Rule("contracts", "contract_amount > 0", F.col("contract_amount") > 0),
              _max_len("contracts", "raw_contract_name", 255)]
    return rules


# Unique keys of stored tables besides their surrogate ids.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "schools": ("school_name",),
    "ingredients": ("ingredient_name",),
    "food_categories": ("category_name",),
    "supplier_master": ("supplier_name",),
    "menu_recipe": ("menu_type", "ingredient_id"),
    "risk_log": ("school_id", "category_id", "log_date"),
    "meal_records": ("school_id", "meal_date", "menu_type"),
    "contracts": ("school_id", "supplier_id", "category_id", "contract_date", "delivery_start", "delivery_end",
                  "contract_amount"),
}

ID_COLUMNS: dict[str, str] = {
    "schools": "school_id", "ingredients": "ingredient_id", "food_categories": "category_id",
    "supplier_master": "supplier_id", "deliveries": "delivery_id", "menu_recipe": "recipe_id",
    "risk_log": "log_id", "meal_records": "meal_record_id", "contracts": "contract_id",
}


def constraint_violations(tables: dict[str, DataFrame], rules: list[Rule] | None = None,
                          unique_keys: dict[str, tuple[str, ...]] = UNIQUE_KEYS) -> DataFrame:
    """Violating rows of the given tables as (table, row_id, rule, detail).

    Row rules are evaluated in one pass per table, collecting the names of
    the failed rules into an array that is then exploded. Uniqueness is
    checked by counting each key (one aggregate per table).
    """
    rules = rules if rules is not None else stored_table_rules()
    parts = []
    for table in sorted({r.table for r in rules} & set(tables)):
        df = tables[table]
        idc = ID_COLUMNS[table]
        failed = F.array_compact(F.array(*[F.when(~r.ok, F.lit(r.name)) for r in rules if r.table == table]))
        parts.append(df.select(F.lit(table).alias("table"), F.col(idc).cast("long").alias("row_id"),
                               F.explode(failed).alias("rule"), F.lit(None).cast("string").alias("detail")))
    keys = [(t, (c,)) for t, c in ID_COLUMNS.items() if t in tables] + [(t, k) for t, k in unique_keys.items() if t in tables]
    for table, key in keys:
        df = tables[table]
        idc = ID_COLUMNS[table]
        dupes = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        parts.append(df.join(dupes, list(key), "left_semi").select(
            F.lit(table).alias("table"), F.col(idc).cast("long").alias("row_id"),
            F.lit("unique (" + ", ".join(key) + ")").alias("rule"),
            F.concat_ws(" | ", *[F.col(c).cast("string") for c in key]).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- tables filled by others

FACT_KEYS: dict[str, tuple[str, ...]] = {
    "meal_records": MEAL_STORE_KEY, "contracts": CONTRACT_STORE_KEY,
}
FACT_REFERENCES = (
    Reference("meal_records", "school_id", "schools", "school_id"),
    Reference("contracts", "school_id", "schools", "school_id"),
    Reference("contracts", "supplier_id", "supplier_master", "supplier_id"),
    Reference("contracts", "category_id", "food_categories", "category_id"),
)


def fact_rules() -> dict[str, dict[str, Column]]:
    """Per fact table, what makes a row break each declared rule; null breaks only not_null rules."""
    def missing(*columns: str) -> dict[str, Column]:
        return {f"not_null:{c}": F.col(c).isNull() for c in columns}

    return {
        "meal_records": missing("school_id", "meal_date", "actual_meal_cnt", "menu_type") | {
            "count": F.col("actual_meal_cnt") < 0,
            "waste": ~F.col("waste_rate").between(0, 100),
            "length": F.length("menu_type") > 100},
        "contracts": missing("school_id", "supplier_id", "category_id", "contract_date", "delivery_start", "delivery_end",
                             "contract_amount") | {
            "amount": F.col("contract_amount") <= 0,
            "length": F.length("raw_contract_name") > 255},
    }


def uncleaned_meals(feed: DataFrame, schools: DataFrame) -> DataFrame:
    """Every row of the meal feed as a meal record, unreadable values as nulls; nothing is dropped or clipped."""
    ids = schools.select("school_name", "school_id")
    return feed.select(
        strip_text("school_name").alias("school_name"), parse_compact_date("meal_date").alias("meal_date"),
        parse_signed_whole("actual_meal_cnt").alias("actual_meal_cnt"), strip_text("menu_type").alias("menu_type"),
        parse_number("waste_rate").alias("waste_rate"), "src_file", "line_no").join(ids, "school_name", "left")


def uncleaned_contracts(feed: DataFrame, schools: DataFrame, categories: DataFrame) -> DataFrame:
    """Every row of the contract feed as a contract. Each supplier name stands for an id of its own."""
    ids, kinds = schools.select("school_name", "school_id"), categories.select("category_name", "category_id")
    dates = [parse_flexible_date(c).alias(c) for c in ("contract_date", "delivery_start", "delivery_end")]
    supplier = strip_text("supplier_name")
    return feed.select(
        strip_text("school_name").alias("school_name"), supplier.alias("supplier_name"), supplier.alias("supplier_id"), *dates,
        parse_decimal_amount("contract_amount").alias("contract_amount"), "raw_contract_name",
        classify_contract("raw_contract_name").alias("category_name"), "src_file", "line_no",
    ).join(ids, "school_name", "left").join(kinds, "category_name", "left")


def fact_table_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break each rule of the given fact tables, also where none does.

    One pass counts all rules of a table: rows are first summed per store key,
    which shows repeats as well. 'unique' counts rows beyond the first of a
    key, where no part of the key is null.
    """
    parts = []
    for table, rules in fact_rules().items():
        if table not in tables:
            continue
        key = FACT_KEYS[table]
        per_key = tables[table].groupBy(*key).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(broken).alias(f"_r{i}") for i, broken in enumerate(rules.values())])
        whole = F.lit(True)
        for c in key:
            whole = whole & F.col(c).isNotNull()
        counts = {rule: F.sum(f"_r{i}") for i, rule in enumerate(rules)} | {"unique": F.sum(F.when(whole, F.col("_rows") - 1))}
        summed = per_key.agg(F.array(*[F.struct(F.lit(rule).alias("rule"), F.coalesce(n, F.lit(0)).cast("long").alias("violations"))
                                       for rule, n in counts.items()]).alias("_all"))
        parts.append(summed.select(F.lit(table).alias("table_name"), F.explode("_all").alias("_one"))
                           .select("table_name", "_one.*"))
    return reduce(DataFrame.unionByName, parts)


def broken_rows(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a fact table that break any rule, with all their ``reasons``.

    A repeated store key is a reason for every row but the first in file
    order.
    """
    key, place = FACT_KEYS[table], F.struct("src_file", "line_no")
    repeated = (rows.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
                    .filter("_n > 1").drop("_n"))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in key])
    rules = fact_rules()[table] | {"unique": F.col("_first") != place}
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    return (rows.join(repeated, same, "left").withColumn("reasons", reasons)
                .drop("_first", *[f"_{c}" for c in key]).filter(F.size("reasons") > 0))


# Reference SQL (DuckDB) for the orphan counts; tests compare with it.
ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r.child_table}.{r.child_column}' AS child, '{r.parent_table}.{r.parent_column}' AS parent,
       count(*) AS orphan_rows, count(DISTINCT c.{r.child_column}) AS orphan_values
FROM {r.child_table} c WHERE c.{r.child_column} IS NOT NULL
  AND c.{r.child_column} NOT IN (SELECT {r.parent_column} FROM {r.parent_table} WHERE {r.parent_column} IS NOT NULL)"""
    for r in FOREIGN_KEYS)
