"""Resolving cleaned feeds to ids and loading them into stored tables.

Loads are insert-if-absent on the store key: stored rows win, then the
first row in file order. New rows get dense ids above the current maximum
and one load time as ``created_at``. A load writes one committed segment,
so a rerun, or a restart after a stop, adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from larder import schemas
from larder.operators.common import assign_dense_ids, first_valid_by_order, keep_rows, next_id, require_columns
from larder.sources.store import TableStore

FILE_ORDER = ("src_file", "line_no")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _school_ids(schools: DataFrame) -> DataFrame:
    return schools.select(F.col("school_name").alias("_school_name"), "school_id")


# ---------------------------------------------------------------- meals

def resolve_meals(clean_meals: DataFrame, schools: DataFrame) -> DataFrame:
    """Cleaned meals with ``school_id`` from an exact name match (null if none)."""
    require_columns(clean_meals, ("school_name", "meal_date", "actual_meal_cnt", "menu_type",
                                  "waste_rate", "src_file", "line_no"), "meal records load")
    ids = _school_ids(schools)
    return clean_meals.join(ids, clean_meals.school_name == ids._school_name, "left").drop("_school_name")


def stored_keys_in_range(existing: DataFrame, candidates: DataFrame, date_col: str, keys) -> DataFrame:
    """Stored keys dated within the candidates' date range.

    A load only collides with stored rows of the days it carries. Bounding
    the stored side by date lets Parquet min/max statistics skip the row
    groups of other periods, so a load's cost follows its own size rather
    than the size of everything stored before.
    """
    lo, hi = candidates.agg(F.min(date_col), F.max(date_col)).first()
    if lo is None:
        return existing.select(*keys).limit(0)
    return existing.filter(F.col(date_col).between(F.lit(lo), F.lit(hi))).select(*keys)


def meal_rows_to_store(clean_meals: DataFrame, schools: DataFrame) -> DataFrame:
    """Meals of known schools shaped as stored rows, without id and load time.

    School names are unique, so one cleaned row per (school_name, day, menu)
    is one row per store key (school_id, day, menu).
    """
    resolved = resolve_meals(clean_meals, schools).filter(F.col("school_id").isNotNull())
    return resolved.select(
        "school_id", "meal_date", "actual_meal_cnt", "menu_type",
        F.round(F.col("waste_rate").cast("decimal(20,10)"), 2).cast("decimal(5,2)").alias("waste_rate"),
        F.lit(None).cast("string").alias("note"),
        *FILE_ORDER,
    )


def meal_rejects(clean_meals: DataFrame, schools: DataFrame) -> DataFrame:
    """Cleaned meals that cannot be stored, with the reason."""
    resolved = resolve_meals(clean_meals, schools)
    return (resolved.filter(F.col("school_id").isNull())
                    .select(F.lit("unknown_school").alias("reason"), *FILE_ORDER,
                            "school_name", "meal_date", "menu_type"))


def load_meal_records(store: TableStore, clean_meals: DataFrame, schools: DataFrame,
                      load_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert meals whose store key is new; return (stored table, rejects).

    The cleaned input is kept first, so the several small actions
    of a load (emptiness, next id, id offsets, write) do not each re-run the
    cleaning.
    """
    clean_meals = keep_rows(clean_meals)
    existing = store.read("meal_records", schemas.MEAL_RECORDS)
    candidates = keep_rows(meal_rows_to_store(clean_meals, schools))
    stored = stored_keys_in_range(existing, candidates, "meal_date", schemas.MEAL_STORE_KEY)
    new = candidates.join(stored, list(schemas.MEAL_STORE_KEY), "left_anti")
    append_with_ids(store, "meal_records", new, existing, "meal_record_id", schemas.MEAL_RECORDS,
                    load_time, sort_by="meal_date")
    return store.read("meal_records", schemas.MEAL_RECORDS), meal_rejects(clean_meals, schools)


def append_with_ids(store: TableStore, table: str, new: DataFrame, existing: DataFrame,
                    id_col: str, schema, load_time: dt.datetime | None, token: str = "load",
                    sort_by: str | None = None) -> bool:
    """Stamp new rows with dense ids and the load time and append them.

    With ``sort_by`` each written file is sorted by that date, which keeps
    its Parquet statistics narrow for later range-bounded reads.
    """
    if new.isEmpty():
        return False
    start = next_id(existing, id_col)
    stamped = new.withColumn("created_at", F.lit(load_time or _now()).cast("timestamp"))
    with_ids = assign_dense_ids(stamped, id_col, start).select(*[f.name for f in schema.fields])
    if sort_by:
        with_ids = with_ids.sortWithinPartitions(sort_by)
    store.append(table, with_ids, token=token)
    return True


# ------------------------------------------------------------ suppliers

def new_supplier_rows(contract_rows: DataFrame, suppliers: DataFrame,
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Supplier rows for every non-null supplier name not known yet.

    New rows get dense ids above the current maximum, contact and region
    null, is_active 1 and the load time. Empty when every name is known.
    """
    cols = [f.name for f in schemas.SUPPLIERS.fields]
    names = (contract_rows.filter(F.col("supplier_name").isNotNull())
                          .select("supplier_name").distinct()
                          .join(suppliers.select("supplier_name"), "supplier_name", "left_anti"))
    if names.isEmpty():
        return suppliers.sparkSession.createDataFrame([], schemas.SUPPLIERS)
    new = names.select(
        "supplier_name",
        F.lit(None).cast("string").alias("contact"),
        F.lit(None).cast("string").alias("region"),
        F.lit(1).alias("is_active"),
        F.lit(load_time or _now()).cast("timestamp").alias("created_at"),
    )
    return assign_dense_ids(new, "supplier_id", next_id(suppliers, "supplier_id")).select(*cols)


def register_suppliers(contract_rows: DataFrame, suppliers: DataFrame,
                       load_time: dt.datetime | None = None) -> DataFrame:
    """The supplier table with every unseen non-null supplier name added.

    Names count even when all their contracts are later rejected. Exact
    matching: a name differing from a known one only by case is new.
    Running it again adds nothing.
    """
    cols = [f.name for f in schemas.SUPPLIERS.fields]
    new = new_supplier_rows(contract_rows, suppliers, load_time)
    return suppliers.select(*cols).unionByName(new)


# ------------------------------------------------------------ contracts

def resolve_contracts(contract_rows: DataFrame, schools: DataFrame, categories: DataFrame,
                      suppliers: DataFrame | None = None) -> DataFrame:
    """Contract rows with school, category (and supplier) ids and a reason.

    ``reason`` is null for resolvable rows, else 'unknown_school',
    'no_supplier', 'unknown_category' or 'unknown_supplier', the first that
    applies.
    """
    ids = _school_ids(schools)
    cats = categories.select(F.col("category_name").alias("_category_name"), "category_id")
    out = (contract_rows.join(ids, contract_rows.school_name == ids._school_name, "left")
                        .join(cats, F.col("category") == F.col("_category_name"), "left")
                        .drop("_school_name", "_category_name"))
    reason = (F.when(F.col("school_id").isNull(), F.lit("unknown_school"))
               .when(F.col("supplier_name").isNull(), F.lit("no_supplier"))
               .when(F.col("category_id").isNull(), F.lit("unknown_category")))
    if suppliers is not None:
        sup = suppliers.select(F.col("supplier_name").alias("_supplier_name"), "supplier_id")
        out = out.join(sup, out.supplier_name == sup._supplier_name, "left").drop("_supplier_name")
        reason = reason.when(F.col("supplier_id").isNull(), F.lit("unknown_supplier"))
    return out.withColumn("reason", reason)


def contract_rows_to_store(contract_rows: DataFrame, schools: DataFrame, categories: DataFrame,
                           suppliers: DataFrame | None = None) -> DataFrame:
    """One row per contract store key, the first in file order.

    Works on cleaned rows or on raw rows with a ``stage`` column alike: the
    store key is a coarsening of the nine-field contract key, so the first
    valid row of a store key is also the first cleaned row of it. The stored name is the
    first row's, cut to 255 characters.
    """
    resolved = resolve_contracts(contract_rows, schools, categories, suppliers)
    keep = ["raw_contract_name", *FILE_ORDER] + (["supplier_id"] if suppliers is not None else [])
    valid = F.col("reason").isNull()
    if "stage" in contract_rows.columns:
        valid = valid & (F.col("stage") == "valid")
    firsts = first_valid_by_order(resolved, schemas.CONTRACT_STORE_KEY, FILE_ORDER, valid, keep=keep,
                                  rows=contract_rows.count())
    return firsts.withColumn("raw_contract_name", F.substring("raw_contract_name", 1, 255))


def contract_rejects(contract_rows: DataFrame, schools: DataFrame, categories: DataFrame,
                     suppliers: DataFrame | None = None) -> DataFrame:
    resolved = resolve_contracts(contract_rows, schools, categories, suppliers)
    return (resolved.filter(F.col("reason").isNotNull())
                    .select("reason", *FILE_ORDER, "school_name", "supplier_name", "category"))


def load_contracts(store: TableStore, clean_contracts: DataFrame, schools: DataFrame,
                   suppliers: DataFrame, categories: DataFrame,
                   load_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register suppliers, then insert contracts whose store key is new.

    ``suppliers`` seeds the store's supplier table when it has none yet;
    afterwards the stored table is the one extended. Returns (stored
    contracts, rejects, supplier table). New suppliers are written before
    any contract that refers to them.
    """
    load_time = load_time or _now()
    clean_contracts = keep_rows(clean_contracts)
    if not store.exists("suppliers"):
        store.replace("suppliers", suppliers.select(*[f.name for f in schemas.SUPPLIERS.fields]), token="seed")
    suppliers = store.read("suppliers", schemas.SUPPLIERS)
    new_suppliers = new_supplier_rows(clean_contracts, suppliers, load_time)
    if not new_suppliers.isEmpty():
        store.append("suppliers", new_suppliers, token="register")
    suppliers_now = store.read("suppliers", schemas.SUPPLIERS)
    existing = store.read("contracts", schemas.CONTRACTS)
    candidates = keep_rows(contract_rows_to_store(clean_contracts, schools, categories, suppliers_now))
    stored = stored_keys_in_range(existing, candidates, "delivery_start", schemas.CONTRACT_STORE_KEY)
    new = candidates.join(stored, list(schemas.CONTRACT_STORE_KEY), "left_anti")
    append_with_ids(store, "contracts", new.drop(*FILE_ORDER), existing, "contract_id",
                    schemas.CONTRACTS, load_time, sort_by="delivery_start")
    rejects = contract_rejects(clean_contracts, schools, categories, suppliers_now)
    return store.read("contracts", schemas.CONTRACTS), rejects, suppliers_now


# Reference SQL (DuckDB): meals as a load into an empty table stores them
# (without the generated id and load time).
STORED_MEALS_CTE = """
stored_meals AS (
  SELECT s.school_id, m.meal_date, m.actual_meal_cnt, m.menu_type,
         round(m.waste_rate::DECIMAL(20,10), 2)::DECIMAL(5,2) AS waste_rate, m.src_file, m.line_no
  FROM clean_meals m JOIN schools s ON s.school_name = m.school_name)"""
