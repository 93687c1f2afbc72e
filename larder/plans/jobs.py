"""Named analyses over a data folder, one function per result.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; none of them collects its result. Jobs that store
data write below the session's shared folder (``spark.checkpoint.dir``) in
a folder of their own and return what was stored.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder import schemas
from larder.config import ModelConfig
from larder.operators import approx, backtest, balance as bal, contingency, contracts as con, demand as dem, forecast as fc, loading as load
from larder.operators import kitchens, meals as mea, quality, reconcile, reports as rep, risklog, riskviews as rv, sites, weekly
from larder.plans.inputs import Inputs
from larder.operators.common import keep_rows, materialize
from larder.session import scratch_path
from larder.sources.export import write_csv_with_bom
from larder.sources.store import TableStore

log = logging.getLogger(__name__)

MANUAL_TRAIN_END = dt.date(2024, 10, 31)
MANUAL_TEST_START = dt.date(2024, 11, 1)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, purpose))


# ------------------------------------------------------------ balance & risk

def monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative monthly supply versus demand cost per school and category."""
    return Inputs(spark, data_dir).balance


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly balance row graded into three shortage risk levels."""
    return Inputs(spark, data_dir).risk


def risk_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored risk log after upserting this run's grades, as a new snapshot."""
    inp = Inputs(spark, data_dir)
    store = _store(spark, "risklog")
    store.replace("risk_log", inp.table("risk_log"), token="seed")
    current = store.read("risk_log", schemas.RISK_LOG)
    store.replace("risk_log", risklog.upsert_risk_log(current, risklog.risk_log_source(inp.risk)))
    return store.read("risk_log", schemas.RISK_LOG)


def risk_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What this run's upsert changes in the stored risk log."""
    inp = Inputs(spark, data_dir)
    return risklog.risk_log_diff(inp.table("risk_log"), risklog.risk_log_source(inp.risk))


def shortage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance rows and those in cumulative deficit."""
    return rv.shortage_summary(Inputs(spark, data_dir).balance)


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded rows per risk level, zero for an absent level."""
    return rv.risk_level_counts(Inputs(spark, data_dir).risk)


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """School x category grid of the worst risk level (heat-map data)."""
    inp = Inputs(spark, data_dir)
    return rv.risk_matrix(inp.risk, inp.schools, inp.categories)


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning and danger months with names, ranked by severity."""
    inp = Inputs(spark, data_dir)
    return rv.risk_alerts(inp.risk, inp.schools, inp.categories)


def first_shortage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """First deficit month per school and category, count, and recovery."""
    return rv.first_shortage_month(Inputs(spark, data_dir).balance)


def risk_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month counts of graded rows per risk level."""
    return rv.risk_level_trend(Inputs(spark, data_dir).risk)


def risk_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose risk level rose above the previous month's."""
    return rv.risk_escalations(Inputs(spark, data_dir).risk)


def region_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional roll-up of supply, demand and shortages per category and month."""
    inp = Inputs(spark, data_dir)
    return rv.region_monthly_balance(inp.risk, inp.schools, inp.categories)


def top_supply_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four categories with the largest total contracted supply."""
    inp = Inputs(spark, data_dir)
    return rv.top_supply_categories(inp.balance, inp.categories)


def top_category_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balance rows of the top four supply categories (chart data)."""
    inp = Inputs(spark, data_dir)
    return rv.top_category_balance(inp.balance, inp.categories)


def supplier_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier, the months that would be graded worse without its contracts."""
    inp = Inputs(spark, data_dir)
    contracts = materialize(inp.stored_contracts)
    risk = bal.grade_risk(bal.monthly_balance(contracts, inp.stored_meals, inp.categories))
    return contingency.supplier_outage_impact(contracts, risk)


def shortage_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected stock and risk of the 12 months after the last one with meals."""
    inp = Inputs(spark, data_dir)
    meals = materialize(inp.stored_meals)
    return contingency.shortage_outlook(bal.monthly_balance(inp.stored_contracts, meals, inp.categories), meals)


def contract_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with meals that no contract of a category delivers for."""
    inp = Inputs(spark, data_dir)
    return contingency.contract_coverage_gaps(inp.stored_contracts, materialize(inp.stored_meals), inp.categories)


# ------------------------------------------------------------------ cleaning

def meal_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw meal feed cleaned to one row per school, day and menu."""
    return mea.clean_meal_feed(Inputs(spark, data_dir).meal_feed)


def contract_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw contract feed cleaned, de-duplicated and classified."""
    return con.clean_contract_feed(Inputs(spark, data_dir).contract_feed)


def contract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every distinct contract name, with its row count."""
    return con.contract_categories(Inputs(spark, data_dir).table("contract_feed", "raw_contract_name"))


def new_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier names in cleaned contracts that the supplier master lacks."""
    inp = Inputs(spark, data_dir)
    return con.new_supplier_names(inp.clean_contracts, inp.suppliers)


def meal_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw meal rows counted by the first rule they fail."""
    inp = Inputs(spark, data_dir)
    return mea.meal_cleaning_audit(inp.meal_feed, inp.schools)


def contract_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw contract rows counted by the first rule they fail."""
    inp = Inputs(spark, data_dir)
    return con.contract_cleaning_audit(inp.contract_feed, inp.schools, inp.categories)


def duplicate_meal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meal keys sent more than once and which headcount is kept."""
    return mea.duplicate_meal_keys(Inputs(spark, data_dir).meal_feed)


def contract_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned contracts that collapse into one stored contract."""
    inp = Inputs(spark, data_dir)
    resolved = load.resolve_contracts(inp.clean_contracts, inp.schools, inp.categories)
    return con.contract_key_collisions(resolved)


def late_meal_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meal file, rows dated before the file's own month."""
    return mea.late_meal_arrivals(Inputs(spark, data_dir).table("meal_feed", "src_file", "meal_date"))


# -------------------------------------------------------------------- loads

def meal_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned meals loaded into an empty meal-records table."""
    inp = Inputs(spark, data_dir)
    stored, _ = load.load_meal_records(_store(spark, "meals"), mea.clean_meal_feed(inp.meal_feed),
                                       inp.schools)
    return stored


def contracts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned contracts loaded into an empty contracts table."""
    inp = Inputs(spark, data_dir)
    stored, _, _ = load.load_contracts(_store(spark, "contracts"), con.clean_contract_feed(inp.contract_feed),
                                       inp.schools, inp.suppliers, inp.categories)
    return stored


def supplier_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplier table after registering names first seen in contracts."""
    inp = Inputs(spark, data_dir)
    store = _store(spark, "suppliers")
    store.replace("suppliers", load.register_suppliers(inp.clean_contracts, inp.suppliers))
    return store.read("suppliers", schemas.SUPPLIERS)


# ------------------------------------------------------------------- demand

def _features(inp: Inputs, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    demand = dem.ingredient_demand(inp.served_meals, inp.table("menu_recipe"), inp.schools)
    return dem.demand_features(demand, cfg)


def ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ingredient demand per school from this run's cleaned meals."""
    inp = Inputs(spark, data_dir)
    missing = dem.meals_without_recipe(inp.served_meals, inp.table("menu_recipe"))
    rows, menus = missing.agg(F.coalesce(F.sum("meal_rows"), F.lit(0)), F.count(F.lit(1))).first()
    if rows:
        log.warning("%d meals of %d menus have no recipe and give no ingredient demand", rows, menus)
    return dem.ingredient_demand(inp.served_meals, inp.table("menu_recipe"), inp.schools)


def meals_without_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned meals whose menu has no usable recipe, per menu."""
    inp = Inputs(spark, data_dir)
    return dem.meals_without_recipe(inp.clean_meals, inp.table("menu_recipe"))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table: lags and trailing mean per series."""
    return _features(Inputs(spark, data_dir))


def train_test_split_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chronological split at 80% of distinct dates."""
    return dem.train_test_split_dates(_features(Inputs(spark, data_dir)))


def manual_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows tagged by a split at two given dates."""
    return dem.manual_date_split(_features(Inputs(spark, data_dir)), MANUAL_TRAIN_END, MANUAL_TEST_START)


def lag_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of the previous-value forecast on the test split."""
    features = keep_rows(_features(Inputs(spark, data_dir)).select("base_date", "estimated_demand", "lag_1"))
    train_end, test_start, _ = dem.split_dates(features)
    _, test = dem.split_by_dates(features, train_end, test_start)
    scored = test.select(F.col("estimated_demand").alias("actual"),
                         fc.floor_zero(F.col("lag_1")).alias("predicted"))
    return fc.regression_metrics(scored)


def _models(spark: SparkSession, data_dir: str) -> fc.DemandModels:
    return fc.DemandModels(_features(Inputs(spark, data_dir)))


def linear_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares test predictions."""
    return _models(spark, data_dir).test_predictions(fc.LINEAR)


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the linear model in every month, trained on the months before."""
    cfg = ModelConfig(lag_days=5)
    return backtest.demand_backtest(_features(Inputs(spark, data_dir), cfg), cfg)


def ingredient_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ingredient needs: four held-out weeks and the next four."""
    inp = Inputs(spark, data_dir)
    return weekly.ingredient_forecast(dem.ingredient_demand(inp.served_meals, inp.table("menu_recipe"), inp.schools,
                                                            check_nonempty=False))


def forest_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest test predictions."""
    return _models(spark, data_dir).test_predictions(fc.FOREST)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of both models and the winner."""
    comparison = _models(spark, data_dir).comparison
    write_csv_with_bom(comparison, scratch_path(spark, "model-comparison"))
    return comparison


def demand_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored with the winning model."""
    predictions = keep_rows(fc.forecast_all(_models(spark, data_dir)))
    write_csv_with_bom(predictions, scratch_path(spark, "predictions"))
    return predictions


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test actual and predicted values of both models, with rmse and axis limit."""
    return fc.actual_vs_predicted(_models(spark, data_dir))


def daily_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily demand per ingredient."""
    return approx.daily_demand_quantiles(ingredient_demand(spark, data_dir))


# -------------------------------------------------------------- site master

def _site_inputs(inp: Inputs):
    return (inp.table("school_info", *sites.REGISTER_COLUMNS), inp.table("enrolment", *sites.ENROLMENT_COLUMNS))


def site_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per school from the register, with enrolment and school type."""
    return sites.build_site_master(*_site_inputs(Inputs(spark, data_dir)))


def site_master_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five site-master rows in register order, with the total."""
    built = sites.build_site_master(*_site_inputs(Inputs(spark, data_dir)), with_position=True)
    return sites.site_master_preview(built)


def site_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the site-master build excludes, defaults or drops."""
    return sites.site_master_audit(*_site_inputs(Inputs(spark, data_dir)))


def site_master_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built site master against the stored schools."""
    inp = Inputs(spark, data_dir)
    return sites.site_master_diff(sites.build_site_master(*_site_inputs(inp)), inp.schools)


def site_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schools table after loading new schools from the register."""
    from larder.plans.runs import load_sites
    inp = Inputs(spark, data_dir)
    store = _store(spark, "sites")
    store.replace("schools", inp.schools, token="seed")
    result = load_sites(spark, *_site_inputs(inp), store)
    return result.schools


# ------------------------------------------------------------------ reports

def report_ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected ingredient quantity for every stored meal, by recipe line."""
    inp = Inputs(spark, data_dir)
    return rep.report_ingredient_demand(inp.stored_meals, inp.schools, inp.table("menu_recipe"),
                                        inp.table("ingredients"))


def report_supply_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly contracted supply against demand cost, months with supply."""
    inp = Inputs(spark, data_dir)
    return rep.report_supply_vs_demand(inp.stored_contracts, inp.stored_meals, inp.schools, inp.categories)


def report_open_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged warning and danger entries with names and status."""
    inp = Inputs(spark, data_dir)
    return rep.report_open_risks(inp.table("risk_log"), inp.schools, inp.categories)


def report_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered value and count per school and month."""
    inp = Inputs(spark, data_dir)
    return rep.report_monthly_deliveries(inp.table("deliveries"), inp.schools)


def report_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools served, deliveries and revenue per supplier."""
    inp = Inputs(spark, data_dir)
    return rep.report_supplier_performance(inp.table("deliveries"), inp.suppliers)


def report_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-log entries per status on the latest logged date."""
    return rep.report_latest_risk(Inputs(spark, data_dir).table("risk_log"))


def supplier_category_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracted supply per supplier, category and month."""
    inp = Inputs(spark, data_dir)
    return rep.supplier_category_supply(inp.stored_contracts, inp.categories)


def supplier_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest supplier's share of each school's contracted supply per category."""
    return rep.supplier_dependency(Inputs(spark, data_dir).stored_contracts)


def supplier_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct schools per supplier, exact delivery counts."""
    inp = Inputs(spark, data_dir)
    return approx.supplier_reach_approx(inp.table("deliveries"), inp.suppliers)


def contract_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate contract-amount percentiles per category."""
    return approx.contract_amount_quantiles(Inputs(spark, data_dir).clean_contracts)


# ------------------------------------------------------------------ quality

def _stored_tables(inp: Inputs) -> dict[str, DataFrame]:
    names = ("schools", "ingredients", "food_categories", "supplier_master", "deliveries", "menu_recipe",
             "risk_log")
    return {n: inp.table(n) for n in names}


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose foreign key has no parent, per reference."""
    return quality.orphan_counts(_stored_tables(Inputs(spark, data_dir)))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows violating declared rules, with the rule broken."""
    return quality.constraint_violations(_stored_tables(Inputs(spark, data_dir)))


def fact_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each rule by both feeds, taken as tables without any cleaning.

    The rows at fault are written to a folder of this run, with their reasons.
    """
    inp = Inputs(spark, data_dir)
    # Kept: parsing is most of the work, and three steps read the rows.
    tables = {"meal_records": keep_rows(quality.uncleaned_meals(inp.meal_feed, inp.schools)),
              "contracts": keep_rows(quality.uncleaned_contracts(inp.contract_feed, inp.schools, inp.categories))}
    out = scratch_path(spark, "broken-rows")
    for name, rows in tables.items():
        quality.broken_rows(name, rows).write.parquet(f"{out}/{name}")
    return quality.fact_table_rules(tables)


def contract_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods received against each contract number.

    Receipts without a number are written to a folder of this run.
    """
    inp = Inputs(spark, data_dir)
    feed = inp.table("contract_feed", *con.CONTRACT_FEED_COLUMNS, "contract_no")
    receipts = inp.table("contract_receipts")
    reconcile.receipts_without_contract(receipts).write.parquet(scratch_path(spark, "receipts-apart"))
    return reconcile.contract_fulfilment(con.clean_contract_feed(feed, False, ("contract_no",)), receipts)


def supplier_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers that stored contracts name in several spellings."""
    return reconcile.supplier_merge_candidates(Inputs(spark, data_dir).stored_contracts)


def unreported_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of school days without a meal record, per school."""
    inp = Inputs(spark, data_dir)
    records = keep_rows(inp.stored_meals.select("school_id", "meal_date", "actual_meal_cnt"))
    return kitchens.unreported_meals(records, inp.schools)


def ingredient_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered against needed ingredients per school and week."""
    inp = Inputs(spark, data_dir)
    return kitchens.ingredient_stock_cover(inp.table("deliveries"), inp.stored_meals, inp.table("menu_recipe"), inp.schools)


# --------------------------------------------------------------------- runs

def new_run_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A new store seeded with the folder's schools, suppliers and risk log."""
    from larder.plans.runs import seed_store
    inp = Inputs(spark, data_dir)
    store = _store(spark, "run")
    seed_store(store, inp.schools, inp.suppliers, inp.table("risk_log"))
    return store


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main run into a new store; returns the risk log after the run."""
    from larder.plans.runs import run_pipeline
    inp = Inputs(spark, data_dir)
    store = new_run_store(spark, data_dir)
    out = run_pipeline(spark, inp.meal_feed, inp.contract_feed, inp.categories, inp.table("menu_recipe"),
                       store, scratch_path(spark, "outputs"))
    return out.risk_log
