"""End-to-end runs: loading the site master, the full run and a re-analysis.

A run works against a ``TableStore`` holding schools, suppliers, meal
records, contracts and the risk log. Each step's output is written before
the next reads it, so a failed run stops with an error and a rerun over the
same inputs stores nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder import schemas
from larder.config import MEAL_CSV_COLUMNS, ModelConfig
from larder.functions.rules import waste_limit
from larder.operators import balance as bal, contracts as con, demand as dem, forecast as fc
from larder.operators.common import keep_rows
from larder.operators import loading as load, meals as mea, risklog, riskviews as rv, sites
from larder.sources.export import write_csv_with_bom
from larder.sources.landing import land_csv_files
from larder.sources.store import TableStore


@dataclass
class SiteLoad:
    schools: DataFrame
    preview: DataFrame
    csv_path: str | None


def load_sites(spark: SparkSession, register: DataFrame, enrolment: DataFrame, store: TableStore,
               dry_run: bool = False, csv_out: str | None = None) -> SiteLoad:
    """Load new schools from the register into the stored site master.

    Only names not stored yet are inserted; stored rows win. Returns the
    schools table after the load, the preview and the optional CSV path. In
    dry-run mode nothing is written.
    """
    built = sites.build_site_master(register, enrolment, with_position=True)
    preview = sites.site_master_preview(built)
    current = store.read("schools", schemas.SCHOOLS)
    if dry_run:
        return SiteLoad(current, preview, None)
    if csv_out:
        write_csv_with_bom(built.select(*sites.SITE_COLUMNS), csv_out)
    added = sites.new_schools(current, built)
    if not added.isEmpty():
        store.append("schools", added, token="sites")
    return SiteLoad(store.read("schools", schemas.SCHOOLS), preview, csv_out)


def import_meal_files(spark: SparkSession, deliveries: dict[str, str]) -> DataFrame:
    """Meals from raw CSV files, cleaned like the meal feed.

    ``deliveries`` maps each path of files to the scale of their waste rates,
    'percent' or 'ratio'. Rates are clipped to their scale, not converted, and
    null in files without them. Repeats of a meal are dropped across all
    files, the first by file name and line staying. Fails on an unknown scale,
    on files that do not decode, and when no meal is left.
    """
    limits = {path: waste_limit(scale) for path, scale in deliveries.items()}
    landed = None
    for path, limit in limits.items():
        part = land_csv_files(spark, path, MEAL_CSV_COLUMNS).withColumn("_limit", F.lit(limit))
        landed = part if landed is None else landed.unionByName(part, allowMissingColumns=True)
    if landed is None:
        raise ValueError("meal file import: no deliveries given")
    return mea.clean_meal_feed(keep_rows(landed), waste_max=F.col("_limit"))


@dataclass
class RunOutputs:
    risk_log: DataFrame
    comparison: DataFrame
    output_dir: str
    meal_rejects: DataFrame | None = None
    contract_rejects: DataFrame | None = None


def seed_store(store: TableStore, schools: DataFrame, suppliers: DataFrame, risk_log: DataFrame) -> None:
    """Give a new store its initial schools, suppliers and risk log."""
    for name, df, schema in (("schools", schools, schemas.SCHOOLS), ("suppliers", suppliers, schemas.SUPPLIERS),
                             ("risk_log", risk_log, schemas.RISK_LOG)):
        if not store.exists(name):
            store.replace(name, df.select(*[f.name for f in schema.fields]), token="seed")


def run_pipeline(spark: SparkSession, meal_feed: DataFrame, contract_feed: DataFrame, categories: DataFrame,
                 menu_recipe: DataFrame, store: TableStore, output_root: str, skip_load: bool = False,
                 cfg: ModelConfig = ModelConfig(), split: tuple[dt.date, dt.date] | None = None,
                 waste_scale: str = "percent") -> RunOutputs:
    """The main run: load feeds, model demand, grade risk, upsert the log.

    With ``skip_load`` the feeds are still cleaned and modelled, but the
    balance uses only meals and contracts stored before; the run fails when
    the store holds none. Predictions, model comparison, alerts and chart
    data are written below ``output_root`` in a folder of this run.

    ``split`` fixes the last training date and the first test date; without
    it the training ratio decides. ``waste_scale`` tells whether the feed
    sends waste rates as 'percent' or 'ratio'; any other scale fails.
    """
    out = f"{output_root.rstrip('/')}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    clean_meals = keep_rows(mea.clean_meal_feed(meal_feed, waste_max=waste_limit(waste_scale)))
    meal_rejects = contract_rejects = None
    clean_contracts = con.clean_contract_feed(contract_feed)
    schools = store.read("schools", schemas.SCHOOLS)
    if skip_load:
        if not store.exists("meal_records") or not store.exists("contracts"):
            raise ValueError("re-analysis needs stored meal records and contracts")
    else:
        suppliers = store.read("suppliers", schemas.SUPPLIERS)
        _, meal_rejects = load.load_meal_records(store, clean_meals, schools)
        _, contract_rejects, _ = load.load_contracts(store, clean_contracts, schools, suppliers, categories)

    # Demand model over this run's meals.
    dem.meals_without_recipe(clean_meals, menu_recipe).write.parquet(f"{out}/meals_without_recipe")
    demand = dem.ingredient_demand(clean_meals, menu_recipe, schools)
    features = dem.demand_features(demand, cfg)
    models = fc.DemandModels(features, cfg, *(split or ()))
    comparison = models.comparison
    write_csv_with_bom(comparison, f"{out}/model_comparison")
    write_csv_with_bom(fc.forecast_all(models), f"{out}/predictions")

    # Risk over everything stored.
    meals_stored = store.read("meal_records", schemas.MEAL_RECORDS)
    contracts_stored = store.read("contracts", schemas.CONTRACTS)
    if meals_stored.isEmpty() or contracts_stored.isEmpty():
        raise ValueError("risk grading needs stored meal records and contracts")
    risk = bal.grade_risk(bal.monthly_balance(contracts_stored, meals_stored, categories)).checkpoint(eager=True)
    rv.risk_alerts(risk, schools, categories).write.parquet(f"{out}/risk_alerts")
    current = store.read("risk_log", schemas.RISK_LOG)
    store.replace("risk_log", risklog.upsert_risk_log(current, risklog.risk_log_source(risk)))

    # Chart data.
    rv.risk_matrix(risk, schools, categories).write.parquet(f"{out}/risk_matrix")
    fc.actual_vs_predicted(models).write.parquet(f"{out}/actual_vs_predicted")
    rv.top_category_balance(risk, categories).write.parquet(f"{out}/top_category_balance")
    return RunOutputs(store.read("risk_log", schemas.RISK_LOG), comparison, out, meal_rejects, contract_rejects)
