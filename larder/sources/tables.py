"""Input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "food_categories", "ingredients", "menu_recipe", "schools", "supplier_master",
    "deliveries", "contract_receipts", "risk_log", "school_info", "enrolment", "meal_feed", "contract_feed",
)


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; select columns early for pruning."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
