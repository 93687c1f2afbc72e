"""Shared, lazily built inputs of the analyses over one data folder.

``Inputs`` reads the stored tables and raw feeds of a folder and derives the
frames several analyses share: cleaned feeds, the meal records and
contracts as they are stored, the monthly balance and its risk grades.
Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.operators import balance as bal
from larder.operators import contracts as con
from larder.operators import loading as load
from larder.operators import meals as mea
from larder.operators.common import keep_rows
from larder.sources.tables import read_table


class Inputs:
    """Tables of one data folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns or None)

    # dimensions
    @property
    def schools(self) -> DataFrame:
        return self.table("schools")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("supplier_master")

    @property
    def categories(self) -> DataFrame:
        return self.table("food_categories")

    # feeds
    @property
    def meal_feed(self) -> DataFrame:
        return self.table("meal_feed", *mea.MEAL_FEED_COLUMNS)

    @property
    def contract_feed(self) -> DataFrame:
        return self.table("contract_feed", *con.CONTRACT_FEED_COLUMNS)

    @cached_property
    def clean_meals(self) -> DataFrame:
        return mea.clean_meal_feed(self.meal_feed, check_nonempty=False)

    @cached_property
    def served_meals(self) -> DataFrame:
        """What demand needs of the cleaned meals, kept: several steps read them."""
        return keep_rows(self.clean_meals.select("school_name", "meal_date", "menu_type", "actual_meal_cnt"))

    @cached_property
    def clean_contracts(self) -> DataFrame:
        return con.clean_contract_feed(self.contract_feed, check_nonempty=False)

    # what a load into an empty store keeps
    @cached_property
    def stored_meals(self) -> DataFrame:
        return load.meal_rows_to_store(self.clean_meals, self.schools)

    @cached_property
    def stored_contracts(self) -> DataFrame:
        rows = con.classified_contract_rows(self.contract_feed)
        return load.contract_rows_to_store(rows, self.schools, self.categories)

    @cached_property
    def balance(self) -> DataFrame:
        return bal.monthly_balance(self.stored_contracts, self.stored_meals, self.categories)

    @cached_property
    def risk(self) -> DataFrame:
        return bal.grade_risk(self.balance)
