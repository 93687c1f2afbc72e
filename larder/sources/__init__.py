"""Reading input tables, landing raw CSV files, the table store and exports."""

from larder.sources.tables import read_table, TABLE_NAMES

__all__ = ["read_table", "TABLE_NAMES"]
