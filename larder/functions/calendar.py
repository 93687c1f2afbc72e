"""Calendar fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(col), "month")


def month_end(col: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(_c(col))


def day_of_week(col: Column | str) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(_c(col))


def month_label(col: Column | str, pattern: str = "yyyy-MM") -> Column:
    """Month as text, ``yyyy-MM`` by default or ``yy-MM`` for chart axes."""
    return F.date_format(_c(col), pattern)
