"""Parsing raw text into dates and numbers; invalid text becomes null."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from larder.functions.text import strip_text


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_compact_date(col: Column | str) -> Column:
    """Exactly eight digits forming a valid ``yyyyMMdd`` date, else null."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_flexible_date(col: Column | str) -> Column:
    """A date in any accepted layout, after trimming; null when invalid.

    Accepted: yyyy-MM-dd and yyyy-M-d, yyyy-MM-dd HH:mm:ss (date part kept),
    yyyyMMdd, yyyy/MM/dd and yyyy.MM.dd. Impossible dates give null. The
    length and the fifth character pick the one layout to try, so each
    value meets a single pattern test.
    """
    c = strip_text(_c(col))
    n = F.length(c)
    sep = F.substring(c, 5, 1)
    return (
        F.when((sep == "-") & (n <= 10) & c.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
               F.try_to_date(c, "yyyy-M-d"))
        .when((sep == "-") & (n == 19) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when((n == 8) & c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
        .when((sep == "/") & (n == 10) & c.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(c, "yyyy/MM/dd"))
        .when((sep == ".") & (n == 10) & c.rlike("^[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}$"),
              F.try_to_date(c, "yyyy.MM.dd"))
    )


# A number with an optional exponent of up to three digits; longer ones overflow Spark's decimals.
_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?0*[0-9]{1,3})?$"


def parse_number(col: Column | str) -> Column:
    """Trimmed text as a double, plain or with an exponent; words and ``NaN`` give null."""
    c = strip_text(_c(col))
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def parse_positive_whole(col: Column | str) -> Column:
    """A whole number above 0 as int, else null.

    The trimmed text must be a plain decimal number; ``512.0`` is 512, while
    commas, letters, fractions, minus signs, zero and null give null.
    """
    c = strip_text(_c(col))
    whole = c.rlike("^[0-9]+(\\.0*)?$")
    value = F.regexp_extract(c, "^([0-9]+)", 1).try_cast("decimal(38,0)")
    return F.when(whole & (value > 0), value.try_cast("int"))


def parse_whole_number(col: Column | str) -> Column:
    """Trimmed digits (optionally ``.0``) as int, else null; 0 is allowed."""
    c = strip_text(_c(col))
    return F.when(c.rlike("^[0-9]+(\\.0*)?$"),
                  F.regexp_extract(c, "^([0-9]+)", 1).try_cast("int"))


def parse_signed_whole(col: Column | str) -> Column:
    """Like ``parse_whole_number``, with negative numbers allowed."""
    c = strip_text(_c(col))
    return F.when(c.rlike("^-?[0-9]+(\\.0*)?$"), F.regexp_extract(c, "^(-?[0-9]+)", 1).try_cast("int"))


def parse_decimal_amount(col: Column | str, decimal_type: str = "decimal(15,2)") -> Column:
    """Trimmed text as a decimal, plain or with an exponent (``1e6``).

    Thousands separators, words, ``NaN`` and empty text give null, as do
    values that do not fit the target type.
    """
    c = strip_text(_c(col))
    return F.when(c.rlike(_NUMBER), c.try_cast(decimal_type))
