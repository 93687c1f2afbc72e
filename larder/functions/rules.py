"""Business rules as column expressions."""

from __future__ import annotations

from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, functions as F

from larder import config


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def classify_contract(name: Column | str,
                      rules: tuple[tuple[str, str], ...] = config.CATEGORY_KEYWORD_RULES,
                      fallback: str = config.CATEGORY_FALLBACK) -> Column:
    """Food category of a contract name: the first rule whose keyword occurs.

    Matching is an exact substring test on the name as sent. A null name or
    one matching no rule gets the fallback.
    """
    c = _c(name)
    expr = None
    for keyword, category in rules:
        cond = c.contains(keyword)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(fallback)
    return F.coalesce(expr, F.lit(fallback))


def map_school_type(kind: Column | str,
                    mapping: dict[str, str] = config.SCHOOL_KIND_TO_TYPE) -> Column:
    """School type of a raw school kind; null for unmapped or null kinds."""
    pairs = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(pairs, _c(kind))


def risk_tier(stock: Column | str, demand: Column | str,
              warning_ratio: Decimal = config.WARNING_RATIO,
              safe_ratio: Decimal = config.SAFE_RATIO) -> Column:
    """Risk level from stock and demand, compared exactly in decimals.

    2 when stock < warning_ratio x demand, 1 when below safe_ratio x demand,
    else 0. A month without demand is therefore 0 even in deficit.
    """
    s, d = _c(stock), _c(demand)
    return (F.when(s < d * F.lit(warning_ratio), F.lit(2))
            .when(s < d * F.lit(safe_ratio), F.lit(1))
            .otherwise(F.lit(0)))


def _label(level: Column | str, labels: dict[int, str]) -> Column:
    pairs = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.try_element_at(pairs, _c(level))


def risk_note(level: Column | str, notes: dict[int, str] = config.RISK_NOTES) -> Column:
    """Note text stored with a graded month."""
    return _label(level, notes)


def risk_status(level: Column | str, labels: dict[int, str] = config.RISK_STATUS) -> Column:
    """Short status label of a risk level."""
    return _label(level, labels)


def clip_column(col: Column | str, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike ``greatest``/``least``)."""
    c = _c(col)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def waste_limit(scale: str) -> int:
    """Largest waste rate on a scale; fails when the scale is not known."""
    if scale not in config.WASTE_SCALES:
        raise ValueError(f"unknown waste-rate scale {scale!r}; known are {', '.join(config.WASTE_SCALES)}")
    return config.WASTE_SCALES[scale]


def coverage_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, +Infinity when den is not positive."""
    n, d = _c(num), _c(den)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(float("inf")))
