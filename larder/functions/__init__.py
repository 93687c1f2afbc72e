"""Column expressions: text cleanup, parsing, calendar fields and rules.

Each function returns a ``Column`` built from Spark's built-in functions, so
everything stays inside whole-stage code generation.
"""

from larder.functions.text import strip_text, WHITESPACE_CLASS
from larder.functions.parse import (
    parse_compact_date,
    parse_flexible_date,
    parse_positive_whole,
    parse_decimal_amount,
    parse_number,
    parse_whole_number,
)
from larder.functions.calendar import month_start, month_end, day_of_week, month_label
from larder.functions.rules import (
    classify_contract,
    map_school_type,
    risk_tier,
    risk_note,
    risk_status,
    clip_column,
    coverage_ratio,
)

__all__ = [
    "strip_text", "WHITESPACE_CLASS",
    "parse_compact_date", "parse_flexible_date", "parse_positive_whole",
    "parse_decimal_amount", "parse_number", "parse_whole_number",
    "month_start", "month_end", "day_of_week", "month_label",
    "classify_contract", "map_school_type", "risk_tier", "risk_note", "risk_status",
    "clip_column", "coverage_ratio",
]
