"""SQL text of the cleaning rules, for the reference queries kept beside each operator.

The reference queries restate results in plain SQL (DuckDB dialect) so tests
can check the Spark plans against an independent formulation.
"""

from __future__ import annotations

from larder import config
from larder.functions.text import WHITESPACE_CLASS


def trim(col: str) -> str:
    return f"regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def compact_date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d')::DATE END)"


def flexible_date(col: str) -> str:
    t = trim(col)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN try_strptime({t}, '%Y%m%d')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime({t}, '%Y/%m/%d')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}\\.[0-9]{{2}}\\.[0-9]{{2}}') THEN try_strptime({t}, '%Y.%m.%d')::DATE "
            f"END)")


def positive_whole(col: str) -> str:
    t = trim(col)
    digits = f"TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS DECIMAL(38,0))"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0*)?') AND {digits} > 0 "
            f"THEN TRY_CAST({digits} AS INTEGER) END)")


def whole_number(col: str) -> str:
    t = trim(col)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER) END)")


def plain_number(col: str) -> str:
    t = trim(col)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(38,10)) END)")


def decimal_amount(col: str) -> str:
    t = trim(col)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(15,2)) END)")


def classify(col: str) -> str:
    arms = " ".join(f"WHEN contains({col}, '{k}') THEN '{c}'" for k, c in config.CATEGORY_KEYWORD_RULES)
    return f"(CASE {arms} ELSE '{config.CATEGORY_FALLBACK}' END)"


def labels(col: str, mapping: dict[int, str]) -> str:
    arms = " ".join(f"WHEN {col} = {k} THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {arms} END)"


def school_type(col: str) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in config.SCHOOL_KIND_TO_TYPE.items())
    return f"(CASE {arms} END)"
