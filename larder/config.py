"""Parameters of the analyses, with their defaults.

Values that decide results (keyword rules, school-kind mapping, risk
thresholds and labels) are kept here in one place so callers can pass
their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Contract classifier: ordered (keyword, category) rules. The first rule whose
# keyword occurs in the contract name decides, so list order, not position in
# the name, sets priority.
CATEGORY_KEYWORD_RULES: tuple[tuple[str, str], ...] = (
    ("우유", "유제품"),
    ("난류", "난류"),
    ("계란", "난류"),
    ("김치", "김치"),
    ("수산", "수산물"),
    ("축산", "육류"),
    ("한우", "육류"),
    ("돼지", "육류"),
    ("닭", "육류"),
    ("두부", "두류"),
    ("콩", "두류"),
    ("잡곡", "곡류"),
    ("쌀", "곡류"),
    ("곡류", "곡류"),
    ("과일", "과일류"),
    ("가공", "가공식품"),
    ("농산", "채소류"),
    ("채소", "채소류"),
)

# Category given to contracts whose name matches no rule, or is null.
CATEGORY_FALLBACK = "가공식품"

# Raw school kinds of the school register and the three school types they map
# to; any other kind is dropped from the site master.
SCHOOL_KIND_TO_TYPE: dict[str, str] = {
    "초등학교": "초등학교",
    "각종학교(초)": "초등학교",
    "평생학교(초)-3년6학기": "초등학교",
    "중학교": "중학교",
    "각종학교(중)": "중학교",
    "고등학교": "고등학교",
    "각종학교(고)": "고등학교",
    "특성화고등학교": "고등학교",
    "자율고등학교": "고등학교",
    "특수목적고등학교": "고등학교",
}

SCHOOL_TYPES = ("초등학교", "중학교", "고등학교")

# Risk grading: stock below warning_ratio x demand is danger (2), below
# safe_ratio x demand is warning (1), otherwise normal (0).
WARNING_RATIO = Decimal("0.8")
SAFE_RATIO = Decimal("1.2")

# Note stored with each graded month, by risk level.
RISK_NOTES: dict[int, str] = {
    2: "공급 위험 - 계약금액이 수요 대비 80% 미만",
    1: "공급 주의 - 계약금액이 수요 대비 80~120%",
    0: "정상",
}

# Short status label by risk level: danger, warning, normal.
RISK_STATUS: dict[int, str] = {2: "위험", 1: "주의", 0: "정상"}

# Demand model settings.
CALENDAR_FEATURES: tuple[str, ...] = ("actual_meal_cnt", "student_cnt", "month", "day_of_week", "is_weekend")


@dataclass(frozen=True)
class ModelConfig:
    """Settings of the demand models and their chronological split."""

    train_ratio: float = 0.8
    lag_days: int = 3
    trailing_rows: int = 7
    forest_trees: int = 100
    forest_depth: int = 10
    forest_bins: int = 32
    forest_memory_mb: int = 1024
    seed: int = 42

    @property
    def features(self) -> tuple[str, ...]:
        """Names of the model's inputs; lag and window lengths are part of them."""
        lags = dict.fromkeys(("lag_1", f"lag_{self.lag_days}"))
        return (*CALENDAR_FEATURES, *lags, f"rolling_{self.trailing_rows}_mean")


# How senders write waste rates, and the largest value each way allows.
WASTE_SCALES: dict[str, int] = {"percent": 100, "ratio": 1}

# Raw CSV headers (Korean, as published) and the column names they map to.
MEAL_CSV_COLUMNS: dict[str, str] = {
    "학교명": "school_name",
    "급식일자": "meal_date",
    "급식인원수": "actual_meal_cnt",
    "식사명": "menu_type",
    "잔반율": "waste_rate",
}

CONTRACT_CSV_COLUMNS: dict[str, str] = {
    "구매사명": "school_name",
    "출하자명": "supplier_name",
    "계약일자": "contract_date",
    "납품시작일자": "delivery_start",
    "납품종료일자": "delivery_end",
    "계약금액": "contract_amount",
    "계약명": "raw_contract_name",
    "구매사시도명": "school_region",
    "출하자시도명": "supplier_region",
}

SCHOOL_INFO_CSV_COLUMNS: dict[str, str] = {
    "학교명": "school_name",
    "학교종류명": "school_kind",
    "시도명": "region",
}

ENROLMENT_CSV_COLUMNS: dict[str, str] = {
    "학교명": "school_name",
    "학생수(계)": "student_total",
    "제외여부": "excluded",
}

# Text encodings tried, in order, when landing raw CSV files. Java's
# x-windows-949 is a superset of EUC-KR that also decodes the extended
# syllables CP949 adds.
CSV_ENCODINGS: tuple[str, ...] = ("UTF-8", "x-windows-949")
