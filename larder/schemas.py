"""Declared schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

_LONG, _INT, _STR, _DATE, _TS = LongType(), IntegerType(), StringType(), DateType(), TimestampType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHOOLS = _schema(("school_id", _LONG), ("school_name", _STR), ("region", _STR),
                  ("student_cnt", _INT), ("school_type", _STR), ("created_at", _TS))

SUPPLIERS = _schema(("supplier_id", _LONG), ("supplier_name", _STR), ("contact", _STR),
                    ("region", _STR), ("is_active", _INT), ("created_at", _TS))

MEAL_RECORDS = _schema(("meal_record_id", _LONG), ("school_id", _LONG), ("meal_date", _DATE),
                       ("actual_meal_cnt", _INT), ("menu_type", _STR),
                       ("waste_rate", DecimalType(5, 2)), ("note", _STR), ("created_at", _TS))

CONTRACTS = _schema(("contract_id", _LONG), ("school_id", _LONG), ("supplier_id", _LONG),
                    ("supplier_name", _STR), ("category_id", _LONG), ("contract_date", _DATE),
                    ("delivery_start", _DATE), ("delivery_end", _DATE),
                    ("contract_amount", DecimalType(15, 2)), ("raw_contract_name", _STR),
                    ("created_at", _TS))

RISK_LOG = _schema(("log_id", _LONG), ("school_id", _LONG), ("category_id", _LONG),
                   ("log_date", _DATE), ("estimated_stock", DecimalType(15, 2)),
                   ("predicted_demand", DecimalType(15, 2)), ("stockout_risk_level", _INT),
                   ("note", _STR), ("created_at", _TS))

MEAL_STORE_KEY = ("school_id", "meal_date", "menu_type")
CONTRACT_STORE_KEY = ("school_id", "supplier_name", "category_id", "contract_date",
                      "delivery_start", "delivery_end", "contract_amount")
RISK_LOG_KEY = ("school_id", "category_id", "log_date")
