"""Classifier, parsers and feed cleaning on hand-built rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest

from larder.functions import classify_contract, parse_decimal_amount, parse_flexible_date, strip_text
from larder.operators import common
from larder.operators import contracts as con
from larder.operators import meals as mea
from larder.operators import sites

D = dt.date


@pytest.mark.parametrize("name,category", [
    ("김치 및 우유", "유제품"),      # the milk rule comes before kimchi
    ("농수산물", "수산물"),
    ("농산 가공품", "가공식품"),    # 가공 is listed before 농산
    ("콩나물", "두류"),
    ("기타", "가공식품"),
    (None, "가공식품"),
])
def test_classifier_follows_rule_order(spark, name, category):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(classify_contract("n")).first()[0] == category


def test_strip_text_removes_unicode_space(spark):
    df = spark.createDataFrame([("\t 가　",), (" 나 다 ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_text("s")).collect()] == ["가", "나 다", None]


def test_flexible_dates_and_amounts(spark):
    texts = ["2024-01-05", "2024-1-5", "2024-01-05 00:00:00", "20240105", "2024/01/05", "2024.01.05",
             " 2024-01-05 ", "2024-13-01", "2023-02-30", "미정", "", None, "2024/1/5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_flexible_date("s")).collect()]
    assert got == [D(2024, 1, 5)] * 7 + [None] * 6
    amounts = ["1e6", ".50", "374240.50", "1,000", "NaN", "미정", "", None, " 12 "]
    df = spark.createDataFrame([(a,) for a in amounts], "s string")
    got = [r[0] for r in df.select(parse_decimal_amount("s")).collect()]
    assert got == [Decimal("1000000.00"), Decimal("0.50"), Decimal("374240.50"), None, None, None, None, None,
                   Decimal("12.00")]


MEAL_SCHEMA = ("src_file string, line_no long, school_name string, meal_date string, actual_meal_cnt string, "
               "menu_type string, waste_rate string")


def test_meal_cleaning_rules(spark):
    rows = [
        ("m_202402.csv", 2, "가초등학교", "20240230", "100", "중식", "1"),      # impossible date
        ("m_202402.csv", 3, "가초등학교", "20240201", "0", "중식", "1"),        # zero headcount
        ("m_202402.csv", 4, "가초등학교", "20240202", "abc", "중식", "1"),
        ("m_202402.csv", 5, "가초등학교", "20240203", "1,000", "중식", "1"),
        ("m_202402.csv", 6, "가초등학교", "20240204", "100", None, "1"),        # no menu
        ("m_202402.csv", 7, "가초등학교", "20240205", "512.0", "중식", "130"),
        ("m_202402.csv", 8, "가초등학교", "20240206", " 90 ", "중식", "-5"),
        ("m_202402.csv", 9, "가초등학교", "20240207", "80", "중식", None),
        ("m_202402.csv", 10, "\t가초등학교　", "20240208", "abc", "중식", "2"),  # invalid first copy
        ("m_202402.csv", 11, "가초등학교", "20240208", "70", "중식\t", "3"),
        ("m_202402.csv", 12, "가초등학교 ", "20240208", "71", "중식", "4"),
    ]
    feed = spark.createDataFrame(rows, MEAL_SCHEMA)
    clean = {r["meal_date"]: r for r in mea.clean_meal_feed(feed).collect()}
    assert sorted(clean) == [D(2024, 2, d) for d in (5, 6, 7, 8)]
    assert clean[D(2024, 2, 5)]["actual_meal_cnt"] == 512 and clean[D(2024, 2, 5)]["waste_rate"] == 100.0
    assert clean[D(2024, 2, 6)]["waste_rate"] == 0.0 and clean[D(2024, 2, 7)]["waste_rate"] is None
    kept = clean[D(2024, 2, 8)]
    assert (kept["line_no"], kept["actual_meal_cnt"], kept["school_name"], kept["menu_type"]) == (11, 70, "가초등학교", "중식")
    schools = spark.createDataFrame([(1, "가초등학교")], "school_id long, school_name string")
    audit = {r["reason"]: r["rows"] for r in mea.meal_cleaning_audit(feed, schools).collect()}
    assert audit == {"read": 11, "missing_field": 2, "bad_count": 4, "duplicate": 1, "unknown_school": 0, "kept": 4}


def test_meal_cleaning_fails_when_nothing_survives(spark):
    feed = spark.createDataFrame([("f", 2, "가", "2024", "1", "중식", None)], MEAL_SCHEMA)
    with pytest.raises(ValueError):
        mea.clean_meal_feed(feed)


CONTRACT_SCHEMA = ("src_file string, line_no long, school_name string, supplier_name string, contract_date string, "
                   "delivery_start string, delivery_end string, contract_amount string, raw_contract_name string, "
                   "school_region string, supplier_region string")


def test_contract_cleaning_removes_repeats_and_keeps_first_position(spark):
    base = ("가초등학교", "공급사", "2024-01-02", "2024.02.01", "20240301", "1,000", "쌀 계약", "서울", "경기")
    rows = [
        ("c_2024Q1.csv", 5, *base),                                                     # bad amount (comma)
        ("c_2024Q1.csv", 6, "가초등학교", "공급사", "2024-01-02", "2024.02.01", "20240301", "1000", "쌀 계약", "서울", "경기"),
        ("c_2024Q2.csv", 2, " 가초등학교", "공급사 ", "2024-1-2", "2024/02/01", "2024-03-01", "1e3", "쌀 계약", "서울", "경기"),
        ("c_2024Q2.csv", 3, "가초등학교", None, "2024-01-02", "2024-02-01", "2024-03-01", "1000", None, None, None),
        ("c_2024Q2.csv", 4, None, "공급사", "2024-01-02", "2024-02-01", "2024-03-01", "1000", "x", None, None),
    ]
    feed = spark.createDataFrame(rows, CONTRACT_SCHEMA)
    clean = con.clean_contract_feed(feed).orderBy("src_file", "line_no").collect()
    assert [(r["src_file"], r["line_no"]) for r in clean] == [("c_2024Q1.csv", 6), ("c_2024Q2.csv", 3)]
    assert clean[0]["category"] == "곡류" and clean[1]["category"] == "가공식품"
    assert clean[1]["supplier_name"] is None


REGISTER_SCHEMA = "src_file string, line_no long, school_name string, school_kind string, region string"
ENROLMENT_SCHEMA = "src_file string, line_no long, school_name string, student_total string, excluded string"


def test_site_master_rules(spark):
    register = spark.createDataFrame([
        ("r0.csv", 2, "가초등학교", "초등학교", "서울"),
        ("r0.csv", 3, " 나중학교", "중학교", "부산"),
        ("r0.csv", 4, "다유치원", "유치원", "대구"),                # unmapped kind
        ("r1.csv", 2, "가초등학교", "초등학교", "인천"),             # namesake: the first stays
        ("r1.csv", 3, "라고등학교", "특성화고등학교", "광주"),
    ], REGISTER_SCHEMA)
    enrolment = spark.createDataFrame([
        ("e0.csv", 2, "가초등학교\t", "600", "N"),
        ("e0.csv", 3, "나중학교", "300", "Y"),                      # flagged: 0 students
        ("e0.csv", 4, "라고등학교", "250", " N"),                   # not exactly N
    ], ENROLMENT_SCHEMA)
    built = {r["school_name"]: r for r in sites.build_site_master(register, enrolment).collect()}
    assert set(built) == {"가초등학교", "나중학교", "라고등학교"}
    assert (built["가초등학교"]["region"], built["가초등학교"]["student_cnt"]) == ("서울", 600)
    assert built["나중학교"]["student_cnt"] == 0 and built["라고등학교"]["school_type"] == "고등학교"
    audit = {r["check"]: (r["rows"], r["unmapped_kinds"]) for r in sites.site_master_audit(register, enrolment).collect()}
    assert audit == {"enrolment_excluded": (2, []), "no_enrolment": (3, []), "unmapped_kind": (1, ["유치원"]),
                     "duplicate_name": (1, []), "kept": (3, [])}


def test_feeds_may_lack_waste_rates_and_contract_names(spark):
    meals = spark.createDataFrame([("a.csv", 2, "가초", "20240105", "10", "중식")],
                                  "src_file string, line_no long, school_name string, meal_date string, "
                                  "actual_meal_cnt string, menu_type string")
    row = mea.clean_meal_feed(meals).first()
    assert (row["actual_meal_cnt"], row["waste_rate"]) == (10, None)
    contracts = spark.createDataFrame(
        [("a.csv", 2, "가초", "공급사", "2024-01-05", "2024-02-01", "2024-02-29", "100", None, None)],
        "src_file string, line_no long, school_name string, supplier_name string, contract_date string, "
        "delivery_start string, delivery_end string, contract_amount string, school_region string, supplier_region string")
    row = con.clean_contract_feed(contracts).first()
    assert (row["contract_amount"], row["category"]) == (Decimal("100.00"), "가공식품")


def test_waste_rates_follow_the_scale_of_the_feed(spark):
    texts = ["0.5", "1.5", "-1", "130", None]
    feed = spark.createDataFrame([("a.csv", i, "가초", f"2024010{i}", "10", "중식", t) for i, t in enumerate(texts, 1)],
                                 "src_file string, line_no long, school_name string, meal_date string, "
                                 "actual_meal_cnt string, menu_type string, waste_rate string")
    rates = lambda **scale: [r["waste_rate"] for r in mea.clean_meal_feed(feed, **scale).orderBy("line_no").collect()]
    assert rates() == [0.5, 1.5, 0.0, 100.0, None]
    assert rates(waste_max=1) == [0.5, 1.0, 0.0, 1.0, None]


def test_more_rows_are_cleaned_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PARTITION", 2)
    meals = spark.createDataFrame([(f"가{n}초", "20240304", "100", "중식", "3", "a.csv", n) for n in range(9)],
                                  "school_name string, meal_date string, actual_meal_cnt string, menu_type string, "
                                  "waste_rate string, src_file string, line_no long")
    clean = mea.clean_meal_feed(meals)
    assert clean._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert clean.rdd.getNumPartitions() == 5
    assert clean.count() == 9
