"""Landing raw CSV files in several encodings, with exact line numbers."""

import os
import re
import uuid

import pytest
from pyspark.sql.utils import AnalysisException

from larder.config import MEAL_CSV_COLUMNS
from larder.session import shared_dir
from larder.sources import landing
from larder.sources.landing import land_csv_files

HEADER = " 학교명,급식일자,급식인원수,식사명,잔반율\n"
ROWS = ["똠양초등학교,20240105,120,중식,3.5\n", "가나중학교,20240106,\"1,000\",석식,\n", "다라고등학교,20240107,90,중식,1\n"]


def _folder(spark):
    path = f"{shared_dir(spark)}/test-landing-{uuid.uuid4().hex[:8]}".replace("file:", "")
    os.makedirs(path)
    return path


def test_lands_utf8_with_bom_and_cp949(spark):
    folder = _folder(spark)
    with open(f"{folder}/a.csv", "wb") as f:
        f.write(("﻿" + HEADER + "".join(ROWS)).encode("utf-8"))
    with open(f"{folder}/b.csv", "wb") as f:
        f.write((HEADER + "".join(ROWS[:2])).encode("cp949"))
    landed = land_csv_files(spark, f"{folder}/*.csv", MEAL_CSV_COLUMNS)
    assert landed.columns == ["src_file", "line_no", *MEAL_CSV_COLUMNS.values()]
    got = sorted((r["src_file"], r["line_no"], r["school_name"], r["actual_meal_cnt"]) for r in landed.collect())
    assert got == [("a.csv", 2, "똠양초등학교", "120"), ("a.csv", 3, "가나중학교", "1,000"),
                   ("a.csv", 4, "다라고등학교", "90"), ("b.csv", 2, "똠양초등학교", "120"),
                   ("b.csv", 3, "가나중학교", "1,000")]


def test_fails_when_no_encoding_decodes(spark):
    folder = _folder(spark)
    with open(f"{folder}/bad.csv", "wb") as f:
        # Made-up bytes: a header followed by a line that is neither UTF-8 nor CP949.
        f.write(HEADER.encode("utf-8") + b"\xff\xfe\xfa,1,2,3,4\n")
    with pytest.raises(Exception):
        land_csv_files(spark, f"{folder}/*.csv", MEAL_CSV_COLUMNS).collect()


def test_fails_when_no_header_matches(spark):
    folder = _folder(spark)
    with open(f"{folder}/other.csv", "wb") as f:
        f.write("a,b\n1,2\n".encode("utf-8"))
    with pytest.raises((ValueError, AnalysisException)):
        land_csv_files(spark, f"{folder}/*.csv", MEAL_CSV_COLUMNS)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "cp949"])
@pytest.mark.parametrize("split_bytes", [16, 50, 10**8])
def test_line_breaks_inside_fields(spark, encoding, split_bytes):
    # Made-up dish lists over several lines, with doubled quotes, commas and a blank line; two fields of one record span lines.
    folder = _folder(spark)
    rows = [("쌀밥\n김치", "가나초"), ("국,\n\"매운\"\n\n찜", "다라\n중"), ("죽", "마바고"), ("", "사아초"), ("떡\n", "\n자차초")]
    with open(f"{folder}/long.csv", "w", encoding=encoding, newline="") as f:
        f.write("요리명,학교명\n")
        for dish, school in rows:
            f.write(",".join('"' + v.replace('"', '""') + '"' if v else v for v in (dish, school)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        landed = land_csv_files(spark, f"{folder}/*.csv", {"학교명": "school_name", "요리명": "dish_names"}).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = [tuple(r)[1:] for r in sorted(landed, key=lambda r: r["line_no"])]
    assert got == [(2, "가나초", "쌀밥\n김치"), (4, "다라\n중", "국,\n\"매운\"\n\n찜"), (9, "마바고", "죽"), (10, "사아초", None),
                   (11, "\n자차초", "떡\n")]


def test_an_open_quote_fails(spark):
    folder = _folder(spark)
    with open(f"{folder}/open.csv", "w") as f:
        f.write('a,b\n1,"2\n3,4\n')
    with pytest.raises(Exception, match="never closed"):
        land_csv_files(spark, f"{folder}/*.csv").collect()


def test_many_layouts_and_missing_columns(spark):
    folder = _folder(spark)
    for i in range(40):
        with open(f"{folder}/f{i:02}.csv", "w") as f:
            f.write(f"x{i},학교명\n{i},s{i}\n" if i % 2 else f"학교명\ns{i}\n")
    landed = land_csv_files(spark, f"{folder}/*.csv", {"학교명": "school_name", "x1": "one"})
    assert sorted(map(tuple, landed.collect())) == [
        (f"f{i:02}.csv", 2, f"s{i}", "1" if i == 1 else None) for i in range(40)]


def test_records_go_on_from_one_piece_of_a_split_to_the_next(spark, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_PIECE", 2)
    folder = _folder(spark)
    # Made-up names; one of them goes on over three lines and so over two pieces.
    with open(f"{folder}/pieces.csv", "w", encoding="utf-8") as f:
        f.write("학교명,식사명\n가나초,중식\n\"다\n라\n마초\",석식\n바사초,중식\n")
    landed = land_csv_files(spark, f"{folder}/*.csv", MEAL_CSV_COLUMNS)
    assert sorted((r["line_no"], r["school_name"], r["menu_type"]) for r in landed.collect()) == [
        (2, "가나초", "중식"), (3, "다\n라\n마초", "석식"), (6, "바사초", "중식")]


@pytest.mark.parametrize("lines", [1, 3])
def test_only_records_shared_by_pieces_are_moved_again(spark, monkeypatch, lines):
    monkeypatch.setattr(landing, "LINES_PER_PIECE", lines)
    folder = _folder(spark)
    # Made-up names over one to seven lines.
    names = ["\n".join(f"{i}줄{k}" for k in range(i % 7 + 1)) for i in range(30)]
    with open(f"{folder}/shared.csv", "w", encoding="utf-8") as f:
        f.write("학교명,식사명\n" + "".join(f'"{n}",중식\n' for n in names))
    landed = land_csv_files(spark, f"{folder}/*.csv", MEAL_CSV_COLUMNS)
    starts = [2 + sum(n.count("\n") + 1 for n in names[:i]) for i in range(30)]
    assert sorted((r["line_no"], r["school_name"]) for r in landed.collect()) == list(zip(starts, names))
    # Lines that stay in their piece are joined there, without another exchange.
    query = landed._jdf.queryExecution()
    assert re.search(r"Aggregate \[_path#\w+, _block#\w+, _piece#\w+, src_file", query.optimizedPlan().toString())
    assert not re.search(r"Exchange hashpartitioning\(_path#\w+, _block#\w+, _piece#\w+, src_file", query.executedPlan().toString())
