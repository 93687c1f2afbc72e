"""Landing headered raw CSV files as string tables with file and line position.

Files may be UTF-8 (with or without a byte-order mark) or a Korean legacy
encoding. A file whose every line is valid UTF-8 is taken as UTF-8, any other
is decoded strictly with the next encoding (``x-windows-949``, a superset of
EUC-KR and CP949), and a file that does not decode fails the job.

A quoted field may hold line breaks, so whether a line starts a record depends
on every quote before it. No task reads a whole file to find out: input splits
are taken in pieces of some thousand lines, each piece reports how many of its
lines have an odd number of quotes, and a prefix sum over the pieces of a file
tells each of them whether it starts inside a field. The same sums give exact
line numbers. Records are put together where their piece lies; only lines of
records that pass from one piece to the next are moved again.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, StringType

from larder.config import CSV_ENCODINGS
from larder.operators.common import collect_bounded, deal_by, materialize

LINES_PER_PIECE = 50_000
PIECE = ("_path", "_block", "_piece")


def _raw_lines(spark: SparkSession, paths) -> DataFrame:
    """Undecoded lines; ``_turns`` marks those with an odd number of quotes."""
    raw = spark.read.text(paths)
    # Below folders named src_file=NAME, that name stands for the file.
    name = F.col("src_file").cast("string") if "src_file" in raw.columns else F.col("_metadata.file_name")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    mid = F.monotonically_increasing_id()
    return raw.select("value", F.col("_metadata.file_path").alias("_path"), name.alias("src_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      mid.alias("_mid"), F.floor(mid / LINES_PER_PIECE).alias("_piece"), (quotes % 2 == 1).alias("_turns"))


def _pieces(raw: DataFrame) -> DataFrame:
    """One row per piece of an input split: what lies before it in its file, and the file's encoding and header."""
    first = F.min_by("value", F.when(F.col("_block") == 0, F.col("_mid")))
    counted = materialize(raw.groupBy(*PIECE).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_turns").alias("_t"),
        F.min(F.when(F.col("_turns"), F.col("_mid"))).alias("_first_turn"),
        F.max(F.when(F.col("_turns"), F.col("_mid"))).alias("_last_turn"),
        F.bool_and(F.is_valid_utf8("value")).alias("_valid"), F.min("_mid").alias("_from"), first.alias("_first")))
    file = Window.partitionBy("_path")
    before = file.orderBy("_block", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    header = F.min_by("_first", F.when(F.col("_block") == 0, F.col("_from"))).over(file)
    return counted.select(*PIECE, "_n", "_t", "_from", "_first_turn", "_last_turn",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines_before"),
                          F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_turns_before"),
                          (F.sum("_t").over(file) % 2 == 1).alias("_unclosed"),
                          F.bool_and("_valid").over(file).alias("_utf8"), header.alias("_header"))


def _decoded(text: Column, encodings=CSV_ENCODINGS) -> Column:
    other = encodings[1] if len(encodings) > 1 else encodings[0]
    return F.when(F.col("_utf8"), text).otherwise(F.decode(text.cast("binary"), other))


def _joined(lines: DataFrame, *keys: str) -> DataFrame:
    """The lines of each record as one text, with the number of the first."""
    text = F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n")
    return (lines.groupBy(*keys, "src_file", "_record").agg(F.min("line_no").alias("line_no"), text.alias("value"))
                 .select("_path", "src_file", "line_no", "value"))


def _records(raw: DataFrame, pieces: DataFrame) -> DataFrame:
    """Whole records: (_path, src_file, line_no of its first line, value)."""
    total = pieces.agg(F.sum("_n")).first()[0] or 0
    places = F.broadcast(pieces.drop("_header", "_n"))
    line_no = F.col("_lines_before") + F.col("_mid") - F.col("_from") + 1
    text = F.when(F.col("_unclosed"), F.raise_error(F.concat(F.lit("a quoted field is never closed in "), "_path"))
                  ).otherwise(_decoded(F.col("value")))
    # A piece that starts or ends inside a field shares that record with its neighbours.
    turns_after = F.col("_turns_before") + F.col("_t")
    leads = (F.col("_turns_before") % 2 == 1) & (F.col("_mid") <= F.coalesce("_first_turn", "_mid"))
    trails = (turns_after % 2 == 1) & F.coalesce(F.col("_mid") >= F.col("_last_turn"), F.lit(False))
    shared = raw.join(places, list(PIECE)).filter(leads | trails).select(
        "_path", "src_file", line_no.alias("line_no"), text.alias("value"),
        F.floor(F.when(leads, F.col("_turns_before")).otherwise(turns_after) / 2).alias("_record"))

    in_piece = Window.partitionBy(*PIECE).orderBy("_mid")
    earlier = F.coalesce(F.count_if("_turns").over(in_piece.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # After an odd number of turns a line continues a field. An opening line and
    # all that follow it up to the closing one share half the number of turns.
    counted = deal_by(raw, total, *PIECE).join(places, list(PIECE)).withColumn("_so_far", F.col("_turns_before") + earlier)
    spans = (F.col("_so_far") % 2 == 1) | F.col("_turns")
    own = counted.filter(~(leads | trails)).select(
        *PIECE, "src_file", line_no.alias("line_no"), text.alias("value"),
        F.when(spans, F.floor(F.col("_so_far") / 2)).otherwise(-line_no).alias("_record"))
    return (_joined(own, *PIECE).unionByName(_joined(shared, "_path"))
            .filter((F.col("line_no") > 1) & (F.col("value") != "")))


@F.pandas_udf(ArrayType(StringType()))
def _header_names(headers: pd.Series) -> pd.Series:
    return headers.map(lambda h: [n.strip() for n in next(csv.reader(io.StringIO(h.removeprefix("﻿"))), [])])


def land_csv_files(spark: SparkSession, paths, column_map: dict[str, str] | None = None) -> DataFrame:
    """Land CSV files as (src_file, line_no, mapped string columns...).

    ``column_map`` maps trimmed header names to output names; mapped columns
    come in map order and others are dropped. Without a map every header
    column is kept under its trimmed name. Files may order their columns
    differently or lack some, which gives nulls, as do empty fields. A record
    that spans lines has the number of its first. Blank lines are skipped.

    Fails when a file cannot be decoded, leaves a quoted field open, or when
    no header column matches the map. A header is one line.
    """
    # The legacy encoding's name is accepted only under this setting, which expressions read when they are made.
    setting = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        raw = _raw_lines(spark, paths)
        pieces = _pieces(raw)
        records = _records(raw, pieces)
        headers = pieces.filter(F.col("_lines_before") == 0).select("_path", _header_names(_decoded(F.col("_header"))).alias("_names"))
        names = headers.select(F.explode("_names").alias("name"), F.size("_names").alias("width"))
        found = {r["name"]: r["width"] for r in collect_bounded(
            names.groupBy("name").agg(F.max("width").alias("width")).orderBy("name"), "CSV column names")}
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    column_map = column_map or {n: n for n in found}
    matched = [source for source in column_map if source in found]
    if not matched:
        raise ValueError(f"no CSV header matches the expected columns {list(column_map)}")
    width = max(found.values())
    fields = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
    places = headers.select("_path", *[F.array_position("_names", s).alias(f"_at{i}") for i, s in enumerate(matched)])
    parsed = records.join(F.broadcast(places), "_path").withColumn("_fields", F.array(*[fields[f"c{i}"] for i in range(width)]))
    return parsed.select("src_file", "line_no", *[
        F.when(F.col(f"_at{i}") > 0, F.nullif(F.try_element_at("_fields", F.col(f"_at{i}").cast("int")), F.lit("")))
         .alias(column_map[source]) for i, source in enumerate(matched)])
