"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

A fingerprint is a 64-bit majority vote over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. To find all
fingerprints within ``max_distance`` bits, each is cut into
``max_distance // 2 + 1`` segments. Two fingerprints that are close enough
differ by at most one bit in at least one segment, so it suffices to look
up, per segment, the value itself and each value that is one bit away, and
to compare the complete fingerprints of the rows found.

Work and shuffles follow the number of distinct fingerprints: exact copies
meet in one row first. Segments shared by more than ``dense`` fingerprints
are linked through common neighbours instead of pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.components import connected_components
from larder.llm.words import row_key, stored, to_bytes, valid_text

_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of one text: bit i is set if more than half the shingle hashes set it.

    Words are lower-cased in A-Z only; repeated shingles count each time. A
    text with fewer words than a shingle is one shingle; one without words,
    or null, has fingerprint zero.
    """
    words = to_bytes(text).lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams: Iterator = iter([words])
        total = 1
    else:
        grams = zip(*(words[i:] for i in range(shingle)))
        total = len(words) - shingle + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    votes = np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK):
        size = min(_BLOCK, total - start)
        hashes = np.fromiter((digest(join(g), seed) for _, g in zip(range(size), grams)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3, seed: int = 42) -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((simhash(t.as_py(), shingle, seed) for t in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])

    slim = docs.select(F.col(id_col).alias("id"), valid_text(F.col(text_col)).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, fingerprint bigint")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment; widths differ by at most one."""
    n = max_distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]


def _segment(fp: Column, first: int, width: int) -> Column:
    mask = (1 << width) - 1
    value = F.shiftrightunsigned(fp, first)
    return value if width == 64 else value.bitwiseAND(F.lit(mask).cast("bigint"))


def _index(prints: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """One row per fingerprint and segment: the segment's value."""
    keys = F.array(*[F.struct(F.lit(i).alias("seg"), _segment(F.col("fp"), lo, w).alias("value"))
                     for i, (lo, w) in enumerate(segments)])
    return prints.select("fp", F.explode(keys).alias("k")).select("k.seg", "k.value", "fp")


def _ball(index: DataFrame) -> DataFrame:
    """The index and, for each row, every value with one of its set bits cleared.

    Of two values one bit apart, exactly one reaches the other this way, so
    half a ball finds every pair.
    """
    cleared = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i)),
        lambda bit: F.col("value").bitwiseAND(bit) != 0)
    values = F.concat(F.array("value"), F.transform(cleared, lambda bit: F.col("value").bitwiseXOR(bit)))
    return index.select("seg", "fp", F.explode(values).alias("value"), F.col("value").alias("own"))


def _through_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints within the distance, without pairs.

    A fingerprint is ``near`` the values within half the distance and ``far``
    from those within the rest. Everything that meets at a value is within
    the distance of each near member there, so one near member serves as the
    link for all. Rows grow in proportion to the fingerprints.
    """
    near = max_distance // 2
    masks = [(sum(1 << b for b in bits), n <= near)
             for n in range(max_distance - near + 1) for bits in combinations(range(64), n)]
    flips = np.array([m for m, _ in masks], "<u8").view("<i8")
    is_near = np.array([n for _, n in masks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                fps = batch.column(0).slice(start, 256).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.bitwise_xor.outer(fps, flips).ravel()), pa.array(np.repeat(fps, len(flips))),
                     pa.array(np.tile(is_near, len(fps)))], ["value", "fp", "near"])

    met = prints.select("fp").mapInArrow(run, "value bigint, fp bigint, near boolean")
    hubs = met.filter("near").groupBy("value").agg(F.min("fp").alias("hub"))
    return met.join(hubs, "value").filter("fp != hub").select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct()


def close_links(prints: DataFrame, max_distance: int = 3, dense: int = 2000) -> DataFrame:
    """Links (a, b) that join every two fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct fingerprint (column ``fp``). Two
    close fingerprints are either linked directly or, where more than
    ``dense`` of them share a segment value, through others that are close.
    """
    index = _index(prints, _segments(max_distance))
    crowded = index.groupBy("seg", "value").count().filter(F.col("count") > dense).select("seg", "value")
    ball = _ball(index)
    packed = stored(ball.join(crowded, ["seg", "value"], "left_semi").select("fp").distinct(), "dense")
    other = index.withColumnRenamed("fp", "other")
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance
    once = (F.col("own") != F.col("value")) | (F.col("fp") < F.col("other"))
    if packed.isEmpty():
        sparse = other
    else:
        sparse = other.join(crowded, ["seg", "value"], "left_anti")
    direct = (ball.join(sparse, ["seg", "value"]).filter(close & once)
                  .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    return direct if packed.isEmpty() else direct.unionByName(_through_neighbours(packed, max_distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 3, dense: int = 2000) -> DataFrame:
    """Group rows whose fingerprints are linked by steps of ``max_distance`` bits or fewer.

    Returns (id, fingerprint, component_id) for every row; component_id is the
    smallest id reachable, the row's own included. Texts without words, null
    ones too, share fingerprint zero and are linked like any other. Repeated
    rows each stay. A null id is never a component's id unless all are null.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    firsts = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first_id")), "firsts")
    roots = connected_components(close_links(firsts.select("fp"), max_distance, dense))
    rooted = (firsts.join(roots, firsts.fp == roots.node, "left")
                    .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (prints.join(named.select(F.col("fp").alias("fingerprint"), "component_id"), "fingerprint")
                  .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that represent their near-duplicate group.

    The row with the smallest id of a group stays, once if it is repeated.
    Rows are told apart by id and text; null ids come last.
    """
    key = row_key(F.col(id_col), F.col(text_col)).alias("key")
    groups = stored(near_duplicates(docs.select(key, F.col(text_col).alias("text")), "key", "text", shingle, max_distance), "groups")
    chosen = groups.filter(F.col("key") == F.col("component_id")).select("key")
    kept = docs.select(key, F.struct("*").alias("doc")).join(chosen.distinct(), "key", "left_semi")
    repeated = chosen.groupBy("key").count().filter("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["key"])).select("doc.*")
