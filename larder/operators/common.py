"""Small building blocks shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.session import scratch_path, shared_dir

# Largest dimension this library will collect to the driver or turn into a
# literal expression (categories, model names, split dates and the like).
SMALL_DIMENSION_ROWS = 10_000

# Most and fewest rows meant for one task when rows are dealt out by key.
ROWS_PER_PARTITION = 500_000
ROWS_WORTH_A_TASK = 20_000

# Bits of monotonically_increasing_id that hold the row's position within
# its partition; the partition index sits above them.
_ROW_BITS = 33


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> DataFrame:
    """Fail with a clear message when required columns are missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")
    return df


def with_optional_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add text columns that the input may lack, as nulls."""
    return df.withColumns({n: F.lit(None).cast("string") for n in names if n not in df.columns})


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when the DataFrame has no rows (one cheap ``isEmpty`` job)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows")
    return df


def collect_bounded(df: DataFrame, what: str, max_rows: int = SMALL_DIMENSION_ROWS) -> list:
    """Collect a small result, failing instead of pulling an unbounded one."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is first by ``order`` (ascending).

    Written as an aggregate (``min_by`` over a struct) rather than a window,
    so partial aggregation runs before the shuffle and a hot key does not
    land whole in one task.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    ordered = F.struct(*[F.col(c) for c in order])
    picked = F.min_by(F.struct(*[F.col(c) for c in keep]), ordered).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep])


def deal_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """The rows of a key in one partition, with as many partitions as ``rows`` ask for.

    Short tables use all cores; longer ones give more tasks, not longer ones.
    Count the rows where that is cheap, as in the table they were parsed from.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, math.ceil(rows / ROWS_WORTH_A_TASK)), math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(parts, *keys)


def first_valid_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], valid: Column,
                         keep: Sequence[str] | None = None, rows: int | None = None) -> DataFrame:
    """One row per key: the first row by ``order`` among rows where ``valid``.

    Rows are sorted by key to pick the first. With ``rows``, the length of
    ``df``, they are dealt out by key before that, so they are sorted once and
    a task's share does not grow with them. Without it they are sorted in the
    tasks that read them as well.

    Keys without a valid row are dropped. Validity is part of the aggregate
    rather than a filter in front of it: a filter on parsed columns would be
    pushed into the scan and parse every value a second time.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    ordered = F.struct(F.when(valid, F.lit(0)).otherwise(F.lit(1)).alias("_invalid"),
                       *[F.col(c) for c in order])
    picked = F.min_by(F.struct(*[F.col(c) for c in keep]), ordered).alias("_first")
    if rows is not None:
        df = deal_by(df, rows, *keys)
    return (df.groupBy(*keys).agg(picked, F.max(F.coalesce(valid, F.lit(False))).alias("_any_valid"))
              .filter(F.col("_any_valid"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep]))


def assign_dense_ids(df: DataFrame, id_col: str, start: Column | int) -> DataFrame:
    """Give every row a unique id ``start, start + 1, ...`` without gaps.

    The rows are kept in the shared folder first, with their partition and
    place in it, so a retried task reproduces the same ids. Per
    partition row counts (one row per partition) give each partition its
    offset; nothing passes through a single task.
    """
    tagged = keep_rows(df.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    base = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
                  .withColumn(id_col, (base.cast("long") + F.col("_off") + position).cast("long"))
                  .drop("_pid", "_mid", "_off"))


def next_id(df: DataFrame, id_col: str) -> int:
    """One more than the largest id, or 1 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return 1 if value is None else int(value) + 1


def reason_counts(parts: Sequence[DataFrame], reasons: Sequence[str]) -> DataFrame:
    """Sum (reason, rows) contributions, listing every reason even when 0.

    Each part is a long DataFrame of (reason string, rows bigint); negative
    contributions are allowed. Combining by union and aggregate avoids joins
    between one-row aggregates.
    """
    spark = parts[0].sparkSession
    zeros = spark.createDataFrame([(r, 0) for r in reasons], "reason string, rows bigint")
    union = zeros
    for p in parts:
        union = union.unionByName(p.select(F.col("reason"), F.col("rows").cast("long")))
    return union.groupBy("reason").agg(F.sum("rows").cast("long").alias("rows"))


def stack_counts(agg_row: DataFrame, mapping: dict[str, Column]) -> DataFrame:
    """Turn one aggregate into long (reason, rows) form via ``stack``."""
    names = list(mapping)
    wide = agg_row.agg(*[expr.cast("long").alias(f"c{i}") for i, expr in enumerate(mapping.values())])
    args = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {args}) as (reason, rows)")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder: later actions reuse the rows, and a
    lost executor does not send them back through the whole lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_rows(df: DataFrame) -> DataFrame:
    """Write the rows to the shared folder once, as Parquet, and read them from there.

    For tables as long as a feed: their columns take a small part of the room
    that ``materialize`` needs, and later steps read only those they use. Rows
    may come back in other partitions and another order.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
