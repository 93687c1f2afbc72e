"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of documents in shuffled order, repeated as often as
its target needs. A document leaves its queue at a virtual finish time: the
words its source has served up to and with it, divided by the source's
target. Taking documents of all sources by finish time serves each source
in proportion to its target. As the targets add up to the budget, the mix
reaches it at time 1, where every source has had its target. A document being
served at that moment is taken if that brings its source nearer its target.

Running totals over the shuffled order are built from sums of ranges, so no
source has to fit into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from larder.llm.words import row_key, stored, word_count

_ROWS_PER_RANGE = 500
_MOST_RANGE_BITS = 16
_ORDER_BITS = 62


def _before(*order: str, by: tuple[str, ...] = ()) -> Window:
    return Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float, most_repeats: int) -> DataFrame:
    """Target per source (columns source, source_size) for a budget shared by weight.

    Sources in code point order take the weights in turn. A
    target stops at ``most_repeats`` times its source's size; the excess is
    shared by weight among the others. Think of filling all sources to a
    common level per unit of weight: those that are full at the final level
    get their limit. Returns source, source_size, source_rank and target.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy("source")) - 1
    weighted = (sizes.withColumn("source_rank", rank)
                     .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                        (F.col("source_rank") % len(weights) + 1).cast("int")))
                     .withColumn("limit", F.col("source_size") * most_repeats)
                     .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = ("full_at", "source_rank")
    levelled = (weighted.withColumn("budget", budget_share * F.sum("source_size").over(everything))
                        .withColumn("total_weight", F.sum("weight").over(everything))
                        .withColumn("filled", F.coalesce(F.sum("limit").over(_before(*order)), F.lit(0)))
                        .withColumn("gone", F.coalesce(F.sum("weight").over(_before(*order)), F.lit(0))))
    is_full = F.col("filled") + F.col("full_at") * (F.col("total_weight") - F.col("gone")) <= F.col("budget")
    marked = levelled.withColumn("full", is_full)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    sharing = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    share = F.col("weight") * left / F.nullif(sharing, F.lit(0))
    return marked.select("source", "source_size", "source_rank",
                         F.when(F.col("full"), F.col("limit").cast("double")).otherwise(share).alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             weights: tuple[int, ...] = (5, 2, 1), budget_share: float = 1.5, most_repeats: int = 2,
             seed: int = 17) -> DataFrame:
    """How many words the mix takes of every row of ``docs``.

    Returns id, size in words, source_size, target, taken, copies (the number
    of times the whole text is taken) and finish, the time at which the first
    copy is served, by which the rows are sorted. A source misses its target
    by at most half of its longest document. Null texts and texts without
    words have size 0 and take nothing. Rows without a source form a source,
    the last. The order depends on ids, sizes and ``seed`` alone, so reruns
    agree.
    """
    turn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - _ORDER_BITS)
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("~"))
    rows = stored(docs.select(F.col(id_col).alias("id"), source.alias("source"),
                              word_count(F.col(text_col)).alias("size"), turn.alias("turn")), "sizes")
    bits = min(_MOST_RANGE_BITS, max(0, math.ceil(math.log2(max(1, rows.count()) / _ROWS_PER_RANGE))))
    rows = rows.withColumn("stretch", F.shiftright("turn", _ORDER_BITS - bits))

    stretches = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    sources = source_targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, budget_share, most_repeats)
    served = F.coalesce(F.sum("words").over(_before("stretch", by=("source",))), F.lit(0))
    offsets = stretches.select("source", "stretch", served.alias("served")).join(sources, "source")
    within = Window.partitionBy("source", "stretch").orderBy("turn", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = stored(rows.join(offsets, ["source", "stretch"])
                        .withColumn("served", F.col("served") + F.sum("size").over(within))
                        .drop("stretch", "source"), "queues")

    # Half of a document's words before the target means that taking it ends nearer the target than leaving it.
    middle = F.col("served") - F.col("size") / 2
    taken = sum((F.when(copy * F.col("source_size") + middle <= F.col("target"), 1).otherwise(0)
                 for copy in range(most_repeats)), F.lit(0))
    return (queued.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0).cast("int"))
                  .withColumn("finish", F.when(F.col("copies") > 0, F.col("served") / F.col("target")))
                  .orderBy(F.asc_nulls_last("finish"), "source_rank", "served", "id")
                  .select(F.col("id").alias(id_col), "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                          (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        **policy) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    ``policy`` is passed to ``plan_mix``. Rows that share id and text are all
    taken as often as the one taken most. The order depends on texts too.
    """
    key = row_key(F.col(id_col), F.col(text_col)).alias("key")
    slim = docs.select(key, F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    plan = plan_mix(slim, "key", "source", "text", **policy).filter("copies > 0")
    copies = plan.groupBy("key").agg(F.max("copies").alias("copies"))
    whole = docs.select(key, F.struct("*").alias("doc"))
    return whole.join(copies, "key").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
