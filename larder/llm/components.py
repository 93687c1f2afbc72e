"""Connected components of a graph whose links are rows of a DataFrame.

Alternates two steps until nothing changes. Each links the neighbours of a
node to the smallest node among them: the first step those larger than the
node itself, the second those smaller. Both keep the components intact and
together need a number of rounds that grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.llm.words import stored


def _link_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` holds (a, b) with a > b; returns links of the same form."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    smallest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("_low"))
    joined = around.join(smallest, "a")
    if larger:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("_low").alias("b"))
                       .unionByName(smallest.select("a", F.col("_low").alias("b"))))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` has two columns (a, b) of one orderable type; direction,
    repeats, self-links and nulls are ignored. Returns (node, root), without
    nodes that are linked to nothing. An empty input gives an empty result.
    """
    links = (links.filter(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = stored(links, "links")
    before = _digest(links)
    while before[0]:
        links = stored(_link_to_smallest(_link_to_smallest(links, True), False), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
