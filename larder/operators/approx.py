"""Approximate statistics for dashboards at scale.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna style
summaries for quantiles) merge across partitions, so hot groups never
gather their raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps almost
# every estimate within 5% and all within 10%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def supplier_reach_approx(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier with deliveries: estimated distinct schools, exact deliveries."""
    per = deliveries.groupBy("supplier_id").agg(
        F.approx_count_distinct("school_id", DISTINCT_RSD).alias("school_count"),
        F.count(F.lit(1)).alias("delivery_count"))
    return (per.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
               .select("supplier_name", "school_count", "delivery_count"))


def daily_demand_quantiles(demand: DataFrame) -> DataFrame:
    """Per ingredient: row count and approximate median and 90th percentile."""
    q = F.percentile_approx("estimated_demand", [0.5, 0.9], QUANTILE_ACCURACY)
    return (demand.groupBy("ingredient_id")
                  .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
                  .select("ingredient_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def contract_amount_quantiles(clean_contracts: DataFrame) -> DataFrame:
    """Per category: row count and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("contract_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (clean_contracts.groupBy("category")
                           .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
                           .select("category", "rows",
                                   *[F.col("_q")[i].cast("decimal(15,2)").alias(n)
                                     for i, n in enumerate(("p50", "p90", "p99"))]))
