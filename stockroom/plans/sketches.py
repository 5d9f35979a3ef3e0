"""Cheap approximate summaries for dashboards.

* distinct customers per day: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, merged map-side, so each task ships one
  small sketch per day;
* dispatch size quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  merged across tasks, rank error 1/accuracy;
* heavy hitters: per-product line counts with map-side combining. The counts
  are exact, which meets any error allowance, and the shuffle carries at most
  one row per (task, product).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_time_text
from stockroom.sources.tables import State

QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_distinct_customers(state: State, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and exact row count per UTC day of dispatch history."""
    h = (state.dispatch_history.select("customer_id", F.to_date(parse_time_text("date")).alias("day"))
         .where(F.col("day").isNotNull()))
    return h.groupBy("day").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("rows"))


def approx_dispatch_size_quantiles(state: State, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of units per dispatch (rank error 1/accuracy)."""
    sizes = state.product_dispatch.groupBy("dispatch_id").agg(F.sum("product_amount").alias("size"))
    agg = sizes.agg(F.percentile_approx("size", list(QUANTILES), accuracy).alias("q"),
                    F.count(F.lit(1)).alias("dispatches"))
    return agg.select(F.posexplode("q").alias("i", "units"), "dispatches").select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("units").cast("bigint").alias("units"), "dispatches")


def approx_top_products(state: State, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all dispatch lines, with their line count and share."""
    counts = state.product_dispatch.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("n"))
    # One-row total beside each product count: an equi-join on a constant key.
    joined = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total.withColumn("_k", F.lit(0))), "_k")
    out = joined.where(F.col("lines") >= F.lit(support) * F.col("n"))
    return out.select("product_id", F.col("lines").cast("double").alias("lines_estimate"),
                      (F.col("lines") / F.col("n")).alias("share_estimate"))
