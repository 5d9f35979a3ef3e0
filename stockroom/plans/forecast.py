"""Product state rebuilt from history, and a demand forecast from closed dispatch lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.plans.stock import stock_movements
from stockroom.sources.tables import State


def product_state_from_history(snapshots: DataFrame) -> DataFrame:
    """Each product's latest name, price and stock, and whether it was ever deleted, from its timed snapshots.

    The latest snapshot has the largest recorded_at, then the largest snapshot_id. Nothing undoes a deletion,
    though snapshots after it say false, so one that says true decides.
    """
    latest = F.max_by(F.struct("name", "price", "amount"), F.struct("recorded_at", "snapshot_id"))
    return (snapshots.groupBy("product_id")
            .agg(latest.alias("s"), F.bool_or("is_delete").alias("is_delete"), F.max("recorded_at").alias("recorded_at"))
            .select("product_id", "s.name", "s.price", "s.amount", "is_delete", "recorded_at"))


PRODUCT_STATE_FROM_HISTORY_SQL = """
with latest as (select *, row_number() over (partition by product_id order by recorded_at desc, snapshot_id desc) as place,
                       bool_or(is_delete) over (partition by product_id) as deleted from product_snapshots)
select product_id, name, price, amount, deleted as is_delete, recorded_at from latest where place = 1
"""


def product_demand_forecast(state: State, horizon_days: int = 14, history_days: int = 56) -> DataFrame:
    """Units per product per day for the ``horizon_days`` after the last shipped day.

    Method: shipped units per product per UTC day (closed dispatch lines at
    their first close time); the level is the mean over the trailing
    ``history_days`` (days without shipments count as zero); a weekday factor
    is the product's share of those units on that weekday times 7 (1 when it
    has no units). forecast_units = level x factor. Everything is grouped per
    product, so the work grows with the number of products, not the days.
    """
    shipped = (stock_movements(state).where(F.col("kind") == "out")
               .groupBy("product_id", F.to_date("event_time").alias("day"))
               .agg((-F.sum("quantity")).cast("bigint").alias("units")))
    last_day = shipped.agg(F.max("day").alias("last_day"))
    recent = (shipped.withColumn("_k", F.lit(0)).join(F.broadcast(last_day.withColumn("_k", F.lit(0))), "_k")
              .withColumn("units", F.when(F.col("day") > F.date_sub("last_day", history_days), F.col("units"))
                          .otherwise(0)))  # products that last shipped earlier get a forecast of 0
    level = recent.groupBy("product_id", "last_day").agg((F.sum("units") / F.lit(float(history_days))).alias("level"),
                                                         F.sum("units").alias("total"))
    weekday = recent.groupBy("product_id", F.dayofweek("day").alias("dow")).agg(F.sum("units").alias("dow_units"))
    days = level.select("product_id", "last_day", "level", "total",
                        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days)))
                        .alias("day"))
    out = (days.withColumn("dow", F.dayofweek("day")).join(weekday, ["product_id", "dow"], "left")
           .withColumn("factor", F.when(F.col("total") > 0,
                                        7.0 * F.coalesce("dow_units", F.lit(0)) / F.col("total")).otherwise(1.0)))
    return out.select("product_id", "day", (F.col("level") * F.col("factor")).alias("forecast_units"))

