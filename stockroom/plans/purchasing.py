"""Planning from what dispatches ship and book: purchase orders, and products to store side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_time_text
from stockroom.functions.sqltext import duck_time
from stockroom.plans.activity import first_close_times
from stockroom.schema import STATUS_CLOSED, STATUS_OPEN
from stockroom.sources.tables import State


def reorder_plan(state: State, as_of: dt.datetime, window_days: int = 90, horizon_days: int = 30) -> DataFrame:
    """Products whose unbooked stock will not last ``horizon_days`` at the rate of the last ``window_days``.

    order_units is what is missing; the supplier is the one of the latest shipment with the product. The need is rounded
    up in whole numbers.
    """
    start = as_of - dt.timedelta(days=window_days)
    recent = first_close_times(state.dispatch_history).where((F.col("closed_at") >= F.lit(start)) & (F.col("closed_at") < F.lit(as_of)))
    status = state.dispatch.select(F.col("id").alias("dispatch_id"), "status_id").where(F.col("status_id").isin(STATUS_OPEN, STATUS_CLOSED))
    status = status.join(recent, "dispatch_id", "left").where((F.col("status_id") == STATUS_OPEN) | F.col("closed_at").isNotNull())
    units = lambda status_id: F.coalesce(F.sum(F.when(F.col("status_id") == status_id, F.col("product_amount"))), F.lit(0))
    demand = state.product_dispatch.join(status, "dispatch_id").groupBy("product_id").agg(
        units(STATUS_CLOSED).alias("shipped"), units(STATUS_OPEN).alias("open_booked"))
    shipments = state.shipments.select(F.col("id").alias("shipment_id"), "supplier_id", parse_time_text("date").alias("at"))
    suppliers = (state.products_shipments.join(shipments, "shipment_id").groupBy("product_id")
                 .agg(F.max_by("supplier_id", F.struct("at", "shipment_id")).alias("supplier_id")))
    product = state.products.where("not is_delete").select(F.col("id").alias("product_id"), F.col("amount").cast("bigint").alias("amount"))
    plan = product.join(demand, "product_id", "left").fillna(0, ["shipped", "open_booked"]).withColumn(
        "available", F.col("amount") - F.col("open_booked"))
    over = F.col("shipped") * horizon_days
    needed = ((over + F.pmod(-over, F.lit(window_days))) / window_days).cast("bigint")
    return (plan.withColumn("order_units", needed - F.col("available")).where("order_units > 0")
            .join(suppliers, "product_id", "left").select("product_id", "supplier_id", "shipped", "available", "order_units"))


def frequent_product_sets(product_dispatch: DataFrame, least_share: tuple[int, int] = (1, 1000), least_count: int = 10) -> DataFrame:
    """Sets of two or more products that many dispatches book together.

    A set counts when at least ``least_count`` dispatches, and at least the share ``least_share`` (a fraction) of all, hold it
    whole. Spark's FP-growth grows sets only from frequent ones and deals the work by product, so no list of all pairs arises.
    """
    baskets = product_dispatch.groupBy("dispatch_id").agg(F.collect_set("product_id").alias("items"))
    n = product_dispatch.select("dispatch_id").distinct().count()
    least = max(least_count, -(-n * least_share[0] // least_share[1]))
    # Half a dispatch below the limit, so that rounding cannot lift it.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("dispatches"), (F.col("freq") / n).alias("share"))


REORDER_PLAN_SQL = f"""
with c as (select dispatch_id, min({duck_time('date')}) as t from dispatch_history where status_id = 2 group by 1),
d as (select pd.product_id, sum(case when d.status_id = 2 and c.t >= timestamp '2025-06-01' - interval 90 days
                                      and c.t < timestamp '2025-06-01' then pd.product_amount else 0 end) as shipped,
             sum(case when d.status_id = 1 then pd.product_amount else 0 end) as booked
      from product_dispatch pd join dispatch d on d.id = pd.dispatch_id left join c on c.dispatch_id = d.id group by 1),
s as (select ps.product_id, arg_max(s.supplier_id, row(coalesce({duck_time('s.date')}, timestamp '0001-01-01'), s.id)) as supplier_id
      from products_shipments ps join shipments s on s.id = ps.shipment_id group by 1),
p as (select p.id as product_id, s.supplier_id, cast(coalesce(d.shipped, 0) as bigint) as shipped,
             cast(p.amount - coalesce(d.booked, 0) as bigint) as available
      from products p left join d on d.product_id = p.id left join s on s.product_id = p.id where not p.is_delete)
select *, (shipped * 30 + 89) // 90 - available as order_units from p where (shipped * 30 + 89) // 90 > available
"""
