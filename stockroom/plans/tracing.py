"""Where units came from and went to, first in first out.

A product's receipts laid end to end, and its issues laid end to end, are two rulers over the
same queue of units. A shipment supplied a dispatch where their stretches overlap. The ends are
running sums, and sorting both kinds of stretches by their start puts every overlap at the start of
one of them, with the other found among the earlier rows (``operators.neighbours``), so a product with a
tenth of all lines is spread over many tasks and no receipt meets an issue that it does not supply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_time_text
from stockroom.functions.sqltext import duck_time
from stockroom.operators.neighbours import neighbours
from stockroom.operators.prefix import running_sums
from stockroom.plans.stock import _MOVEMENTS_SQL, stock_movements
from stockroom.sources.tables import State


def recall_trace(state: State) -> DataFrame:
    """Units of each shipment that each dispatch carried, per product.

    The stock that no receipt explains (stored stock less receipts plus issues) was there first. Issues beyond all
    receipts take nothing.
    """
    moves = (stock_movements(state).withColumn("units", F.abs("quantity").cast("bigint"))
             .where((F.col("kind") == "in") == (F.col("quantity") > 0)).where("quantity <> 0")
             .groupBy("product_id", "kind", "event_time", "ref_id").agg(F.sum("units").alias("units")))
    net = moves.groupBy("product_id").agg(F.sum(F.when(F.col("kind") == "in", F.col("units")).otherwise(-F.col("units"))).alias("net"))
    opening = (state.products.select(F.col("id").alias("product_id"), "amount").join(net, "product_id")
               .select("product_id", F.lit("in").alias("kind"), (F.col("amount") - F.col("net")).alias("units")).where("units > 0"))
    queue = running_sums(moves.unionByName(opening, allowMissingColumns=True), ["product_id", "kind"],
                         [F.col("event_time").asc_nulls_first(), "ref_id"], {"until": F.col("units")})
    queue = queue.withColumn("since", F.col("until") - F.col("units"))
    stretch = F.struct("ref_id", "until")
    met = neighbours(queue, ["product_id"], ["since", "kind"], through={
        "receipt": F.when(F.col("kind") == "in", stretch), "issue": F.when(F.col("kind") == "out", stretch)})
    units = F.least("receipt.until", "issue.until") - F.col("since")
    carried = met.where("receipt.ref_id is not null and issue is not null").select(
        F.col("receipt.ref_id").alias("shipment_id"), F.col("issue.ref_id").alias("dispatch_id"), "product_id",
        units.alias("units")).where("units > 0")
    return (carried.join(state.shipments.select(F.col("id").alias("shipment_id"), "supplier_id"), "shipment_id")
            .join(state.dispatch.select(F.col("id").alias("dispatch_id"), "customer_id"), "dispatch_id")
            .select("shipment_id", "dispatch_id", "product_id", "supplier_id", "customer_id", "units"))


def stock_ageing(state: State) -> DataFrame:
    """The deliveries that the units now in stock came from: the latest ones, until they cover the stock.

    Units that no receipt covers form one row without a shipment.
    """
    shipments = state.shipments.select(F.col("id").alias("shipment_id"), parse_time_text("date").alias("received_at"))
    stocked = state.products.where("amount > 0").select(
        F.col("id").alias("product_id"), F.col("amount").cast("bigint").alias("stock"), F.col("price").cast("bigint").alias("price"))
    received = (state.products_shipments.where("product_amount > 0").join(shipments.where("received_at is not null"), "shipment_id")
                .groupBy("product_id", "shipment_id", "received_at").agg(F.sum("product_amount").alias("brought")))
    ranked = running_sums(received.join(stocked, "product_id"), ["product_id"],
                          [F.col("received_at").desc(), F.col("shipment_id").desc()], {"later": F.col("brought")})
    taken = F.least("brought", F.col("stock") - F.col("later") + F.col("brought"))
    left = stocked.join(received.groupBy("product_id").agg(F.sum("brought").alias("total")), "product_id", "left").select(
        "product_id", F.lit(None).cast("bigint").alias("shipment_id"), F.lit(None).cast("timestamp").alias("received_at"),
        (F.col("stock") - F.coalesce("total", F.lit(0))).alias("units"), "price")
    rows = ranked.select("product_id", "shipment_id", "received_at", taken.alias("units"), "price").union(left)
    return rows.where("units > 0").select("product_id", "shipment_id", "received_at", "units",
                                          (F.col("units") * F.col("price")).alias("value"))


RECALL_TRACE_SQL = f"""
with {_MOVEMENTS_SQL},
g as (select product_id, kind, event_time, ref_id, sum(abs(quantity)) as units from m
      where event_time is not null and product_id in (select id from products)
        and ((kind = 'in' and quantity > 0) or (kind = 'out' and quantity < 0)) group by all
      union all
      select p.id, 'in', null, null, p.amount - sum(case when (kind = 'in') = (quantity > 0) then quantity else 0 end)
      from products p join m on m.product_id = p.id and event_time is not null group by p.id, p.amount),
q as (select *, sum(units) over (partition by product_id, kind order by event_time nulls first, ref_id) as until
      from g where units > 0)
select r.ref_id as shipment_id, i.ref_id as dispatch_id, r.product_id, s.supplier_id, d.customer_id,
       cast(least(r.until, i.until) - greatest(r.until - r.units, i.until - i.units) as bigint) as units
from q r join q i on r.product_id = i.product_id and r.kind = 'in' and i.kind = 'out'
                 and r.until - r.units < i.until and i.until - i.units < r.until
join shipments s on s.id = r.ref_id join dispatch d on d.id = i.ref_id
"""

STOCK_AGEING_SQL = f"""
with r as (select ps.product_id, ps.shipment_id, {duck_time('s.date')} as received_at, sum(ps.product_amount) as brought
           from products_shipments ps join shipments s on s.id = ps.shipment_id
           where ps.product_amount > 0 and {duck_time('s.date')} is not null group by all),
q as (select *, sum(brought) over (partition by product_id order by received_at desc, shipment_id desc) - brought as later from r),
u as (select p.id as product_id, q.shipment_id, q.received_at, least(q.brought, p.amount - q.later) as units, p.price
      from products p join q on q.product_id = p.id
      union all
      select p.id, null, null, p.amount - coalesce((select sum(brought) from r where r.product_id = p.id), 0), p.price from products p)
select product_id, shipment_id, received_at, cast(units as bigint) as units, cast(units * price as bigint) as value
from u where units > 0 and product_id in (select id from products where amount > 0)
"""
