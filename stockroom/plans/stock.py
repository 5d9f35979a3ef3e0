"""Stock analytics: valuation, reconciliation, ledgers and product classes.

Stock moves in with shipment lines (at the shipment's date) and out with the
lines of closed dispatches (at the dispatch's first close time in history).
Per-product running stock uses ``operators.prefix.running_sum`` so that the
hot product's movements are spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_time_text
from stockroom.functions.sqltext import duck_time
from stockroom.operators.prefix import running_sum, running_sums
from stockroom.plans.activity import first_close_times
from stockroom.schema import STATUS_CLOSED, STATUS_OPEN, STATUS_REFUSED
from stockroom.sources.tables import State


def inventory_valuation(state: State) -> DataFrame:
    """Products, units and value (amount x price, in 64-bit) per is_delete value."""
    return state.products.groupBy("is_delete").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.col("amount").cast("bigint") * F.col("price").cast("bigint")), F.lit(0))
        .alias("value"))


def low_stock_products(state: State, k: int = 100) -> DataFrame:
    """The k active products with least stock (ties by id); a per-task top-k then one merge."""
    top = (state.products.where(~F.col("is_delete"))
           .select(F.col("id").alias("product_id"), "barcode", "name", "amount")
           .orderBy(F.col("amount").asc(), F.col("product_id").asc()).limit(k))
    rank_window = Window.orderBy(F.col("amount").asc(), F.col("product_id").asc())
    return top.select(F.row_number().over(rank_window).cast("int").alias("rank"),
                      "product_id", "barcode", "name", "amount")


def negative_stock_products(state: State) -> DataFrame:
    """Products whose stored stock is below zero."""
    return state.products.where(F.col("amount") < 0).select(
        F.col("id").alias("product_id"), "barcode", "name", "amount", "is_delete")


def _closed_lines(state: State) -> DataFrame:
    closed = state.dispatch.where(F.col("status_id") == STATUS_CLOSED).select(F.col("id").alias("dispatch_id"))
    return state.product_dispatch.join(closed, "dispatch_id", "left_semi")


def stock_reconciliation(state: State) -> DataFrame:
    """Stored stock against receipts minus closed dispatch lines, per product."""
    received = state.products_shipments.groupBy("product_id").agg(
        F.sum("product_amount").alias("received"))
    shipped = _closed_lines(state).groupBy("product_id").agg(F.sum("product_amount").alias("shipped"))
    p = state.products.select(F.col("id").alias("product_id"), "barcode", "is_delete",
                              F.col("amount").cast("bigint").alias("amount"))
    out = p.join(received, "product_id", "left").join(shipped, "product_id", "left")
    rec = F.coalesce("received", F.lit(0)).cast("bigint")
    shp = F.coalesce("shipped", F.lit(0)).cast("bigint")
    return out.select("product_id", "barcode", "is_delete", "amount", rec.alias("received"),
                      shp.alias("shipped"), (F.col("amount") - (rec - shp)).alias("difference"))


def stock_movements(state: State) -> DataFrame:
    """Every timed stock movement of a stored product.

    product_id, event_time, kind ('in' / 'out'), ref_id (shipment or dispatch
    id), quantity (+ in, - out). Receipts are dated by their shipment; closed
    dispatch lines by the dispatch's first readable close time in history.
    """
    shipments = state.shipments.select(F.col("id").alias("shipment_id"),
                                       parse_time_text("date").alias("event_time"))
    ins = (state.products_shipments.join(shipments, "shipment_id", "inner")
           .where(F.col("event_time").isNotNull())
           .select("product_id", "event_time", F.lit("in").alias("kind"),
                   F.col("shipment_id").alias("ref_id"), F.col("product_amount").alias("quantity")))
    closes = first_close_times(state.dispatch_history).withColumnRenamed("closed_at", "event_time")
    outs = (_closed_lines(state).join(closes, "dispatch_id", "inner")
            .select("product_id", "event_time", F.lit("out").alias("kind"),
                    F.col("dispatch_id").alias("ref_id"), (-F.col("product_amount")).alias("quantity")))
    stored = state.products.select(F.col("id").alias("product_id"))
    return ins.unionByName(outs).join(stored, "product_id", "left_semi")


def running_stock_ledger(state: State) -> DataFrame:
    """Per product, every movement in time order with the running stock after it (from zero)."""
    moves = stock_movements(state)
    order = [F.col("event_time"), F.when(F.col("kind") == "in", 0).otherwise(1), F.col("ref_id"),
             F.col("quantity")]
    ledger = running_sum(moves, ["product_id"], order, F.col("quantity").cast("bigint"), "stock_after")
    return ledger.select("product_id", "event_time", "kind", "ref_id",
                         F.col("quantity").cast("int").alias("quantity"), "stock_after")


def stock_at_time(state: State, at: dt.datetime) -> DataFrame:
    """Each stored product's stock after all movements up to and including ``at`` (UTC), and the last of them."""
    moves = (stock_movements(state).where(F.col("event_time") <= F.lit(at)).groupBy("product_id")
             .agg(F.sum("quantity").alias("stock"), F.max("event_time").alias("last_movement")))
    return (state.products.select(F.col("id").alias("product_id"), "barcode").join(moves, "product_id", "left")
            .select("product_id", "barcode", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"), "last_movement"))


def supplier_fill_rate(state: State) -> DataFrame:
    """Per supplier: units booked of the products it delivered, and how many of them closed dispatches shipped.

    A product that several suppliers delivered counts in full for each. Bookings are summed per product
    before they meet the suppliers, so a popular product is one row.
    """
    delivered = (state.products_shipments.join(state.shipments.select(F.col("id").alias("shipment_id"), "supplier_id"),
                                               "shipment_id").select("supplier_id", "product_id").distinct())
    status = state.dispatch.select(F.col("id").alias("dispatch_id"), "status_id")
    booked = (state.product_dispatch.join(status, "dispatch_id").groupBy("product_id").agg(
        F.sum("product_amount").alias("booked"),
        F.sum(F.when(F.col("status_id") == 2, F.col("product_amount"))).alias("shipped")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (delivered.join(booked, "product_id", "left").groupBy("supplier_id")
            .agg(F.count("*").alias("products"), total("booked").alias("booked_units"),
                 total("shipped").alias("shipped_units"))
            .withColumn("fill_rate", F.try_divide(F.col("shipped_units").cast("double"), F.col("booked_units"))))


def daily_stock_levels(state: State) -> DataFrame:
    """End-of-day stock per product on each UTC day it moved.

    Movements are first reduced to one row per (product, day); the running sum
    then runs over those day rows only.
    """
    moves = stock_movements(state).withColumn("day", F.to_date("event_time"))
    daily = moves.groupBy("product_id", "day").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "in", F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("received"),
        F.coalesce(F.sum(F.when(F.col("kind") == "out", -F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("shipped"))
    levels = running_sum(daily, ["product_id"], [F.col("day")], F.col("received") - F.col("shipped"),
                         "closing_stock")
    return levels.select("product_id", "day", "received", "shipped", "closing_stock")


def monthly_stock_flow(state: State) -> DataFrame:
    """Units received and shipped per calendar month (first day as a date), and the net."""
    moves = stock_movements_unfiltered(state).withColumn("month", F.trunc(F.to_date("event_time"), "month"))
    agg = moves.groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "in", F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("received"),
        F.coalesce(F.sum(F.when(F.col("kind") == "out", -F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("shipped"))
    return agg.select("month", "received", "shipped", (F.col("received") - F.col("shipped")).alias("net"))


def stock_movements_unfiltered(state: State) -> DataFrame:
    """Timed movements including lines of products that are not stored."""
    shipments = state.shipments.select(F.col("id").alias("shipment_id"),
                                       parse_time_text("date").alias("event_time"))
    ins = (state.products_shipments.join(shipments, "shipment_id", "inner")
           .where(F.col("event_time").isNotNull())
           .select("event_time", F.lit("in").alias("kind"), F.col("product_amount").alias("quantity")))
    closes = first_close_times(state.dispatch_history).withColumnRenamed("closed_at", "event_time")
    outs = (_closed_lines(state).join(closes, "dispatch_id", "inner")
            .select("event_time", F.lit("out").alias("kind"), (-F.col("product_amount")).alias("quantity")))
    return ins.unionByName(outs)


def abc_product_classes(state: State) -> DataFrame:
    """Class A/B/C of each product by its cumulative share of shipped (closed) units.

    The cumulative share needs a global order; ``running_sum`` computes it over
    range partitions instead of one task.
    """
    units = (_closed_lines(state).groupBy("product_id")
             .agg(F.sum("product_amount").cast("bigint").alias("units"))
             .where(F.col("units") > 0)
             .join(state.products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    order = [F.col("units").desc(), F.col("product_id").asc()]
    out = running_sums(units, [], order,
                       {"rank": F.lit(1).cast("bigint"), "cum_units": F.col("units")},
                       totals={"total_units": F.col("units")})
    share = (F.col("cum_units") / F.col("total_units")).cast("double")
    return out.select("product_id", "units", "rank", share.alias("cum_share"),
                      F.when(share <= 0.8, "A").when(share <= 0.95, "B").otherwise("C").alias("class"))


def open_demand_vs_stock(state: State) -> DataFrame:
    """Stored products whose open dispatches book more units than their stock."""
    open_ids = state.dispatch.where(F.col("status_id") == STATUS_OPEN).select(F.col("id").alias("dispatch_id"))
    lines = state.product_dispatch.join(open_ids, "dispatch_id", "left_semi")
    agg = lines.groupBy("product_id").agg(F.sum("product_amount").cast("bigint").alias("open_booked"),
                                          F.countDistinct("dispatch_id").alias("open_dispatches"))
    p = state.products.select(F.col("id").alias("product_id"), "barcode",
                              F.col("amount").cast("bigint").alias("amount"))
    out = p.join(agg, "product_id", "inner").where(F.col("open_booked") > F.col("amount"))
    return out.select("product_id", "barcode", "amount", "open_booked", "open_dispatches",
                      (F.col("open_booked") - F.col("amount")).alias("shortfall"))


def deleted_products_in_open_dispatches(state: State) -> DataFrame:
    """Open dispatch lines booking soft-deleted products (repeated lines repeat)."""
    d = state.dispatch.where(F.col("status_id") == STATUS_OPEN).select(F.col("id").alias("dispatch_id"),
                                                                        "customer_id")
    p = state.products.where(F.col("is_delete")).select(F.col("id").alias("product_id"), "barcode")
    return (state.product_dispatch.join(d, "dispatch_id", "inner").join(p, "product_id", "inner")
            .select("dispatch_id", "customer_id", "product_id", "barcode", "product_amount"))


def refused_units_by_product(state: State) -> DataFrame:
    """Units and dispatches lost to refusals per product, beside all its booked units."""
    d = state.dispatch.select(F.col("id").alias("dispatch_id"), "status_id")
    lines = state.product_dispatch.join(d, "dispatch_id", "inner")
    agg = lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("status_id") == STATUS_REFUSED, F.col("product_amount"))).cast("bigint")
        .alias("refused_units"),
        F.countDistinct(F.when(F.col("status_id") == STATUS_REFUSED, F.col("dispatch_id")))
        .alias("refused_dispatches"),
        F.sum("product_amount").cast("bigint").alias("booked_units"))
    agg = agg.where(F.col("refused_dispatches") > 0)
    p = state.products.select(F.col("id").alias("product_id"), "barcode")
    return agg.join(p, "product_id", "left").select("product_id", "barcode", "refused_units",
                                                    "refused_dispatches", "booked_units")


def product_price_changes(state: State) -> DataFrame:
    """Products whose history holds more than one price or more than one name."""
    agg = state.product_history.groupBy("product_id").agg(
        F.countDistinct("price").alias("prices"), F.countDistinct("name").alias("names"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return agg.where((F.col("prices") > 1) | (F.col("names") > 1))


INVENTORY_VALUATION_SQL = """
select is_delete, count(*) as products, coalesce(sum(amount::bigint), 0) as units,
       coalesce(sum(amount::bigint * price::bigint), 0) as value
from products group by is_delete
"""

LOW_STOCK_PRODUCTS_SQL = """
select cast(row_number() over (order by amount, id) as integer) as rank, id as product_id, barcode, name, amount
from products where not is_delete order by amount, id limit 100
"""

NEGATIVE_STOCK_PRODUCTS_SQL = """
select id as product_id, barcode, name, amount, is_delete from products where amount < 0
"""

STOCK_RECONCILIATION_SQL = """
with r as (select product_id, sum(product_amount) as received from products_shipments group by 1),
s as (select pd.product_id, sum(pd.product_amount) as shipped from product_dispatch pd
      where pd.dispatch_id in (select id from dispatch where status_id = 2) group by 1)
select p.id as product_id, p.barcode, p.is_delete, p.amount::bigint as amount,
       coalesce(r.received, 0)::bigint as received, coalesce(s.shipped, 0)::bigint as shipped,
       p.amount - (coalesce(r.received, 0) - coalesce(s.shipped, 0)) as difference
from products p left join r on r.product_id = p.id left join s on s.product_id = p.id
"""

_MOVEMENTS_SQL = f"""
c as (select dispatch_id, min({duck_time('date')}) as t from dispatch_history where status_id = 2 group by 1),
m as (
  select ps.product_id, {duck_time('s.date')} as event_time, 'in' as kind, ps.shipment_id as ref_id,
         ps.product_amount as quantity
  from products_shipments ps join shipments s on s.id = ps.shipment_id
  union all
  select pd.product_id, c.t, 'out', pd.dispatch_id, -pd.product_amount
  from product_dispatch pd join dispatch d on d.id = pd.dispatch_id and d.status_id = 2
  join c on c.dispatch_id = pd.dispatch_id
)"""

RUNNING_STOCK_LEDGER_SQL = f"""
with {_MOVEMENTS_SQL}
select product_id, event_time, kind, ref_id, quantity,
       sum(quantity) over (partition by product_id order by event_time, case when kind = 'in' then 0 else 1 end,
                           ref_id, quantity rows between unbounded preceding and current row) as stock_after
from m where event_time is not null and product_id in (select id from products)
"""

STOCK_AT_TIME_SQL = f"""
with {_MOVEMENTS_SQL},
a as (select product_id, sum(quantity) as stock, max(event_time) as last_movement from m
      where event_time <= timestamp '2025-01-01 00:00:00' group by 1)
select p.id as product_id, p.barcode, cast(coalesce(a.stock, 0) as bigint) as stock, a.last_movement
from products p left join a on a.product_id = p.id
"""

SUPPLIER_FILL_RATE_SQL = """
with d as (select distinct s.supplier_id, ps.product_id from products_shipments ps join shipments s on s.id = ps.shipment_id)
select d.supplier_id, count(distinct d.product_id) as products,
       cast(coalesce(sum(b.product_amount), 0) as bigint) as booked_units,
       cast(coalesce(sum(case when b.status_id = 2 then b.product_amount end), 0) as bigint) as shipped_units,
       sum(case when b.status_id = 2 then b.product_amount else 0 end) / nullif(cast(sum(b.product_amount) as double), 0)
         as fill_rate
from d left join (select pd.product_id, pd.product_amount, x.status_id from product_dispatch pd
                  join dispatch x on x.id = pd.dispatch_id) b on b.product_id = d.product_id
group by 1
"""

DAILY_STOCK_LEVELS_SQL = f"""
with {_MOVEMENTS_SQL},
d as (select product_id, cast(event_time as date) as day,
             coalesce(sum(case when kind = 'in' then quantity end), 0) as received,
             coalesce(sum(case when kind = 'out' then -quantity end), 0) as shipped
      from m where event_time is not null and product_id in (select id from products) group by 1, 2)
select product_id, day, received, shipped,
       sum(received - shipped) over (partition by product_id order by day) as closing_stock
from d
"""

MONTHLY_STOCK_FLOW_SQL = f"""
with {_MOVEMENTS_SQL},
a as (select date_trunc('month', event_time)::date as month,
             coalesce(sum(case when kind = 'in' then quantity end), 0) as received,
             coalesce(sum(case when kind = 'out' then -quantity end), 0) as shipped
      from m where event_time is not null group by 1)
select month, received, shipped, received - shipped as net from a
"""

ABC_PRODUCT_CLASSES_SQL = """
with u as (select pd.product_id, sum(pd.product_amount) as units from product_dispatch pd
           join dispatch d on d.id = pd.dispatch_id and d.status_id = 2
           where pd.product_id in (select id from products) group by 1 having sum(pd.product_amount) > 0),
r as (select product_id, units, row_number() over (order by units desc, product_id) as rank,
             sum(units) over (order by units desc, product_id rows between unbounded preceding and current row)
               / sum(units) over () as cum_share from u)
select product_id, units, rank, cum_share,
       case when cum_share <= 0.8 then 'A' when cum_share <= 0.95 then 'B' else 'C' end as class
from r
"""

OPEN_DEMAND_VS_STOCK_SQL = """
with o as (select pd.product_id, sum(pd.product_amount) as open_booked, count(distinct pd.dispatch_id) as open_dispatches
           from product_dispatch pd join dispatch d on d.id = pd.dispatch_id and d.status_id = 1 group by 1)
select p.id as product_id, p.barcode, p.amount::bigint as amount, o.open_booked, o.open_dispatches,
       o.open_booked - p.amount as shortfall
from products p join o on o.product_id = p.id where o.open_booked > p.amount
"""

DELETED_PRODUCTS_IN_OPEN_DISPATCHES_SQL = """
select pd.dispatch_id, d.customer_id, pd.product_id, p.barcode, pd.product_amount
from product_dispatch pd join dispatch d on d.id = pd.dispatch_id and d.status_id = 1
join products p on p.id = pd.product_id and p.is_delete
"""

REFUSED_UNITS_BY_PRODUCT_SQL = """
with l as (select pd.product_id, pd.dispatch_id, pd.product_amount, d.status_id
           from product_dispatch pd join dispatch d on d.id = pd.dispatch_id),
a as (select product_id, sum(case when status_id = 3 then product_amount end) as refused_units,
             count(distinct case when status_id = 3 then dispatch_id end) as refused_dispatches,
             sum(product_amount) as booked_units
      from l group by 1)
select a.product_id, p.barcode, a.refused_units, a.refused_dispatches, a.booked_units
from a left join products p on p.id = a.product_id where a.refused_dispatches > 0
"""

PRODUCT_PRICE_CHANGES_SQL = """
select product_id, count(distinct price) as prices, count(distinct name) as names,
       min(price) as min_price, max(price) as max_price
from product_history group by product_id having count(distinct price) > 1 or count(distinct name) > 1
"""
