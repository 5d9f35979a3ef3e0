"""The product catalogue over time, from the timed snapshots of products.

Snapshots of one product may share an instant; the larger snapshot_id is the later one. Looking
back or ahead along a product's snapshots is left to ``operators.neighbours``, as one product has
a tenth of them. It gets only those at which something changed, found in slices of time before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.sqltext import duck_time
from stockroom.operators.neighbours import neighbours
from stockroom.operators.prefix import running_sums
from stockroom.plans.activity import first_close_times
from stockroom.plans.stock import _MOVEMENTS_SQL, stock_movements
from stockroom.schema import STATUS_CLOSED
from stockroom.session import discard, materialize
from stockroom.sources.tables import State

_ENTRY = ("name", "description", "price", "barcode")
#: Snapshots of a product in one slice of time, on average. It is small, as busy times have many more than others.
SLICE = 1_000


def _in_slices(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Each snapshot's product, time and ``columns``, with the slice of time it falls in.

    Products are dealt out whole, those with very many snapshots in slices of time, so no task gets all rows of one.
    """
    at = F.col("recorded_at").cast("double")
    large = (snapshots.groupBy("product_id").agg(F.count("*").alias("n"), F.min(at).alias("start"), F.max(at).alias("end"))
             .where(F.col("n") > 10 * SLICE).withColumn("width", F.greatest((F.col("end") - F.col("start")) * SLICE / F.col("n"), F.lit(1.0))))
    # At most one product for each 10 * SLICE rows is that large.
    return (snapshots.select("product_id", "recorded_at", *columns)
            .join(F.broadcast(large.where("product_id is not null").select("product_id", "start", "width")), "product_id", "left")
            .withColumn("slice", F.coalesce(F.floor((at - F.col("start")) / F.col("width")), F.lit(0))).drop("start", "width"))


def _entry_turns(snapshots: DataFrame) -> DataFrame:
    """A product's snapshots at which its entry changed, and a few more: the first of each slice.

    Copies of a snapshot come right after it with the same entry, so they are left out as well.
    """
    # With a number of partitions given, Spark doesn't merge them into larger ones, which might not fit into memory.
    n = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _in_slices(snapshots.withColumn("entry", F.struct(*_ENTRY)), "snapshot_id", "entry").repartition(n, "product_id", "slice")
    in_order = Window.partitionBy("product_id", "slice").orderBy("recorded_at", "snapshot_id")
    return (rows.withColumn("earlier", F.lag("entry").over(in_order)).where(~F.col("entry").eqNullSafe(F.col("earlier")))
            .select("snapshot_id", "recorded_at", "product_id", "entry.*"))


def product_versions(snapshots: DataFrame) -> DataFrame:
    """The periods in which a product's name, description, price and barcode stayed the same."""
    entry = F.struct(*_ENTRY)
    # Written first, as ordering the turns by range takes a look at them before.
    turns = materialize(_entry_turns(snapshots), "entry-turns")
    compared = neighbours(turns, ["product_id"], ["recorded_at", "snapshot_id"], before={"earlier": entry})
    discard(turns)
    starts = compared.where(~entry.eqNullSafe(F.col("earlier"))).drop("earlier")
    ended = neighbours(starts, ["product_id"], ["recorded_at", "snapshot_id"], after={"valid_to": F.col("recorded_at")})
    numbered = running_sums(ended, ["product_id"], ["recorded_at", "snapshot_id"], {"version": F.lit(1).cast("bigint")})
    return numbered.select("product_id", "version", "name", "description", "price", "barcode",
                           F.col("recorded_at").alias("valid_from"), "valid_to")


def invoice_dispatches(state: State, snapshots: DataFrame) -> DataFrame:
    """Each closed dispatch with its lines, units and total at the prices that held when it closed.

    Lines of products without a snapshot up to then are counted as unpriced and add nothing.
    """
    closed = (state.dispatch.where(F.col("status_id") == STATUS_CLOSED).select(F.col("id").alias("dispatch_id"), "customer_id")
              .join(first_close_times(state.dispatch_history), "dispatch_id"))
    # A product counts once per dispatch from here on.
    sold = (state.product_dispatch.groupBy("dispatch_id", "product_id")
            .agg(F.count("*").alias("lines"), F.sum("product_amount").alias("units"))
            .join(closed, "dispatch_id").withColumn("at", F.col("closed_at")))
    prices = snapshots.select("product_id", F.col("recorded_at").alias("at"), "snapshot_id", "price")
    # At the same instant snapshots come before sales, which have no snapshot_id.
    priced = neighbours(sold.unionByName(prices, allowMissingColumns=True), ["product_id"],
                        ["at", F.col("snapshot_id").asc_nulls_last(), "dispatch_id"],
                        through={"held": F.when(F.col("snapshot_id").isNotNull(), F.struct("price"))}).where("lines is not null")
    amount = F.col("units") * F.col("held.price").cast("bigint")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return priced.groupBy("dispatch_id", "customer_id", "closed_at").agg(
        total("lines").alias("lines"), total("units").alias("units"), total(amount).alias("total"),
        total(F.when(F.col("held.price").isNull(), F.col("lines"))).alias("unpriced_lines"))


def _stock_moments(snapshots: DataFrame) -> DataFrame:
    """A product's stock at each instant with a snapshot."""
    return snapshots.groupBy("product_id", "recorded_at").agg(F.max_by("amount", "snapshot_id").cast("bigint").alias("stock"))


def _stock_turns(snapshots: DataFrame) -> DataFrame:
    """A product's moments at which it ran out of stock or got some again, and a few more: the first of each slice."""
    rows = _in_slices(snapshots, "snapshot_id", "amount")
    in_order = Window.partitionBy("product_id", "slice").orderBy("recorded_at", "snapshot_id")
    last = ~F.lead("recorded_at").over(in_order).eqNullSafe(F.col("recorded_at")) | F.lead(F.lit(True)).over(in_order).isNull()
    stock = F.when(F.col("snapshot_id").isNotNull(), F.col("amount"))
    moments = (rows.withColumn("last", last).where("last").select("product_id", "slice", "recorded_at", (stock > 0).alias("in_stock"))
               .where("in_stock is not null"))
    before = F.lag("in_stock").over(Window.partitionBy("product_id", "slice").orderBy("recorded_at"))
    return (moments.withColumn("before", before).where("before is null or before <> in_stock")
            .select("product_id", "recorded_at", "in_stock"))


def stockout_periods(snapshots: DataFrame) -> DataFrame:
    """The unbroken periods in which a product's recorded stock was zero or less; an open one has no end."""
    in_stock = F.col("in_stock")
    # Written first, as ordering the turns by range takes a look at them before.
    turns = materialize(_stock_turns(snapshots), "stock-turns")
    seen = neighbours(turns, ["product_id"], ["recorded_at"], before={"earlier": in_stock},
                      after={"to_time": F.when(in_stock, F.col("recorded_at"))})
    discard(turns)
    return seen.where(~in_stock & F.coalesce("earlier", F.lit(True))).select(
        "product_id", F.col("recorded_at").alias("from_time"), "to_time")


def stock_discrepancy_periods(state: State, snapshots: DataFrame) -> DataFrame:
    """Periods between a product's snapshots in which its stock changed by other than its movements.

    The last period ends with the stored stock and has no to_time.
    """
    moments = _stock_moments(snapshots).withColumnRenamed("recorded_at", "at")
    moves = (stock_movements(state).groupBy("product_id", F.col("event_time").alias("at"))
             .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    # A movement at the instant of a snapshot belongs to the period that ends there.
    timeline = running_sums(moments.unionByName(moves, allowMissingColumns=True), ["product_id"],
                            ["at", F.col("stock").asc_nulls_first()], {"booked": F.coalesce("quantity", F.lit(0))},
                            {"all_booked": F.coalesce("quantity", F.lit(0))}).where("stock is not null")
    periods = neighbours(timeline, ["product_id"], ["at"], after={"next": F.struct("at", "stock", "booked")})
    ends = periods.join(state.products.select(F.col("id").alias("product_id"), F.col("amount").cast("bigint").alias("stored")), "product_id")
    return ends.select(
        "product_id", F.col("at").alias("from_time"), F.col("next.at").alias("to_time"),
        (F.coalesce("next.stock", "stored") - F.col("stock")).alias("recorded_change"),
        (F.coalesce("next.booked", "all_booked") - F.col("booked")).alias("booked_change")).where("recorded_change <> booked_change")


PRODUCT_VERSIONS_SQL = """
with s as (select distinct on (snapshot_id) * from product_snapshots),
c as (select *, row(name, description, price, barcode) as entry,
             lag(row(name, description, price, barcode)) over w as earlier
      from s window w as (partition by product_id order by recorded_at, snapshot_id)),
v as (select * from c where earlier is null or entry is distinct from earlier)
select product_id, row_number() over w as version, name, description, price, barcode, recorded_at as valid_from,
       lead(recorded_at) over w as valid_to
from v window w as (partition by product_id order by recorded_at, snapshot_id)
"""

INVOICE_DISPATCHES_SQL = f"""
with c as (select dispatch_id, min({duck_time('date')}) as closed_at from dispatch_history where status_id = 2 group by 1),
l as (select pd.*, d.customer_id, c.closed_at from product_dispatch pd join dispatch d on d.id = pd.dispatch_id and d.status_id = 2
      join c on c.dispatch_id = pd.dispatch_id where c.closed_at is not null),
s as (select product_id, recorded_at at time zone 'UTC' as t, arg_max(price, snapshot_id) as price from product_snapshots group by 1, 2)
select l.dispatch_id, l.customer_id, l.closed_at, count(*) as lines, cast(sum(l.product_amount) as bigint) as units,
       cast(coalesce(sum(cast(l.product_amount as bigint) * s.price), 0) as bigint) as total,
       count(*) filter (where s.price is null) as unpriced_lines
from l asof left join s on s.product_id = l.product_id and s.t <= l.closed_at group by 1, 2, 3
"""

_MOMENTS_SQL = """
k as (select product_id, recorded_at at time zone 'UTC' as t, cast(arg_max(amount, snapshot_id) as bigint) as stock
      from product_snapshots group by 1, 2)"""

STOCKOUT_PERIODS_SQL = f"""
with {_MOMENTS_SQL},
b as (select *, lag(stock) over (partition by product_id order by t) as earlier from k)
select product_id, t as from_time, (select min(t) from k where k.product_id = b.product_id and k.t > b.t and k.stock > 0) as to_time
from b where stock <= 0 and (earlier is null or earlier > 0)
"""

STOCK_DISCREPANCY_PERIODS_SQL = f"""
with {_MOVEMENTS_SQL}, {_MOMENTS_SQL},
p as (select k.product_id, k.t as from_time, lead(k.t) over w as to_time,
             coalesce(lead(k.stock) over w, products.amount) - k.stock as recorded_change
      from k join products on products.id = k.product_id window w as (partition by k.product_id order by k.t)),
b as (select p.*, cast(coalesce((select sum(quantity) from m where m.product_id = p.product_id and m.event_time > p.from_time
                                 and (p.to_time is null or m.event_time <= p.to_time)), 0) as bigint) as booked_change from p)
select * from b where recorded_change <> booked_change
"""
