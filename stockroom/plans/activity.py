"""Activity analytics over dispatches, shipments and users.

All are grouped aggregations: Spark aggregates each partition before the
shuffle, so a customer or supplier that holds a large share of the rows
(customer 2 is on a tenth of the dispatches) is reduced to one partial row per
task before it moves. Distinct counts are exact (two-level aggregation).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_time_text
from stockroom.functions.names import full_name
from stockroom.functions.sqltext import duck_full_name, duck_time
from stockroom.schema import STATUS_CLOSED, STATUS_OPEN, STATUS_REFUSED
from stockroom.sources.tables import State


def _lines_per_dispatch(product_dispatch: DataFrame) -> DataFrame:
    return (product_dispatch.groupBy("dispatch_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("product_amount").alias("units")))


def _user_names(users: DataFrame, key: str, out: str) -> DataFrame:
    return users.select(F.col("id").alias(key),
                        full_name(F.col("surname"), F.col("name"), F.col("patronymic")).alias(out))


def daily_dispatch_volume(state: State) -> DataFrame:
    """Dispatches, lines, units and distinct customers per UTC day of opening, all statuses."""
    d = (state.dispatch.select(F.col("id").alias("dispatch_id"), "customer_id",
                               F.to_date(parse_time_text("date")).alias("day"))
         .where(F.col("day").isNotNull()))
    per = d.join(_lines_per_dispatch(state.product_dispatch), "dispatch_id", "left")
    return (per.groupBy("day").agg(
        F.count(F.lit(1)).alias("dispatches"), F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")))


def daily_shipment_volume(state: State) -> DataFrame:
    """Shipments, distinct suppliers, lines and units received per UTC day."""
    s = (state.shipments.select(F.col("id").alias("shipment_id"), "supplier_id",
                                F.to_date(parse_time_text("date")).alias("day"))
         .where(F.col("day").isNotNull()))
    lines = (state.products_shipments.groupBy("shipment_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("product_amount").alias("units")))
    per = s.join(lines, "shipment_id", "left")
    return (per.groupBy("day").agg(
        F.count(F.lit(1)).alias("shipments"), F.countDistinct("supplier_id").alias("suppliers"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")))


def supplier_receipts(state: State) -> DataFrame:
    """Per supplier: shipments, lines, units, distinct products and first/last date text."""
    s = state.shipments
    heads = s.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("shipments"),
                                         F.min("date").alias("first_date"),
                                         F.max("date").alias("last_date"))
    lines = (state.products_shipments.join(
        s.select(F.col("id").alias("shipment_id"), "supplier_id"), "shipment_id", "inner")
        .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("lines"),
                                    F.sum("product_amount").alias("units"),
                                    F.countDistinct("product_id").alias("products")))
    out = (heads.join(lines, "supplier_id", "left")
           .join(_user_names(state.users, "supplier_id", "supplier_fio"), "supplier_id", "left"))
    return out.select("supplier_id", "supplier_fio", "shipments",
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                      F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                      "first_date", "last_date")


def top_customers_by_units(state: State, k: int = 20) -> DataFrame:
    """The k customers with most units in closed dispatches (ties by customer id).

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of
    k rows per task, so no global sort happens.
    """
    closed = state.dispatch.where(F.col("status_id") == STATUS_CLOSED).select(
        F.col("id").alias("dispatch_id"), "customer_id")
    per = closed.join(_lines_per_dispatch(state.product_dispatch), "dispatch_id", "left")
    agg = per.groupBy("customer_id").agg(F.count(F.lit(1)).alias("dispatches"),
                                         F.coalesce(F.sum("units"), F.lit(0)).cast("bigint")
                                         .alias("units"))
    top = agg.orderBy(F.col("units").desc(), F.col("customer_id").asc()).limit(k)
    # The window only sees the k rows kept by the limit.
    rank_window = Window.orderBy(F.col("units").desc(), F.col("customer_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(rank_window).cast("int"))
    return (ranked.join(_user_names(state.users, "customer_id", "customer_fio"), "customer_id", "left")
            .select("rank", "customer_id", "customer_fio", "dispatches", "units"))


def employee_workload(state: State) -> DataFrame:
    """Per employee: shipments received and distinct dispatches closed or refused."""
    ships = (state.shipments.where(F.col("employee_id").isNotNull())
             .groupBy("employee_id").agg(F.count(F.lit(1)).alias("shipments")))
    hist = (state.dispatch_history
            .where(F.col("status_id").isin(STATUS_CLOSED, STATUS_REFUSED) & F.col("employee_id").isNotNull())
            .groupBy("employee_id").agg(
                F.countDistinct(F.when(F.col("status_id") == STATUS_CLOSED, F.col("dispatch_id")))
                .alias("closed"),
                F.countDistinct(F.when(F.col("status_id") == STATUS_REFUSED, F.col("dispatch_id")))
                .alias("refused")))
    both = ships.join(hist, "employee_id", "full")
    users = state.users.select(F.col("id").alias("employee_id"), "access")
    return (both.join(users, "employee_id", "left")
            .select("employee_id", "access",
                    F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
                    F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
                    F.coalesce("refused", F.lit(0)).cast("bigint").alias("refused")))


def dispatch_status_summary(state: State) -> DataFrame:
    """Dispatches and distinct customers per status."""
    agg = state.dispatch.groupBy("status_id").agg(F.count(F.lit(1)).alias("dispatches"),
                                                  F.countDistinct("customer_id").alias("customers"))
    names = state.dispatch_status.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    return agg.join(names, "status_id", "left").select("status_id", "status_name", "dispatches", "customers")


def first_close_times(dispatch_history: DataFrame) -> DataFrame:
    """Earliest readable status-2 history time per dispatch (dispatch_id, closed_at)."""
    return (dispatch_history.where(F.col("status_id") == STATUS_CLOSED)
            .select("dispatch_id", parse_time_text("date").alias("t"))
            .groupBy("dispatch_id").agg(F.min("t").alias("closed_at"))
            .where(F.col("closed_at").isNotNull()))


def dispatch_lead_time(state: State) -> DataFrame:
    """Seconds from opening to the first close of each dispatch having both times."""
    d = state.dispatch.select(F.col("id").alias("dispatch_id"), "customer_id",
                              parse_time_text("date").alias("opened_at")).where(F.col("opened_at").isNotNull())
    out = d.join(first_close_times(state.dispatch_history), "dispatch_id", "inner")
    lead = F.expr("(unix_micros(closed_at) - unix_micros(opened_at)) div 1000000")
    return out.select("dispatch_id", "customer_id", "opened_at", "closed_at", lead.cast("bigint").alias("lead_seconds"))


def refusal_rate_by_customer(state: State) -> DataFrame:
    """Share of each customer's decided (closed or refused) dispatches that were refused."""
    decided = state.dispatch.where(F.col("status_id").isin(STATUS_CLOSED, STATUS_REFUSED))
    agg = decided.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("decided"),
        F.count(F.when(F.col("status_id") == STATUS_REFUSED, F.lit(1))).alias("refused"))
    return agg.withColumn("refusal_rate", F.col("refused") / F.col("decided"))


DEFAULT_AS_OF = dt.datetime(2025, 6, 1, 0, 0, 0)


def open_dispatch_aging(state: State, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole days each open dispatch has waited at ``as_of`` (UTC), with its lines and units."""
    as_of_us = int((as_of.replace(tzinfo=dt.timezone.utc)
                    - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)
    d = state.dispatch.where(F.col("status_id") == STATUS_OPEN).select(
        F.col("id").alias("dispatch_id"), "customer_id", parse_time_text("date").alias("opened_at"))
    per = d.join(_lines_per_dispatch(state.product_dispatch), "dispatch_id", "left")
    age = F.floor((F.lit(as_of_us) - F.unix_micros("opened_at")) / F.lit(86_400_000_000)).cast("int")
    return per.select("dispatch_id", "customer_id", "opened_at", age.alias("age_days"),
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


def users_by_role(state: State) -> DataFrame:
    """Active and deleted users and distinct logins per access value."""
    agg = state.users.groupBy("access").agg(
        F.count(F.when(~F.col("is_delete"), F.lit(1))).alias("active"),
        F.count(F.when(F.col("is_delete"), F.lit(1))).alias("deleted"),
        F.countDistinct("login").alias("logins"))
    roles = state.access_roles.select(F.col("id").alias("access"), F.col("name").alias("role_name"))
    return agg.join(roles, "access", "left").select("access", "role_name", "active", "deleted", "logins")


def customer_activity(state: State) -> DataFrame:
    """Per customer of dispatch: counts by status, units booked and closed, first and last date."""
    per = (state.dispatch.select(F.col("id").alias("dispatch_id"), "customer_id", "status_id", "date")
           .join(_lines_per_dispatch(state.product_dispatch), "dispatch_id", "left"))
    agg = per.groupBy("customer_id").agg(
        F.count(F.when(F.col("status_id") == STATUS_OPEN, F.lit(1))).alias("open"),
        F.count(F.when(F.col("status_id") == STATUS_CLOSED, F.lit(1))).alias("closed"),
        F.count(F.when(F.col("status_id") == STATUS_REFUSED, F.lit(1))).alias("refused"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("booked_units"),
        F.coalesce(F.sum(F.when(F.col("status_id") == STATUS_CLOSED, F.col("units"))), F.lit(0))
        .cast("bigint").alias("closed_units"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    users = state.users.select(F.col("id").alias("customer_id"), "is_delete")
    return agg.join(users, "customer_id", "left").select(
        "customer_id", "is_delete", "open", "closed", "refused", "booked_units", "closed_units",
        "first_date", "last_date")


DAILY_DISPATCH_VOLUME_SQL = f"""
with d as (select id, customer_id, cast({duck_time('date')} as date) as day from dispatch),
l as (select dispatch_id, count(*) as lines, sum(product_amount) as units from product_dispatch group by 1)
select day, count(*) as dispatches, count(distinct customer_id) as customers,
       coalesce(sum(lines), 0) as lines, coalesce(sum(units), 0) as units
from d left join l on l.dispatch_id = d.id where day is not null group by day
"""

DAILY_SHIPMENT_VOLUME_SQL = f"""
with s as (select id, supplier_id, cast({duck_time('date')} as date) as day from shipments),
l as (select shipment_id, count(*) as lines, sum(product_amount) as units from products_shipments group by 1)
select day, count(*) as shipments, count(distinct supplier_id) as suppliers,
       coalesce(sum(lines), 0) as lines, coalesce(sum(units), 0) as units
from s left join l on l.shipment_id = s.id where day is not null group by day
"""

SUPPLIER_RECEIPTS_SQL = f"""
with h as (select supplier_id, count(*) as shipments, min(date) as first_date, max(date) as last_date
           from shipments group by 1),
l as (select s.supplier_id, count(*) as lines, sum(ps.product_amount) as units,
             count(distinct ps.product_id) as products
      from products_shipments ps join shipments s on s.id = ps.shipment_id group by 1)
select h.supplier_id, {duck_full_name('u')} as supplier_fio, h.shipments,
       coalesce(l.lines, 0) as lines, coalesce(l.units, 0) as units, coalesce(l.products, 0) as products,
       h.first_date, h.last_date
from h left join l on l.supplier_id = h.supplier_id left join users u on u.id = h.supplier_id
"""

TOP_CUSTOMERS_BY_UNITS_SQL = f"""
with l as (select dispatch_id, sum(product_amount) as units from product_dispatch group by 1),
a as (select d.customer_id, count(*) as dispatches, coalesce(sum(l.units), 0) as units
      from dispatch d left join l on l.dispatch_id = d.id where d.status_id = 2 group by 1),
r as (select *, row_number() over (order by units desc, customer_id asc) as rank from a)
select cast(rank as integer) as rank, r.customer_id, {duck_full_name('u')} as customer_fio, r.dispatches, r.units
from r left join users u on u.id = r.customer_id where rank <= 20
"""

EMPLOYEE_WORKLOAD_SQL = """
with s as (select employee_id, count(*) as shipments from shipments where employee_id is not null group by 1),
h as (select employee_id,
             count(distinct case when status_id = 2 then dispatch_id end) as closed,
             count(distinct case when status_id = 3 then dispatch_id end) as refused
      from dispatch_history where status_id in (2, 3) and employee_id is not null group by 1),
e as (select coalesce(s.employee_id, h.employee_id) as employee_id, s.shipments, h.closed, h.refused
      from s full join h on s.employee_id = h.employee_id)
select e.employee_id, u.access, coalesce(e.shipments, 0) as shipments, coalesce(e.closed, 0) as closed,
       coalesce(e.refused, 0) as refused
from e left join users u on u.id = e.employee_id
"""

DISPATCH_STATUS_SUMMARY_SQL = """
select d.status_id, s.name as status_name, count(*) as dispatches, count(distinct d.customer_id) as customers
from dispatch d left join dispatch_status s on s.id = d.status_id group by d.status_id, s.name
"""

DISPATCH_LEAD_TIME_SQL = f"""
with c as (select dispatch_id, min({duck_time('date')}) as closed_at from dispatch_history
           where status_id = 2 group by 1),
o as (select id, customer_id, {duck_time('date')} as opened_at from dispatch)
select o.id as dispatch_id, o.customer_id, o.opened_at, c.closed_at,
       cast(trunc((epoch_us(c.closed_at) - epoch_us(o.opened_at)) / 1000000.0) as bigint) as lead_seconds
from o join c on c.dispatch_id = o.id where o.opened_at is not null and c.closed_at is not null
"""

REFUSAL_RATE_BY_CUSTOMER_SQL = """
select customer_id, count(*) as decided, count(*) filter (where status_id = 3) as refused,
       (count(*) filter (where status_id = 3))::double / count(*) as refusal_rate
from dispatch where status_id in (2, 3) group by customer_id
"""

OPEN_DISPATCH_AGING_SQL = f"""
with l as (select dispatch_id, count(*) as lines, sum(product_amount) as units from product_dispatch group by 1),
d as (select id, customer_id, {duck_time('date')} as opened_at from dispatch where status_id = 1)
select d.id as dispatch_id, d.customer_id, d.opened_at,
       cast(floor((epoch_us(timestamp '2025-06-01 00:00:00') - epoch_us(d.opened_at)) / 86400000000.0) as integer)
         as age_days,
       coalesce(l.lines, 0) as lines, coalesce(l.units, 0) as units
from d left join l on l.dispatch_id = d.id
"""

USERS_BY_ROLE_SQL = """
select u.access, r.name as role_name, count(*) filter (where not u.is_delete) as active,
       count(*) filter (where u.is_delete) as deleted, count(distinct u.login) as logins
from users u left join access_roles r on r.id = u.access group by u.access, r.name
"""

CUSTOMER_ACTIVITY_SQL = """
with l as (select dispatch_id, sum(product_amount) as units from product_dispatch group by 1),
a as (select d.customer_id,
             count(*) filter (where d.status_id = 1) as open,
             count(*) filter (where d.status_id = 2) as closed,
             count(*) filter (where d.status_id = 3) as refused,
             coalesce(sum(l.units), 0) as booked_units,
             coalesce(sum(case when d.status_id = 2 then l.units end), 0) as closed_units,
             min(d.date) as first_date, max(d.date) as last_date
      from dispatch d left join l on l.dispatch_id = d.id group by d.customer_id)
select a.customer_id, u.is_delete, a.open, a.closed, a.refused, a.booked_units, a.closed_units,
       a.first_date, a.last_date
from a left join users u on u.id = a.customer_id
"""
