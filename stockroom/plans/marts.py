"""Day-partitioned history marts for analysts.

Rows are the history reports, flattened (full names instead of name parts,
flags as text) and stamped with a load time ``dt`` (UTC, whole seconds) and
its day as ``yyyymmdd``. ``append_mart`` writes them partitioned by day and
sorted by ``dt`` inside each file, so Parquet row-group statistics on ``dt``
let readers skip data. ``history_scan`` turns a time range into a filter on
the partition column as well, so only the needed day folders are listed.

A load stamps one ``dt``, hence one day: repartitioning by day would move a
whole load into one task, so the write keeps the incoming partitioning and
each task writes its own file into the day folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import day_key
from stockroom.functions.names import full_name
from stockroom.plans.reports import dispatch_history_report, shipment_history_report
from stockroom.sources.tables import State


def load_time(now: dt.datetime | None = None) -> dt.datetime:
    """The current UTC time truncated to whole seconds (naive, as Spark shows UTC)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _stamp(df: DataFrame, at: dt.datetime) -> tuple[Column, Column]:
    ts = F.lit(at.replace(microsecond=0)).cast("timestamp")
    return ts.alias("dt"), day_key(ts).alias("day")


def dispatch_history_mart(state: State, at: dt.datetime) -> DataFrame:
    """Dispatch history report rows with full names, status name and the load stamp."""
    r = dispatch_history_report(state)
    dt_col, day_col = _stamp(r, at)
    emp = full_name(F.col("emp_surname"), F.col("emp_name"), F.col("emp_pat"),
                    present=F.col("emp_surname").isNotNull() | F.col("emp_name").isNotNull())
    cust = full_name(F.col("customer_surname"), F.col("customer_name"), F.col("customer_pat"),
                     present=F.col("customer_surname").isNotNull() | F.col("customer_name").isNotNull())
    return r.select(dt_col, "dispatch_id", "dispatch_date", "emp_id", emp.alias("emp_fio"), "status_id",
                    "status_name", "customer_id", cust.alias("customer_fio"), day_col)


def product_history_mart(state: State, at: dt.datetime) -> DataFrame:
    """Product history snapshots with description '' for null and is_delete as text."""
    h = state.product_history
    dt_col, day_col = _stamp(h, at)
    return h.select(dt_col, "product_id", "name", F.coalesce("description", F.lit("")).alias("description"),
                    "amount", "price", "barcode",
                    F.when(F.col("is_delete"), "true").otherwise("false").alias("is_delete"), day_col)


def shipment_history_mart(state: State, at: dt.datetime) -> DataFrame:
    """Shipment history report rows (n x n per shipment of n lines) with full names and the load stamp."""
    r = shipment_history_report(state)
    dt_col, day_col = _stamp(r, at)
    sup = full_name(F.col("supplier_surname"), F.col("supplier_name"), F.col("supplier_pat"))
    emp = full_name(F.col("employee_surname"), F.col("employee_name"), F.col("employee_pat"))
    return r.select(dt_col, F.col("id").alias("ship_id"), "supplier_id", sup.alias("supplier_fio"),
                    "employee_id", emp.alias("employee_fio"), "date", "product_barcode", "product_amount",
                    day_col)


def append_mart(rows: DataFrame, path: str) -> None:
    """Append mart rows to a table partitioned by day, sorted by dt within each file."""
    rows.sortWithinPartitions("dt").write.mode("append").partitionBy("day").parquet(path)


def history_scan(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Mart rows with ``start <= dt < end``, pruning day partitions as well as row groups."""
    lo = int(start.strftime("%Y%m%d"))
    hi = int(end.strftime("%Y%m%d"))
    df = spark.read.parquet(path)
    return df.where((F.col("day") >= lo) & (F.col("day") <= hi)
                    & (F.col("dt") >= F.lit(start)) & (F.col("dt") < F.lit(end)))


def load_marts(state: State, out_folder: str, at: dt.datetime | None = None) -> dict[str, str]:
    """Append all three marts under ``out_folder`` with one load stamp; returns mart name -> path."""
    stamp = load_time(at)
    marts = {"dispatch_history": dispatch_history_mart(state, stamp),
             "product_history": product_history_mart(state, stamp),
             "shipment_history": shipment_history_mart(state, stamp)}
    paths = {}
    for name, rows in marts.items():
        paths[name] = f"{out_folder.rstrip('/')}/{name}"
        append_mart(rows, paths[name])
    return paths


def _duck_stamp(at: str) -> str:
    return f"timestamp '{at}' as dt"


def _duck_day(at: str) -> str:
    return f"cast(strftime(timestamp '{at}', '%Y%m%d') as integer) as day"


def _duck_fio(alias: str) -> str:
    parts = f"[{alias}.surname, {alias}.name, {alias}.patronymic]"
    return (f"(case when {alias}.id is not null then "
            f"array_to_string(list_filter({parts}, lambda x: x is not null and x <> ''), ' ') end)")


def dispatch_history_mart_sql(at: str) -> str:
    """DuckDB rows of the dispatch history mart for a load stamp ``at`` ('YYYY-MM-DD HH:MM:SS')."""
    return f"""
select {_duck_stamp(at)}, h.dispatch_id, h.date as dispatch_date, h.employee_id as emp_id, {_duck_fio('e')} as emp_fio,
       h.status_id, s.name as status_name, h.customer_id, {_duck_fio('c')} as customer_fio, {_duck_day(at)}
from dispatch_history h left join users e on e.id = h.employee_id left join users c on c.id = h.customer_id
left join dispatch_status s on s.id = h.status_id
"""


def product_history_mart_sql(at: str) -> str:
    return f"""
select {_duck_stamp(at)}, product_id, name, coalesce(description, '') as description, amount, price, barcode,
       case when is_delete then 'true' else 'false' end as is_delete, {_duck_day(at)}
from product_history
"""


def shipment_history_mart_sql(at: str) -> str:
    return f"""
select {_duck_stamp(at)}, h.shipment_id as ship_id, h.supplier_id, {_duck_fio('su')} as supplier_fio, h.employee_id,
       {_duck_fio('e')} as employee_fio, h.datetime as date, p.barcode as product_barcode, ps.product_amount,
       {_duck_day(at)}
from shipment_history h join users su on su.id = h.supplier_id join users e on e.id = h.employee_id
join products_shipments ps on ps.shipment_id = h.shipment_id join products p on p.id = ps.product_id
"""
