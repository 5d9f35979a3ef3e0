"""Runnable jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the store's tables as ``<table>.parquet``. These are the
entry points a scheduler or notebook calls; the logic lives in ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans import activity, allocation, catalogue, documents, forecast, marts, picking, purchasing, quality, reports
from stockroom.plans import pseudonyms, sketches, stock, tracing
from stockroom.operators import publish
from stockroom.plans.apply import alone, effects, log, ordered, simple
from stockroom.plans.apply.common import ApplyResult
from stockroom.sources.tables import table_path
from stockroom.session import intermediate_tables, materialize
from stockroom.streaming import log_stream
from stockroom.sources import documents as document_log
from stockroom.sources.tables import read_doc_log
from stockroom.sources.tables import State, load_state

from collections.abc import Callable
import datetime as _dt
import hashlib
import uuid

# One day of seq: seq counts microseconds of submission time.
SEQ_DAY = 86_400_000_000
# Segment width of the resumable log apply: half a month of seq.
RESUME_SEGMENT_WIDTH = 16 * SEQ_DAY


def publish_root(spark: SparkSession, purpose: str) -> str:
    """Folder for published tables of one purpose, below the session's warehouse folder."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/stockroom/{purpose}"


def _published(spark: SparkSession, folder: str, purpose: str,
               job: Callable[[State, DataFrame], ApplyResult]) -> DataFrame:
    """Run an apply job and publish the state after it together with its verdicts as one version; return the verdicts."""
    root = publish_root(spark, purpose)
    version = f"{purpose}-{uuid.uuid4().hex}"
    with intermediate_tables():
        result = job(load_state(spark, folder), read_doc_log(spark, folder))
        publish.publish(result.state, root, version, extra={"verdicts": result.verdicts})
    return spark.read.parquet(*publish.version_paths(spark, root, version)["verdicts"])


#: Per mart, the stamp of this process's last load.
_last_load: dict[str, _dt.datetime] = {}


def _appended(spark: SparkSession, folder: str, mart: str,
              make: Callable[[State, _dt.datetime], DataFrame]) -> DataFrame:
    """Append one load of a history mart to its day-partitioned table; return the load's rows, read from there."""
    stamp = marts.load_time()
    if stamp <= _last_load.get(mart, _dt.datetime.min):  # a stamp tells loads apart
        stamp = _last_load[mart] + _dt.timedelta(seconds=1)
    _last_load[mart] = stamp
    path, rows = f"{publish_root(spark, 'marts')}/{mart}", make(load_state(spark, folder), stamp)
    marts.append_mart(rows, path)
    return marts.history_scan(spark, path, stamp, stamp + _dt.timedelta(seconds=1)).select(rows.columns)


# Defaults for the parameterised lookups: the store's built-in admin login and
# its first dispatch id.
DEFAULT_LOGIN = "admin"
DEFAULT_DISPATCH_ID = 1


def user_info_by_login(spark: SparkSession, folder: str, login: str = DEFAULT_LOGIN) -> DataFrame:
    return reports.user_info_by_login(load_state(spark, folder), login)


def dispatches_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dispatches_report(load_state(spark, folder))


def dispatch_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dispatch_history_report(load_state(spark, folder))


def products_by_dispatch(spark: SparkSession, folder: str,
                         dispatch_id: int = DEFAULT_DISPATCH_ID) -> DataFrame:
    return reports.products_by_dispatch(load_state(spark, folder), dispatch_id)


def dispatch_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dispatch_lines_report(load_state(spark, folder))


def shipments_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipments_report(load_state(spark, folder))


def shipment_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipment_history_report(load_state(spark, folder))


def daily_dispatch_volume(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_dispatch_volume(load_state(spark, folder))


def daily_shipment_volume(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_shipment_volume(load_state(spark, folder))


def supplier_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.supplier_receipts(load_state(spark, folder))


def top_customers_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_customers_by_units(load_state(spark, folder))


def employee_workload(spark: SparkSession, folder: str) -> DataFrame:
    return activity.employee_workload(load_state(spark, folder))


def dispatch_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dispatch_status_summary(load_state(spark, folder))


def dispatch_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dispatch_lead_time(load_state(spark, folder))


def refusal_rate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return activity.refusal_rate_by_customer(load_state(spark, folder))


def open_dispatch_aging(spark: SparkSession, folder: str) -> DataFrame:
    return activity.open_dispatch_aging(load_state(spark, folder))


def users_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return activity.users_by_role(load_state(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.customer_activity(load_state(spark, folder))


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return stock.inventory_valuation(load_state(spark, folder))


def low_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    return stock.low_stock_products(load_state(spark, folder))


def negative_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    return stock.negative_stock_products(load_state(spark, folder))


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_reconciliation(load_state(spark, folder))


def running_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return stock.running_stock_ledger(load_state(spark, folder))


def daily_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return stock.daily_stock_levels(load_state(spark, folder))


def monthly_stock_flow(spark: SparkSession, folder: str) -> DataFrame:
    return stock.monthly_stock_flow(load_state(spark, folder))


def abc_product_classes(spark: SparkSession, folder: str) -> DataFrame:
    return stock.abc_product_classes(load_state(spark, folder))


def open_demand_vs_stock(spark: SparkSession, folder: str) -> DataFrame:
    return stock.open_demand_vs_stock(load_state(spark, folder))


def deleted_products_in_open_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    return stock.deleted_products_in_open_dispatches(load_state(spark, folder))


def refused_units_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return stock.refused_units_by_product(load_state(spark, folder))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return stock.product_price_changes(load_state(spark, folder))


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_key_violations(load_state(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(load_state(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(load_state(spark, folder))


def duplicate_logins(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_logins(load_state(spark, folder))


def orphan_shipment_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_shipment_history(load_state(spark, folder))


def dispatch_status_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dispatch_status_consistency(load_state(spark, folder))


def partial_close_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partial_close_dispatches(load_state(spark, folder))


def close_customer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.close_customer_mismatch(load_state(spark, folder))


def date_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_text_profile(load_state(spark, folder))


def dedupe_documents(spark: SparkSession, folder: str) -> DataFrame:
    return document_log.dedupe_documents(read_doc_log(spark, folder))


def parse_document_headers(spark: SparkSession, folder: str) -> DataFrame:
    return document_log.parse_document_headers(read_doc_log(spark, folder))


def parse_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    return document_log.parse_document_lines(read_doc_log(spark, folder))


def quarantine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log into two tables, ``readable`` for the apply jobs and ``quarantined``; return the latter."""
    return document_log.write_quarantine(read_doc_log(spark, folder), f"{publish_root(spark, 'quarantine')}/{uuid.uuid4().hex}")


def late_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.late_documents(read_doc_log(spark, folder))


def document_barcode_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return documents.document_barcode_anomalies(read_doc_log(spark, folder), load_state(spark, folder).products)


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_distinct_customers(load_state(spark, folder))


def approx_dispatch_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_dispatch_size_quantiles(load_state(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(load_state(spark, folder))


def receive_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "receive-shipments", alone.receive_shipments)


def open_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "open-dispatches", simple.open_dispatches)


def close_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "close-dispatches", alone.close_dispatches)


def refuse_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "refuse-dispatches", simple.refuse_dispatches)


def edit_products(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "edit-products", alone.edit_products)


def delete_products(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "delete-products", simple.delete_products)


def change_user_roles(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "change-user-roles", simple.change_user_roles)


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "register-users", simple.register_users)


def dispatch_history_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _appended(spark, folder, "dispatch_history", marts.dispatch_history_mart)


def product_history_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _appended(spark, folder, "product_history", marts.product_history_mart)


def shipment_history_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _appended(spark, folder, "shipment_history", marts.shipment_history_mart)


def snapshot_state(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    version = version or _dt.datetime.now(_dt.timezone.utc).strftime("snapshot-%Y%m%dT%H%M%S")
    return publish.snapshot_state(load_state(spark, folder), publish_root(spark, "snapshots"), version)


def pseudonymise_state(spark: SparkSession, folder: str, secret: str = "change-me") -> DataFrame:
    """Publish a copy of the state without personal data as one version; return its users."""
    root, version = publish_root(spark, "pseudonymised"), f"pseudonymised-{uuid.uuid4().hex}"
    publish.publish(pseudonyms.pseudonymise_state(load_state(spark, folder), secret), root, version, full=True)
    return spark.read.parquet(*publish.version_paths(spark, root, version)["users"])


def document_verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    return log.document_verdict_summary(load_state(spark, folder), read_doc_log(spark, folder))


def product_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Products that the document log adds or finally changes, all kinds applied in seq order."""
    state = load_state(spark, folder)
    with intermediate_tables() as kept:
        judged = ordered.judge_in_order(state, read_doc_log(spark, folder))
        kept.append(materialize(effects.product_changes(state, judged), "product-changes"))
    return kept[0]


def apply_document_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or publish_root(spark, f"log-{uuid.uuid4().hex[:12]}")
    return log.apply_document_log(load_state(spark, folder), read_doc_log(spark, folder), root)


def resume_document_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the log in half-month segments under a root named after ``folder``; reruns resume."""
    root = root or publish_root(spark, "resume-" + hashlib.sha1(folder.encode()).hexdigest()[:12])
    return log.apply_document_log(load_state(spark, folder), read_doc_log(spark, folder), root,
                                  segment_width=RESUME_SEGMENT_WIDTH)


def stream_ingest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the log to completion and return the landed raw table."""
    root = publish_root(spark, f"ingest-{uuid.uuid4().hex[:12]}")
    log_stream.ingest_documents(spark, table_path(folder, "doc_log"), f"{root}/raw", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/raw").select("seq", "kind", "source", "received_at", "payload",
                                                    "received_day")


def stream_hourly_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = publish_root(spark, f"hourly-{uuid.uuid4().hex[:12]}")
    name = "hourly_counts_" + uuid.uuid4().hex[:8]
    log_stream.hourly_document_counts(spark, table_path(folder, "doc_log"), name, f"{root}/_checkpoint")
    return spark.table(name)


def stream_document_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log as a stream (one published version per micro-batch); returns all verdicts."""
    root = publish_root(spark, f"stream-{uuid.uuid4().hex[:12]}")
    log_stream.apply_stream(spark, load_state(spark, folder), table_path(folder, "doc_log"), root,
                            f"{root}/_checkpoint")
    return log_stream.stream_verdicts(spark, root)


def open_dispatch_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.open_dispatch_allocation(load_state(spark, folder))


def product_state_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.product_state_from_history(spark.read.parquet(table_path(folder, "product_snapshots")))


def stock_at_time(spark: SparkSession, folder: str, at: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Stock per product at an instant (UTC)."""
    return stock.stock_at_time(load_state(spark, folder), at.replace(tzinfo=at.tzinfo or _dt.timezone.utc))


def supplier_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    return stock.supplier_fill_rate(load_state(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.product_demand_forecast(load_state(spark, folder))


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "product_snapshots"))


def recall_trace(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.recall_trace(load_state(spark, folder))


def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.stock_ageing(load_state(spark, folder))


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.product_versions(read_snapshots(spark, folder))


def invoice_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.invoice_dispatches(load_state(spark, folder), read_snapshots(spark, folder))


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.stockout_periods(read_snapshots(spark, folder))


def stock_discrepancy_periods(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.stock_discrepancy_periods(load_state(spark, folder), read_snapshots(spark, folder))


def reorder_plan(spark: SparkSession, folder: str, as_of: _dt.datetime = _dt.datetime(2025, 6, 1)) -> DataFrame:
    """What to order as of an instant (UTC)."""
    return purchasing.reorder_plan(load_state(spark, folder), as_of.replace(tzinfo=as_of.tzinfo or _dt.timezone.utc))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return purchasing.frequent_product_sets(load_state(spark, folder).product_dispatch)


def picking_waves(spark: SparkSession, folder: str, wave_size: int = 20) -> DataFrame:
    """Waves of open dispatches that share products."""
    with intermediate_tables() as kept:
        kept.append(materialize(picking.picking_waves(load_state(spark, folder), wave_size), "picking-waves"))
    return kept[0]
