"""The state after a log of documents of all kinds, judged in seq order.

``products_after`` gives the products alone; ``state_after`` also writes the records and
history rows that accepted documents leave. History rows of products carry the
stock and the catalogue entry as they stood right after their document.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.neighbours import neighbours
from stockroom.operators.prefix import running_sums
from stockroom.plans.apply.common import with_new_ids
from stockroom.plans.apply.ordered import JudgedLog
from stockroom.schema import DOCUMENT_KINDS, SHIPMENT_STATUS_ACCEPTED, STATUS_CLOSED, STATUS_OPEN, STATUS_REFUSED
from stockroom.sources.tables import State

_ENTRY = ("name", "description", "price")


def _accepted(log: JudgedLog, *kinds: str) -> DataFrame:
    return log.documents.where(F.col("reason").isNull() & F.col("kind").isin(*kinds))


def _moved_lines(log: JudgedLog) -> DataFrame:
    """Lines of accepted shipments and closes with the units they add to the stock."""
    units = F.when(F.col("kind") == "close", -F.col("amount")).otherwise(F.col("amount")).cast("bigint")
    return log.lines.withColumn("units", units).join(_accepted(log, "shipment", "close").select("seq"), "seq", "left_semi")


def _created(lines: DataFrame) -> DataFrame:
    """New products: the entry on the first accepted shipment line of each barcode that is not stored."""
    first = F.min_by(F.struct("seq", "line_no", *_ENTRY), F.struct("seq", "line_no"))
    return (lines.where("kind = 'shipment' and product_id is null").groupBy("barcode").agg(first.alias("first"))
            .select("barcode", "first.*"))


def products_after(state: State, log: JudgedLog) -> tuple[DataFrame, DataFrame]:
    """(stored products with their final values and ``touched``, new products without an id)."""
    lines = _moved_lines(log)
    moved = lines.groupBy("barcode").agg(F.sum("units").alias("units"))
    edited = _accepted(log, "edit").groupBy(F.col("product_id").alias("id")).agg(
        F.max_by(F.struct(*_ENTRY), "seq").alias("entry"))
    deleted = _accepted(log, "delete").select(F.col("product_id").alias("id"), F.lit(True).alias("deleted")).distinct()
    stored = state.products.join(moved, "barcode", "left").join(edited, "id", "left").join(deleted, "id", "left")
    own = {c: F.when(F.col("entry").isNotNull(), F.col("entry")[c]).otherwise(F.col(c)) for c in _ENTRY}
    final = own | {"amount": (F.col("amount") + F.coalesce("units", F.lit(0))).cast("int"),
                   "is_delete": F.col("is_delete") | F.coalesce("deleted", F.lit(False))}
    touched = F.greatest(*[F.col(c).isNotNull() for c in ("units", "entry", "deleted")])
    stored = stored.select(*[final.get(c, F.col(c)).alias(c) for c in state.products.columns], touched.alias("touched"))
    new = _created(lines).join(moved, "barcode").select(
        "seq", "line_no", "barcode", *_ENTRY, F.col("units").cast("int").alias("amount"), F.lit(False).alias("is_delete"))
    return stored, new


def product_changes(state: State, log: JudgedLog) -> DataFrame:
    """Products that the log added, or whose entry, stock or deletion it finally changed, with their final values."""
    stored, new = products_after(state, log)
    columns = ["barcode", "change", *_ENTRY[:2], "amount", "price", "is_delete"]
    compared = ("name", "description", "amount", "price", "is_delete")
    before = state.products.select("id", F.struct(*compared).alias("before"))
    changed = (stored.where("touched").join(before, "id").where(~F.struct(*compared).eqNullSafe(F.col("before")))
               .withColumn("change", F.lit("changed")))
    return changed.select(columns).union(new.withColumn("change", F.lit("added")).select(columns))


def _product_history(state: State, log: JudgedLog, product_ids: DataFrame) -> DataFrame:
    """One row per accepted line, edit and delete, with the product as it stood then."""
    lines = _moved_lines(log)
    barcodes = state.products.select(F.col("id").alias("product_id"), "barcode")
    marks = (_accepted(log, "edit", "delete").join(barcodes, "product_id")
             .select("seq", "kind", "barcode", F.lit(0).alias("line_no"), F.lit(0).cast("bigint").alias("units"),
                     F.when(F.col("kind") == "edit", F.struct(*_ENTRY)).alias("entry")))
    events = lines.select("seq", "kind", "barcode", "line_no", "units").unionByName(marks, allowMissingColumns=True)
    entries = neighbours(events, ["barcode"], ["seq", "line_no"], through={"entry": F.col("entry")})
    stocked = running_sums(entries, ["barcode"], ["seq", "line_no"], {"moved": F.col("units")})
    created = _created(lines).select("barcode", F.struct(*_ENTRY).alias("first_entry"), F.lit(0).alias("opening"))
    first = state.products.select("barcode", F.struct(*_ENTRY).alias("first_entry"), F.col("amount").alias("opening")).union(created)
    rows = stocked.join(first, "barcode").join(product_ids, "barcode")
    entry = F.coalesce("entry", "first_entry")
    return rows.select("product_id", entry["name"].alias("name"), entry["description"].alias("description"),
                       (F.col("opening") + F.col("moved")).cast("int").alias("amount"), entry["price"].alias("price"),
                       "barcode", (F.col("kind") == "delete").alias("is_delete"))


def state_after(state: State, log: JudgedLog, kinds: Collection[str] = DOCUMENT_KINDS) -> State:
    """The state that the accepted documents leave, with new records numbered after the stored ones.

    ``kinds`` are those of the log; tables that they cannot change stay as they are.
    """
    kinds, before = set(kinds), state
    product_ids = state.products.select("barcode", F.col("id").alias("product_id"))
    if kinds & {"shipment", "close", "edit", "delete"}:
        stored, new = products_after(state, log)
        products = stored.select(state.products.columns)
        if "shipment" in kinds:
            added = with_new_ids(new, state.products, ["seq", "line_no"], "id")
            products = products.unionByName(added.select(state.products.columns))
            product_ids = product_ids.union(added.select("barcode", "id"))
        state = state.with_tables(products=products).append("product_history", _product_history(before, log, product_ids))
    lines = log.lines.drop("product_id", "kind").join(product_ids, "barcode")
    if kinds & {"role", "user"}:
        state = _with_users(state, log)
    if "shipment" in kinds:
        state = _with_shipments(state, log, lines)
    if kinds & {"close", "refuse"}:
        state = _with_ended_dispatches(state, log)
    if "open" in kinds:
        state = _with_opened_dispatches(state, log, lines)
    return state


def _with_users(state: State, log: JudgedLog) -> State:
    roles = _accepted(log, "role").groupBy(F.col("user_id").alias("id")).agg(F.max_by("access", "seq").alias("new_access"))
    users = state.users.join(roles, "id", "left").withColumn("access", F.coalesce("new_access", "access"))
    registered = with_new_ids(_accepted(log, "user"), state.users, ["seq"], "id").withColumn("is_delete", F.lit(False))
    return state.with_tables(users=users.select(state.users.columns).unionByName(registered.select(state.users.columns)))


def _with_shipments(state: State, log: JudgedLog, lines: DataFrame) -> State:
    """One shipment per document; one line and one history row per product line."""
    received = with_new_ids(_accepted(log, "shipment"), state.shipments, ["seq"], "shipment_id").select(
        "seq", "shipment_id", F.col("partner_id").alias("supplier_id"), "employee_id",
        F.lit(SHIPMENT_STATUS_ACCEPTED).alias("status_id"), "date")
    lines = lines.select("seq", "product_id", F.col("amount").alias("product_amount")).join(received, "seq")
    return (state.append("shipments", received.withColumnRenamed("shipment_id", "id").drop("seq"))
            .append("products_shipments", lines.select("shipment_id", "product_id", "product_amount"))
            .append("shipment_history", lines.select(F.col("date").alias("datetime"), "supplier_id", "employee_id", "status_id",
                                                     "shipment_id")))


def _with_ended_dispatches(state: State, log: JudgedLog) -> State:
    """Closed and refused dispatches; a close leaves one history row per line, a refusal one row."""
    status = F.when(F.col("kind") == "close", F.lit(STATUS_CLOSED)).otherwise(F.lit(STATUS_REFUSED))
    ended = _accepted(log, "close", "refuse").where("kind = 'refuse' or has_lines").select(
        "seq", "kind", "date", "employee_id", status.alias("status_id"), F.col("partner_id").alias("customer_id"), "dispatch_id")
    changes = ended.select(F.col("dispatch_id").alias("id"), F.struct("status_id", "employee_id").alias("end"))
    now = {c: F.when(F.col("end").isNotNull(), F.col("end")[c]).otherwise(F.col(c)).alias(c) for c in ("status_id", "employee_id")}
    dispatch = state.dispatch.join(changes, "id", "left").select(*[now.get(c, F.col(c)) for c in state.dispatch.columns])
    history = ended.where("kind = 'refuse'").unionByName(log.lines.where("kind = 'close'").select("seq").join(ended, "seq"))
    return state.with_tables(dispatch=dispatch).append("dispatch_history", history.drop("seq", "kind"))


def _with_opened_dispatches(state: State, log: JudgedLog, lines: DataFrame) -> State:
    """One dispatch per document; one booked line and one history row per product line."""
    opened = with_new_ids(_accepted(log, "open").drop("dispatch_id", "employee_id"), state.dispatch, ["seq"], "dispatch_id").select(
        "seq", "dispatch_id", "date", F.lit(None).cast("bigint").alias("employee_id"), F.lit(STATUS_OPEN).alias("status_id"),
        "date_create", F.col("partner_id").alias("customer_id"))
    lines = lines.select("seq", "product_id", F.col("amount").alias("product_amount")).join(opened, "seq")
    return (state.append("dispatch", opened.withColumnRenamed("dispatch_id", "id").drop("seq"))
            .append("product_dispatch", lines.select("dispatch_id", "product_id", "product_amount"))
            .append("dispatch_history", lines.select("date", "employee_id", "status_id", "customer_id", "dispatch_id")))
