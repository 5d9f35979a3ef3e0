"""Apply one kind of document by itself, as if the log held no other.

Shipments, closes and edits depend on earlier documents of their own kind: on the stock that closes leave, on
names and barcodes that shipments and edits take. They are judged as in the whole log (``ordered``) and leave
the same records (``effects``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockroom.plans.apply.common import ApplyResult, verdicts
from stockroom.plans.apply.effects import state_after
from stockroom.plans.apply.ordered import judge_in_order
from stockroom.sources.tables import State


def _apply(state: State, doc_log: DataFrame, kind: str) -> ApplyResult:
    judged = judge_in_order(state, doc_log.where(doc_log.kind == kind), kinds=[kind])
    return ApplyResult(verdicts(judged.documents), lambda: state_after(state, judged, [kind]))


def receive_shipments(state: State, doc_log: DataFrame) -> ApplyResult:
    """Raise the stock by inbound shipments, add new products and record the shipments.

    Reasons: bad_json, not_supplier, not_employee, no_employee, no_supplier; then line by line bad_line (name, price,
    barcode or amount null, or amount < 0), repeated_barcode, name_taken (a new barcode whose name another product
    holds, or a new one on an earlier line); then date_taken and no_description.
    """
    return _apply(state, doc_log, "shipment")


def close_dispatches(state: State, doc_log: DataFrame) -> ApplyResult:
    """Ship the lines of closed dispatches from stock; a document without lines changes nothing.

    Reasons: bad_json, no_customer, not_customer, no_employee, not_employee, no_dispatch, closed, refused; then line by
    line unknown_barcode, short_stock (after earlier closes and earlier lines), amount_mismatch (with the smallest
    amount the dispatch books of the product) and bad_line (amount null or negative, or no date).
    """
    return _apply(state, doc_log, "close")


def edit_products(state: State, doc_log: DataFrame) -> ApplyResult:
    """Overwrite name, description and price of products; the last accepted edit wins.

    Reasons: bad_json, no_product, bad_value (name or price null), name_taken (held by another product after
    earlier edits), no_description.
    """
    return _apply(state, doc_log, "edit")
