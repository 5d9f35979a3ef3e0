"""Group open dispatches into picking waves, so that a picker passes each shelf once for several dispatches.

Dispatches are laid in an order in which neighbours share products, and that
order is cut into waves. A dispatch's place is given by its products from the most
to the least booked one, so those with the same common products come together, and
among them those that share the next one. Products booked so often that nearly
every wave needs them anyway say nothing about where a dispatch belongs and are
left out. Should this order ever need more shelf visits than the order of opening,
the latter is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_time_text
from stockroom.operators.prefix import positions
from stockroom.schema import STATUS_OPEN
from stockroom.session import materialize
from stockroom.sources.tables import State


def _cut(dispatches: DataFrame, booked: DataFrame, order: list, wave_size: int) -> tuple[DataFrame, int]:
    """Waves of dispatches in ``order`` with their number of products, and the shelf visits of all waves."""
    placed = positions(dispatches.select("dispatch_id", "products", *order), [*order, "dispatch_id"], "place")
    waved = materialize(placed.select("dispatch_id", "products", (F.floor((F.col("place") - 1) / wave_size) + 1).alias("wave")), "waves")
    visits = materialize(booked.join(waved, "dispatch_id").groupBy("wave").agg(
        F.count_distinct("product_id").alias("wave_products")), "wave-products")
    return waved.join(visits, "wave"), visits.agg(F.sum("wave_products")).first()[0] or 0


def picking_waves(state: State, wave_size: int = 20) -> DataFrame:
    """One row per open dispatch with booked products: its wave, its number of products and its wave's."""
    opened_at = parse_time_text("date")
    opened = state.dispatch.where(F.col("status_id") == STATUS_OPEN).select(
        F.col("id").alias("dispatch_id"), opened_at.isNull().alias("undated"), opened_at.alias("opened_at"))
    booked = materialize(state.product_dispatch.select("dispatch_id", "product_id").distinct().join(
        opened.select("dispatch_id"), "dispatch_id", "left_semi"), "booked-products")
    n = booked.select("dispatch_id").distinct().count()
    popular = booked.groupBy("product_id").agg(F.count("*").alias("dispatches"))
    telling = F.when(F.col("dispatches") * wave_size <= 2 * n, F.struct(-F.col("dispatches"), "product_id"))
    dispatches = materialize(booked.join(popular, "product_id").groupBy("dispatch_id").agg(
        F.count("*").alias("products"), F.sort_array(F.collect_list(telling)).alias("route")).join(opened, "dispatch_id"), "routes")
    near, visits = _cut(dispatches, booked, ["route"], wave_size)
    plain, plain_visits = _cut(dispatches, booked, ["undated", "opened_at"], wave_size)
    return (near if visits <= plain_visits else plain).select("dispatch_id", "wave", "products", "wave_products")
