"""Which open dispatches can current stock fill completely, first come first served.

Candidates are open dispatches with at least one booked line, taken in order
of opening time (unreadable dates after all others), then id. A dispatch is
fulfillable when every product it needs is stored and each need fits the
stock left by earlier fulfillable dispatches; it then consumes its needs, and
an unfulfillable one consumes nothing.

This is the same sequential all-or-nothing rule as closing dispatches, and it
is monotone, so it is decided in rounds with an upper and a lower bound on
the stock before each candidate (``operators.rounds.settle``); the stock used
by earlier candidates is a per-product running sum (``operators.prefix``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import parse_time_text
from stockroom.operators.prefix import positions, running_sums
from stockroom.operators.rounds import ACCEPTED, REJECTED, UNDECIDED, pinned, settle
from stockroom.schema import STATUS_OPEN
from stockroom.sources.tables import State


def open_dispatch_allocation(state: State) -> DataFrame:
    open_d = state.dispatch.where(F.col("status_id") == STATUS_OPEN).select(
        F.col("id").alias("dispatch_id"), "customer_id", parse_time_text("date").alias("opened_at"))
    needs = state.product_dispatch.groupBy("dispatch_id", "product_id").agg(
        F.sum("product_amount").cast("bigint").alias("need"))
    cands = open_d.join(needs.select("dispatch_id").distinct(), "dispatch_id", "left_semi")
    order = [F.col("opened_at").isNull(), F.col("opened_at"), F.col("dispatch_id")]
    placed = pinned(positions(cands, order, "position"))

    stock = state.products.select(F.col("id").alias("product_id"), F.col("amount").cast("bigint").alias("stock0"))
    lines = pinned(needs.join(placed.select("dispatch_id", "position"), "dispatch_id").join(stock, "product_id", "left"))
    unknown = lines.where(F.col("stock0").isNull()).select("dispatch_id").distinct()
    status = (placed.select("dispatch_id", "position")
              .join(unknown.withColumn("unknown", F.lit(True)), "dispatch_id", "left")
              .select("dispatch_id", "position",
                      F.when(F.col("unknown"), F.lit(REJECTED)).otherwise(F.lit(UNDECIDED)).alias("status")))
    known = lines.where(F.col("stock0").isNotNull())

    def step(cur: DataFrame) -> DataFrame:
        live = known.join(cur.where(F.col("status") != REJECTED).select("dispatch_id", "status"), "dispatch_id")
        weights = {"used_a": F.col("status") == ACCEPTED, "used_au": F.lit(True)}
        sums = {k: F.when(c, F.col("need")).otherwise(F.lit(0)) for k, c in weights.items()}
        ran = running_sums(live, ["product_id"], ["position"], sums)
        for k, c in weights.items():
            ran = ran.withColumn(k, F.col(k) - F.when(c, F.col("need")).otherwise(F.lit(0)))
        verdict = (ran.where(F.col("status") == UNDECIDED).groupBy("dispatch_id").agg(
            F.min(F.col("need") <= F.col("stock0") - F.col("used_au")).alias("fits_low"),
            F.max(F.col("need") > F.col("stock0") - F.col("used_a")).alias("over_high"))
            .select("dispatch_id", F.when(F.col("over_high"), F.lit(REJECTED))
                    .when(F.col("fits_low"), F.lit(ACCEPTED)).alias("new_status"))
            .where(F.col("new_status").isNotNull()))
        return (cur.join(verdict, "dispatch_id", "left").withColumn("status", F.coalesce("new_status", "status"))
                .drop("new_status"))

    settled = settle(status, step)
    return (placed.join(settled.select("dispatch_id", "status"), "dispatch_id")
            .select("dispatch_id", "customer_id", "position", (F.col("status") == ACCEPTED).alias("fulfillable")))
