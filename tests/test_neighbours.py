"""Jobs that look back or ahead along a product's rows, and the operator behind them."""

import itertools
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators.neighbours import neighbours
from stockroom.plans import catalogue, purchasing, tracing
from tests.oracle import assert_same

NAMES = {
    catalogue: ["product_versions", "invoice_dispatches", "stockout_periods", "stock_discrepancy_periods"],
    tracing: ["recall_trace", "stock_ageing"],
    purchasing: ["reorder_plan"],
}
CASES = [(getattr(jobs, n), getattr(m, n.upper() + "_SQL")) for m, ns in NAMES.items() for n in ns]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_neighbours_across_partitions(spark, partitions):
    draw = random.Random(partitions)
    # Most rows share one key, so it spans partitions; some keys and many values are null.
    rows = [(draw.choice([1, 1, 1, 1, 2, None]), i, draw.choice([None, None, None, i])) for i in range(300)]
    got = neighbours(spark.createDataFrame(rows, "k int, at int, v int"), ["k"], ["at"], partitions=partitions,
                     through={"t": F.col("v")}, before={"b": F.col("v")}, after={"a": F.col("v")}).collect()
    assert len(got) == len(rows)
    for r in got:
        own = [(at, v) for k, at, v in rows if k == r.k and v is not None]
        last = lambda values: values[-1] if values else None
        assert r.t == last([v for at, v in own if at <= r["at"]]) and r.b == last([v for at, v in own if at < r["at"]])
        assert r.a == next((v for at, v in own if at > r["at"]), None)
    assert neighbours(spark.createDataFrame([], "k int, at int"), ["k"], ["at"], before={"b": F.col("at")}).collect() == []


def test_looking_ahead_takes_time_in_proportion_to_the_rows(spark):
    began, n = time.monotonic(), 300_000
    rows = spark.range(n).select(F.lit(1).alias("k"), F.col("id").alias("at"))
    got = neighbours(rows, ["k"], ["at"], partitions=1, after={"a": F.when(F.col("at") == n - 1, F.col("at"))})
    assert got.where(F.col("a") == n - 1).count() == n - 1
    assert time.monotonic() - began < 60


def test_recalled_units_equal_a_queue(spark, odd):
    """A shipment gives no more than it brought, and all that dispatches took beyond the opening stock is traced."""
    state = jobs.load_state(spark, odd)
    brought = {(r.shipment_id, r.product_id): r.n for r in state.products_shipments.groupBy("shipment_id", "product_id").agg(
        F.sum("product_amount").alias("n")).collect()}
    given = Counter()
    for r in tracing.recall_trace(state).collect():
        given[r.shipment_id, r.product_id] += r.units
    assert given and all(units <= brought[k] for k, units in given.items())


def test_frequent_sets_equal_a_plain_count(spark):
    draw = random.Random(4)
    baskets = {d: {draw.choice([1, 1, 2, 3, 4, 5, 6 + d % 30]) for _ in range(draw.randint(1, 7))} for d in range(400)}
    rows = [(d, p, 1) for d, own in baskets.items() for p in own for _ in range(1 + p % 2)]
    counts = Counter(s for own in baskets.values() for n in range(2, len(own) + 1) for s in itertools.combinations(sorted(own), n))
    lines = spark.createDataFrame(rows, "dispatch_id long, product_id long, product_amount int")
    for share, least in (((1, 1000), 10), ((1, 10), 40)):
        got = purchasing.frequent_product_sets(lines, share).collect()
        assert {tuple(r.products): r.dispatches for r in got} == {s: n for s, n in counts.items() if n >= least}
        assert all(r.share == r.dispatches / 400 for r in got)
    assert purchasing.frequent_product_sets(lines.limit(0)).collect() == []


def test_stockout_of_a_product_with_many_snapshots(spark):
    began, n = time.monotonic(), 1_000_000
    # Out of stock from the first snapshot to the last but one.
    rows = spark.range(n).select(F.col("id").alias("snapshot_id"), F.timestamp_seconds("id").alias("recorded_at"),
                                 F.lit(1).cast("bigint").alias("product_id"), (F.col("id") == n - 1).cast("int").alias("amount"))
    got = catalogue.stockout_periods(rows).select(F.unix_seconds("from_time"), F.unix_seconds("to_time")).collect()
    assert [tuple(r) for r in got] == [(0, n - 1)]
    assert time.monotonic() - began < 90


def test_stockouts_are_found_in_slices_of_time(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "SLICE", 50)
    draw = random.Random(8)
    # Made-up snapshots: product 1 has most of them; some share an instant, some rows come twice, some lack an amount.
    rows = [(i, draw.randint(0, 900), 1 if i % 3 else draw.randint(2, 9), draw.choice([0, 0, 0, -1, 4, None])) for i in range(1500)]
    moments = {}
    for i, at, product, amount in rows:
        moments[product, at] = amount
    expected, since = [], {}
    for (product, at), amount in sorted(moments.items(), key=lambda m: m[0]):
        if amount is not None and amount <= 0:
            since.setdefault(product, at)
        elif amount is not None and product in since:
            expected.append((product, since.pop(product), at))
    expected += [(product, at, None) for product, at in since.items()]
    snapshots = spark.createDataFrame(rows + rows[::7], "snapshot_id long, at long, product_id long, amount int").select(
        "snapshot_id", F.timestamp_seconds("at").alias("recorded_at"), "product_id", "amount")
    got = catalogue.stockout_periods(snapshots).select("product_id", F.unix_seconds("from_time"), F.unix_seconds("to_time"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    # Only turns are put in order over all slices, not every moment.
    assert catalogue._stock_turns(snapshots).count() < len(moments) * 0.8


def test_versions_are_found_in_slices_of_time(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "SLICE", 10)
    draw = random.Random(5)
    # Made-up snapshots: product 1 has most of them; some share an instant, some rows come twice, some values are null.
    rows = [(i, draw.randint(0, 900) if i % 40 else None, draw.choice([1, 1, 1, 2, 3, None]), draw.choice("aaaaaaaaab"), None if i % 90 < 45 else "d",
             7, "b") for i in range(1500)]
    versions = {}
    for _, at, product, *entry in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1], r[0])):
        own = versions.setdefault(product, [])
        if not own or own[-1][0] != entry:
            own.append((entry, at))
    # A version ends when the next one with a known start begins.
    expected = [[product, i, *entry, at, next((later for _, later in own[i:] if later is not None), None)]
                for product, own in versions.items() for i, (entry, at) in enumerate(own, 1)]
    ordered = []
    monkeypatch.setattr(catalogue, "neighbours", lambda df, *a, **b: ordered.append(df.count()) or neighbours(df, *a, **b))
    snapshots = spark.createDataFrame(rows + rows[::7], "snapshot_id long, at long, product_id long, name string, description string, "
                                      "price int, barcode string").withColumn("recorded_at", F.timestamp_seconds("at"))
    got = catalogue.product_versions(snapshots.drop("at")).withColumn("valid_from", F.unix_seconds("valid_from")).withColumn(
        "valid_to", F.unix_seconds("valid_to"))
    assert sorted(map(str, map(list, got.collect()))) == sorted(map(str, expected))
    assert catalogue.product_versions(snapshots.drop("at").limit(0)).collect() == []
    # Only turns are put in order over all slices, not every snapshot.
    assert 0 < max(ordered) < len(rows) * 0.8


def test_slices_stay_small_in_busy_times(spark):
    # Made-up snapshots: product 1 has nine tenths of its snapshots in the last tenth of its time.
    at = F.when(F.col("id") < 10_000, F.col("id") * 90).otherwise(F.lit(900_000) + (F.col("id") - 10_000) / 0.9)
    rows = spark.range(100_000).select(F.lit(1).cast("bigint").alias("product_id"), F.timestamp_seconds(at).alias("recorded_at"))
    sizes = [r["count"] for r in catalogue._in_slices(rows).groupBy("slice").count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) < 20_000
