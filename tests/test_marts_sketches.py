import datetime as dt
import os
import tempfile

import pytest

from stockroom.plans import marts, sketches
from stockroom.sources.tables import load_state
from tests.oracle import assert_same, duck_rows

AT = dt.datetime(2025, 7, 1, 3, 4, 5)
AT_TEXT = "2025-07-01 03:04:05"


@pytest.mark.parametrize("name", ["dispatch_history_mart", "product_history_mart", "shipment_history_mart"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_mart_rows_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    rows = getattr(marts, name)(load_state(spark, folder), AT)
    assert_same(rows, folder, getattr(marts, name + "_sql")(AT_TEXT))


def test_marts_write_day_partitions_and_prune(spark, small):
    out = tempfile.mkdtemp(prefix="marts-")
    paths = marts.load_marts(load_state(spark, small), out, AT)
    marts.load_marts(load_state(spark, small), out, AT + dt.timedelta(days=1))
    days = {d for d in os.listdir(paths["product_history"]) if d.startswith("day=")}
    assert days == {"day=20250701", "day=20250702"}
    one_day = marts.history_scan(spark, paths["product_history"], AT, AT + dt.timedelta(hours=1))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    n = load_state(spark, small).product_history.count()
    assert one_day.count() == n
    assert spark.read.parquet(paths["product_history"]).count() == 2 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_distinct_customers_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.day.isoformat(): (r.customers_estimate, r.rows) for r in
           sketches.approx_daily_distinct_customers(load_state(spark, folder)).collect()}
    from stockroom.functions.sqltext import duck_time
    _, exact = duck_rows(folder, f"select cast({duck_time('date')} as date) as day, count(distinct customer_id), "
                                 f"count(*) from dispatch_history where {duck_time('date')} is not null group by 1")
    assert set(got) == {d for d, _, _ in exact}
    for day, distinct, rows in exact:
        est, n = got[day]
        assert n == rows and abs(est - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dispatch_size_quantiles_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sketches.approx_dispatch_size_quantiles(load_state(spark, folder)).collect()
    _, sizes = duck_rows(folder, "select sum(product_amount) from product_dispatch group by dispatch_id")
    sizes = sorted(s for (s,) in sizes)
    n = len(sizes)
    assert {r.quantile for r in got} == {0.5, 0.9, 0.99}
    for r in got:
        assert r.dispatches == n
        below = sum(1 for s in sizes if s < r.units) / n
        at_most = sum(1 for s in sizes if s <= r.units) / n
        assert below <= r.quantile + 0.01 and at_most >= r.quantile - 0.01


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_products_meet_support(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.product_id: r for r in sketches.approx_top_products(load_state(spark, folder)).collect()}
    _, counts = duck_rows(folder, "select product_id, count(*) from product_dispatch group by 1")
    n = sum(c for _, c in counts)
    for pid, c in counts:
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
        if pid in got:
            assert abs(got[pid].lines_estimate - c) <= 0.001 * n
            assert abs(got[pid].share_estimate - got[pid].lines_estimate / n) < 1e-12
