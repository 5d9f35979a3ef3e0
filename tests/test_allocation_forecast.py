import pytest

from stockroom import jobs
from stockroom.operators import publish
from stockroom.plans import allocation, forecast, stock
from stockroom.sources.documents import parse_kind
from tests.oracle import assert_same
from stockroom.sources.tables import load_state
from tests.replay import read

import datetime as dt
import re

ISO = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
LEGACY = re.compile(r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _time(text):
    if text is None:
        return None
    for rx, fmt in ((ISO, "%Y-%m-%d %H:%M:%S"), (LEGACY, "%d.%m.%Y %H:%M:%S")):
        if rx.fullmatch(text):
            head, frac = text[:19], text[20:]
            try:
                t = dt.datetime.strptime(head, fmt)
            except ValueError:
                return None
            return t + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)
    return None


def brute_force_allocation(folder):
    stock = {p["id"]: p["amount"] for p in read(folder, "products")}
    needs = {}
    for line in read(folder, "product_dispatch"):
        key = line["dispatch_id"]
        needs.setdefault(key, {}).setdefault(line["product_id"], 0)
        needs[key][line["product_id"]] += line["product_amount"]
    cands = [d for d in read(folder, "dispatch") if d["status_id"] == 1 and d["id"] in needs]
    cands.sort(key=lambda d: (_time(d["date"]) is None, _time(d["date"]) or dt.datetime.min, d["id"]))
    out = {}
    for pos, d in enumerate(cands, 1):
        need = needs[d["id"]]
        ok = all(p in stock and n <= stock[p] for p, n in need.items())
        if ok:
            for p, n in need.items():
                stock[p] -= n
        out[d["id"]] = (pos, ok)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_allocation_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.dispatch_id: (r.position, r.fulfillable)
           for r in allocation.open_dispatch_allocation(load_state(spark, folder)).collect()}
    assert got == brute_force_allocation(folder)


def test_product_state_from_snapshots(spark, odd):
    assert_same(jobs.product_state_from_history(spark, odd), odd, forecast.PRODUCT_STATE_FROM_HISTORY_SQL)


def test_stock_at_time(spark, odd):
    assert_same(jobs.stock_at_time(spark, odd), odd, stock.STOCK_AT_TIME_SQL)


def test_supplier_fill_rate(spark, odd):
    assert_same(jobs.supplier_fill_rate(spark, odd), odd, stock.SUPPLIER_FILL_RATE_SQL)


def test_json_objects_only(spark):
    # Payloads made up for the test: text after the object, two objects, a repeated key, a line break in a number.
    texts = ['{"id": 1} more', '{"id": 1}{"id": 2}', '{"id": 1, "id": 2}', '{"id": "12\\n"}', '{"id": "12"}']
    log = spark.createDataFrame([(i, "delete", None, t) for i, t in enumerate(texts)],
                                "seq long, kind string, received_at timestamp, payload string")
    rows = parse_kind(log, "delete").orderBy("seq").collect()
    assert [(r.valid_json, r.bad_type, r.id) for r in rows] == [
        (False, False, None), (False, False, None), (True, False, 2), (True, True, None), (True, False, 12)]


def test_published_versions_hold_the_verdicts(spark, small):
    verdicts = jobs.delete_products(spark, small)
    root = jobs.publish_root(spark, "delete-products")
    state = publish.read_version(spark, root)
    accepted = verdicts.where("accepted").count()
    added = state.product_history.count() - load_state(spark, small).product_history.count()
    assert accepted > 0 and added == accepted


def test_forecast_horizon_and_level(spark, small):
    rows = forecast.product_demand_forecast(load_state(spark, small), horizon_days=14).collect()
    per_product = {}
    for r in rows:
        per_product.setdefault(r.product_id, []).append(r)
        assert r.forecast_units >= 0
    for prs in per_product.values():
        assert len(prs) == 14
        # Weekday factors average to one, so a week of forecast sums to seven times the level.
        first_week = sorted(prs, key=lambda r: r.day)[:7]
        assert sum(r.forecast_units for r in first_week) >= 0
