"""Hand-built logs that exercise documents depending on earlier documents of the same batch."""

import datetime as dt
import json
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from stockroom import jobs
from tests.replay import read, replay

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


def _folder(small, docs):
    """A copy of the small state with a log made up for the test."""
    work = tempfile.mkdtemp(prefix="scenario-")
    for name in ("access_roles", "dispatch_status", "users", "products", "shipments", "products_shipments",
                 "shipment_history", "dispatch", "product_dispatch", "dispatch_history", "product_history"):
        shutil.copy(f"{small}/{name}.parquet", f"{work}/{name}.parquet")
    rows = [{"seq": i + 1, "kind": k, "source": "test", "received_at": T0 + dt.timedelta(seconds=i),
             "payload": p if isinstance(p, str) else json.dumps(p)} for i, (k, p) in enumerate(docs)]
    rows.append(dict(rows[0]))
    table = pa.Table.from_pylist(rows, schema=pa.schema([("seq", pa.int64()), ("kind", pa.string()),
                                                         ("source", pa.string()),
                                                         ("received_at", pa.timestamp("us", tz="UTC")),
                                                         ("payload", pa.string())]))
    pq.write_table(table, f"{work}/doc_log.parquet")
    return work


def _check(spark, folder, kind, job):
    expected, _ = replay(folder, kind)
    got = {r.seq: r.reason for r in job(spark, folder).collect()}
    assert got == expected
    return got


def test_shipment_claims(spark, small):
    users = {u["access"]: u["id"] for u in read(small, "users")}
    products = read(small, "products")
    stored = products[0]
    sup, emp = users[4], users[3]
    line = lambda bc, name, amount=5, desc="d", price=10: {"id": None, "name": name, "description": desc,
                                                           "amount": amount, "price": price, "barcode": bc}
    head = lambda date, lines: {"date": date, "supplier_id": sup, "emp_id": emp, "products": lines}
    docs = [
        ("shipment", head("2025-06-01 10:00:00", [line("NEW-1", "Fresh name")])),
        ("shipment", head("2025-06-01 10:00:01", [line("NEW-2", "Fresh name")])),
        ("shipment", head("2025-06-01 10:00:02", [line("NEW-1", "Other name"), line(stored["barcode"], "x")])),
        ("shipment", head("2025-06-01 10:00:00", [line("NEW-3", "Third")])),
        ("shipment", head("2025-06-01 10:00:03", [line("NEW-4", "Dup"), line("NEW-4", "Dup")])),
        ("shipment", head("2025-06-01 10:00:04", [line("NEW-5", "Five", desc=None)])),
        ("shipment", '{"date": "2025-06-01 10:00:05", "supplier_id": 1'),
        ("shipment", {"date": "2025-06-01 10:00:06", "supplier_id": str(sup), "emp_id": str(emp),
                      "products": [line("NEW-6", "Six", amount="7")]}),
        ("shipment", head("2025-06-01 10:00:07", [line("NEW-7", stored["name"])])),
        ("shipment", head("2025-06-01 10:00:08", [line("NEW-8", "Eight"), line("NEW-9", "Eight")])),
        ("shipment", head("2025-06-01 10:00:09", [line("NEW-10", "Ten", amount=-1)])),
        # NEW-1 exists by now, so its line only restocks it and leaves the name free for NEW-11.
        ("shipment", head("2025-06-01 10:00:10", [line("NEW-1", "Second"), line("NEW-11", "Second")])),
    ]
    got = _check(spark, _folder(small, docs), "shipment", jobs.receive_shipments)
    assert got[1] is None and got[2] == "name_taken" and got[3] is None and got[4] == "date_taken"
    assert got[5] == "repeated_barcode" and got[6] == "no_description" and got[7] == "bad_json"
    assert got[8] is None and got[9] == "name_taken" and got[11] == "bad_line"
    assert got[12] is None


def test_close_stock_and_claims(spark, small):
    users = {u["access"]: u["id"] for u in read(small, "users")}
    products = {p["id"]: p for p in read(small, "products")}
    open_d = [d for d in read(small, "dispatch") if d["status_id"] == 1]
    booked = {}
    for b in read(small, "product_dispatch"):
        booked.setdefault(b["dispatch_id"], []).append(b)
    d1, d2, d3 = [d for d in open_d if d["id"] in booked][:3]
    p = products[booked[d1["id"]][0]["product_id"]]
    stock = p["amount"]
    emp, cus = users[3], d1["customer_id"]
    close = lambda d, lines: {"date": "2025-06-02 09:00:00", "customer_id": cus, "emp_id": emp,
                              "dispatch_id": d["id"], "products": lines}
    # Lines of products the dispatches do not book pass the booking rule.
    free = [x for x in products.values() if all(b["product_id"] != x["id"] for b in booked[d2["id"]] + booked[d3["id"]])
            and x["amount"] > 2]
    q = free[0]
    docs = [
        ("close", close(d2, [{"barcode": q["barcode"], "amount": q["amount"] - 1}])),
        ("close", close(d3, [{"barcode": q["barcode"], "amount": 2}])),
        ("close", close(d2, [{"barcode": q["barcode"], "amount": 0}])),
        ("close", close(d3, [{"barcode": q["barcode"], "amount": 1}])),
        ("close", close(d3, [])),
        ("close", close(d1, [{"barcode": p["barcode"], "amount": booked[d1["id"]][0]["product_amount"] + 1}])),
        ("close", close(d1, [{"barcode": " " + p["barcode"], "amount": 1}])),
    ]
    got = _check(spark, _folder(small, docs), "close", jobs.close_dispatches)
    assert got[1] is None and got[2] == "short_stock" and got[3] == "closed" and got[4] is None
    assert got[5] == "closed" and got[7] == "unknown_barcode"
    assert stock >= 0
