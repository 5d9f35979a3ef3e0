"""A slow, one-document-at-a-time model of the store, used as the oracle for the apply jobs.

It follows the store's rules literally: documents in seq order, each checked
against the state left by the earlier accepted ones, the first failing rule
rejecting the whole document.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"-?[0-9]+")
LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constant(_):
    raise ValueError("not JSON")


def parse(payload):
    try:
        obj = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def as_int(v, dtype="bigint"):
    """(value, bad) of an integer field."""
    if v is None:
        return None, False
    if isinstance(v, bool) or isinstance(v, float) or isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, str):
        if not INT_RE.fullmatch(v):
            return None, True
        v = int(v)
    lim = LIMITS[dtype]
    if not -lim <= v < lim:
        return None, True
    return v, False


def as_text(v):
    return v if isinstance(v, str) else None


FIELDS = {
    "shipment": ({"date": "s", "supplier_id": "bigint", "emp_id": "bigint"},
                 {"id": "bigint", "name": "s", "description": "s", "amount": "int", "price": "int", "barcode": "s"}),
    "open": ({"customer_id": "bigint", "date": "s", "date_create": "s"}, {"barcode": "s", "amount": "int"}),
    "close": ({"date": "s", "customer_id": "bigint", "emp_id": "bigint", "dispatch_id": "bigint"},
              {"barcode": "s", "amount": "int"}),
    "refuse": ({"dispatch_id": "bigint", "emp_id": "bigint", "cus_id": "bigint", "date": "s"}, None),
    "edit": ({"id": "bigint", "name": "s", "description": "s", "price": "int"}, None),
    "delete": ({"id": "bigint"}, None),
    "role": ({"user_id": "bigint", "access_id": "int"}, None),
    "user": ({"surname": "s", "name": "s", "patronymic": "s", "login": "s", "password": "s", "access": "int"}, None),
}


def typed(kind, payload):
    """(doc dict or None when bad_json)."""
    obj = parse(payload)
    if obj is None:
        return None
    head, line_spec = FIELDS[kind]
    out, bad = {}, False

    def conv(src, spec):
        nonlocal bad
        res = {}
        for name, t in spec.items():
            if t == "s":
                res[name] = as_text(src.get(name)) if isinstance(src, dict) else None
            else:
                v, b = as_int(src.get(name) if isinstance(src, dict) else None, t)
                bad = bad or b
                res[name] = v
        return res

    out = conv(obj, head)
    if line_spec is not None:
        prods = obj.get("products")
        out["lines"] = [conv(e, line_spec) for e in prods] if isinstance(prods, list) else []
    return None if bad else out


def documents(folder, kind):
    seen = {}
    for r in read(folder, "doc_log"):
        if r["kind"] == kind:
            seen[r["seq"]] = r
    return [seen[s] for s in sorted(seen)]


def replay(folder, kind):
    """{seq: reason or None} for every document of ``kind`` applied alone, plus the final state pieces."""
    users = {u["id"]: u["access"] for u in read(folder, "users")}
    roles = {r["id"] for r in read(folder, "access_roles")}
    products = read(folder, "products")
    dispatch = {d["id"]: d["status_id"] for d in read(folder, "dispatch")}
    out, extra = {}, {}
    if kind == "shipment":
        by_bc = {p["barcode"]: dict(p) for p in products}
        name_of = {p["name"]: p["barcode"] for p in products}
        dates = {s["date"] for s in read(folder, "shipments")}
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            out[r["seq"]] = reason = _shipment(d, users, by_bc, name_of, dates)
            if reason is None:
                for ln in d["lines"]:
                    p = by_bc.get(ln["barcode"])
                    if p:
                        p["amount"] += ln["amount"]
                    else:
                        by_bc[ln["barcode"]] = {"name": ln["name"], "amount": ln["amount"], "barcode": ln["barcode"]}
                        name_of[ln["name"]] = ln["barcode"]
                dates.add(d["date"])
        extra["stock"] = {b: p["amount"] for b, p in by_bc.items()}
    elif kind == "open":
        stock = {p["barcode"]: p["amount"] for p in products}
        dates = {d["date"] for d in read(folder, "dispatch")}
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            out[r["seq"]] = reason = _open(d, users, stock, dates)
            if reason is None:
                dates.add(d["date"])
    elif kind == "close":
        stock = {p["barcode"]: p["amount"] for p in products}
        pid = {p["barcode"]: p["id"] for p in products}
        booked = {}
        for b in read(folder, "product_dispatch"):
            k = (b["dispatch_id"], b["product_id"])
            booked[k] = min(booked.get(k, b["product_amount"]), b["product_amount"])
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            reason, tmp = _close(d, users, dispatch, stock, pid, booked)
            out[r["seq"]] = reason
            if reason is None:
                stock = tmp
                if d["lines"]:
                    dispatch[d["dispatch_id"]] = 2
        extra["stock"] = stock
    elif kind == "refuse":
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            out[r["seq"]] = reason = _refuse(d, users, dispatch)
            if reason is None:
                dispatch[d["dispatch_id"]] = 3
    elif kind == "edit":
        names = {p["id"]: p["name"] for p in products}
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            if d is None:
                reason = "bad_json"
            elif d["id"] is None or d["id"] not in names:
                reason = "no_product"
            elif d["name"] is None or d["price"] is None:
                reason = "bad_value"
            elif any(n == d["name"] and i != d["id"] for i, n in names.items()):
                reason = "name_taken"
            elif d["description"] is None:
                reason = "no_description"
            else:
                reason = None
                names[d["id"]] = d["name"]
            out[r["seq"]] = reason
        extra["names"] = names
    elif kind == "delete":
        ids = {p["id"] for p in products}
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            out[r["seq"]] = ("bad_json" if d is None else
                             "no_product" if d["id"] is None or d["id"] not in ids else None)
    elif kind == "role":
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            out[r["seq"]] = ("bad_json" if d is None else
                             "unknown_role" if d["user_id"] in users and d["access_id"] not in roles else None)
    elif kind == "user":
        for r in documents(folder, kind):
            d = typed(kind, r["payload"])
            out[r["seq"]] = ("bad_json" if d is None else
                             "bad_value" if any(d[k] is None for k in FIELDS["user"][0]) else
                             "unknown_role" if d["access"] not in roles else None)
    return out, extra


def _shipment(d, users, by_bc, name_of, dates):
    if d is None:
        return "bad_json"
    sup, emp = users.get(d["supplier_id"]), users.get(d["emp_id"])
    if sup is not None and sup not in (4, 1):
        return "not_supplier"
    if emp is not None and emp not in (3, 1):
        return "not_employee"
    if d["emp_id"] not in users:
        return "no_employee"
    if d["supplier_id"] not in users:
        return "no_supplier"
    seen, new_names = set(), set()
    for ln in d["lines"]:
        if any(ln[k] is None for k in ("name", "price", "barcode", "amount")) or ln["amount"] < 0:
            return "bad_line"
        if ln["barcode"] in seen:
            return "repeated_barcode"
        if ln["barcode"] not in by_bc:
            holder = name_of.get(ln["name"])
            if (holder is not None and holder != ln["barcode"]) or ln["name"] in new_names:
                return "name_taken"
            new_names.add(ln["name"])
        seen.add(ln["barcode"])
    if d["date"] is None or d["date"] in dates:
        return "date_taken"
    if any(ln["description"] is None for ln in d["lines"]):
        return "no_description"
    return None


def _open(d, users, stock, dates):
    if d is None:
        return "bad_json"
    if d["customer_id"] not in users:
        return "no_customer"
    if users[d["customer_id"]] not in (5, 1):
        return "not_customer"
    if d["date"] is None or d["date_create"] is None or d["date"] in dates:
        return "date_taken"
    for ln in d["lines"]:
        if ln["barcode"] is None or ln["barcode"] not in stock:
            return "unknown_barcode"
        if ln["amount"] is not None and stock[ln["barcode"]] < ln["amount"]:
            return "short_stock"
        if ln["amount"] is None or ln["amount"] < 0:
            return "bad_line"
    return None


def _close(d, users, dispatch, stock, pid, booked):
    if d is None:
        return "bad_json", None
    cus, emp = users.get(d["customer_id"]), users.get(d["emp_id"])
    if d["customer_id"] not in users:
        return "no_customer", None
    if cus not in (5, 1):
        return "not_customer", None
    if d["emp_id"] not in users:
        return "no_employee", None
    if emp not in (3, 1):
        return "not_employee", None
    if d["dispatch_id"] is None or d["dispatch_id"] not in dispatch:
        return "no_dispatch", None
    if dispatch[d["dispatch_id"]] == 2:
        return "closed", None
    if dispatch[d["dispatch_id"]] == 3:
        return "refused", None
    tmp = dict(stock)
    for ln in d["lines"]:
        b, a = ln["barcode"], ln["amount"]
        if b is None or b not in tmp:
            return "unknown_barcode", None
        if a is not None and tmp[b] < a:
            return "short_stock", None
        bk = booked.get((d["dispatch_id"], pid[b]))
        if bk is not None and a is not None and bk != a:
            return "amount_mismatch", None
        if a is None or a < 0 or d["date"] is None:
            return "bad_line", None
        tmp[b] -= a
    return None, tmp


def _refuse(d, users, dispatch):
    if d is None:
        return "bad_json"
    if d["dispatch_id"] is None or d["dispatch_id"] not in dispatch:
        return "no_dispatch"
    if dispatch[d["dispatch_id"]] == 2:
        return "closed"
    if dispatch[d["dispatch_id"]] == 3:
        return "refused"
    if d["emp_id"] is not None and d["emp_id"] not in users:
        return "unknown_employee"
    if d["date"] is None or d["cus_id"] is None:
        return "bad_value"
    if d["cus_id"] not in users:
        return "unknown_customer"
    return None
