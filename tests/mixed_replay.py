"""The whole document log applied one document at a time, all kinds in seq order, as the oracle for the ordered apply."""

from __future__ import annotations

from collections import Counter

from tests.replay import FIELDS, _close, _open, _refuse, read, typed


class Store:
    """The stored state, changed by ``apply``. Histories hold the rows that the log added."""

    def __init__(self, folder):
        self.users = {u["id"]: u["access"] for u in read(folder, "users")}
        self.known_users = set(self.users)
        self.roles = {r["id"] for r in read(folder, "access_roles")}
        self.products = {p["barcode"]: dict(p) for p in read(folder, "products")}
        self.by_id = {p["id"]: p for p in self.products.values()}
        self.names = Counter(p["name"] for p in self.products.values())
        self.shipment_dates = {s["date"] for s in read(folder, "shipments")}
        self.dispatch_dates = {d["date"] for d in read(folder, "dispatch")}
        self.dispatch = {d["id"]: d["status_id"] for d in read(folder, "dispatch")}
        self.closed_by = {}
        self.booked = {}
        for b in read(folder, "product_dispatch"):
            k = (b["dispatch_id"], b["product_id"])
            self.booked[k] = min(self.booked.get(k, b["product_amount"]), b["product_amount"])
        self.product_history, self.dispatch_history, self.shipment_history = Counter(), Counter(), Counter()
        self.registered = Counter()

    def snapshot(self, barcode, deleted=False):
        p = self.products[barcode]
        self.product_history[(barcode, p["name"], p["description"], p["amount"], p["price"], deleted)] += 1

    def apply(self, kind, payload):
        """The reason a document is rejected for, or None."""
        d = typed(kind, payload)
        return "bad_json" if d is None else getattr(self, kind)(d)

    def shipment(self, d):
        sup, emp = self.users.get(d["supplier_id"]), self.users.get(d["emp_id"])
        if sup is not None and sup not in (4, 1):
            return "not_supplier"
        if emp is not None and emp not in (3, 1):
            return "not_employee"
        if d["emp_id"] not in self.users:
            return "no_employee"
        if d["supplier_id"] not in self.users:
            return "no_supplier"
        seen, new_names = set(), set()
        for ln in d["lines"]:
            if any(ln[k] is None for k in ("name", "price", "barcode", "amount")) or ln["amount"] < 0:
                return "bad_line"
            if ln["barcode"] in seen:
                return "repeated_barcode"
            if ln["barcode"] not in self.products:
                if self.names[ln["name"]] or ln["name"] in new_names:
                    return "name_taken"
                new_names.add(ln["name"])
            seen.add(ln["barcode"])
        if d["date"] is None or d["date"] in self.shipment_dates:
            return "date_taken"
        if any(ln["description"] is None for ln in d["lines"]):
            return "no_description"
        self.shipment_dates.add(d["date"])
        for ln in d["lines"]:
            if ln["barcode"] in self.products:
                self.products[ln["barcode"]]["amount"] += ln["amount"]
            else:
                self.products[ln["barcode"]] = {k: ln[k] for k in ("name", "description", "amount", "price")} | {"is_delete": False}
                self.names[ln["name"]] += 1
            self.snapshot(ln["barcode"])
            self.shipment_history[(d["date"], d["supplier_id"], d["emp_id"], 1)] += 1

    def open(self, d):
        reason = _open(d, self.users, {b: p["amount"] for b, p in self.products.items()}, self.dispatch_dates)
        if reason is None:
            self.dispatch_dates.add(d["date"])
            for _ in d["lines"]:
                self.dispatch_history[(d["date"], None, 1, d["customer_id"])] += 1
        return reason

    def close(self, d):
        stock = {b: p["amount"] for b, p in self.products.items()}
        reason, left = _close(d, self.users, self.dispatch, stock, {b: p.get("id") for b, p in self.products.items()}, self.booked)
        if reason is None:
            for ln in d["lines"]:
                self.dispatch[d["dispatch_id"]], self.closed_by[d["dispatch_id"]] = 2, d["emp_id"]
                self.products[ln["barcode"]]["amount"] -= ln["amount"]
                self.snapshot(ln["barcode"])
                self.dispatch_history[(d["date"], d["emp_id"], 2, d["customer_id"])] += 1
            assert left == {b: p["amount"] for b, p in self.products.items()}
        return reason

    def refuse(self, d):
        reason = _refuse(d, self.users, self.dispatch)
        if reason is None:
            self.dispatch[d["dispatch_id"]], self.closed_by[d["dispatch_id"]] = 3, d["emp_id"]
            self.dispatch_history[(d["date"], d["emp_id"], 3, d["cus_id"])] += 1
        return reason

    def edit(self, d):
        p = self.by_id.get(d["id"])
        if p is None:
            return "no_product"
        if d["name"] is None or d["price"] is None:
            return "bad_value"
        if self.names[d["name"]] - (p["name"] == d["name"]):
            return "name_taken"
        if d["description"] is None:
            return "no_description"
        self.names[p["name"]] -= 1
        self.names[d["name"]] += 1
        p |= {k: d[k] for k in ("name", "description", "price")}
        self.snapshot(p["barcode"])

    def delete(self, d):
        if d["id"] not in self.by_id:
            return "no_product"
        self.by_id[d["id"]]["is_delete"] = True
        self.snapshot(self.by_id[d["id"]]["barcode"], True)

    def role(self, d):
        if d["user_id"] in self.known_users:
            if d["access_id"] not in self.roles:
                return "unknown_role"
            self.users[d["user_id"]] = d["access_id"]

    def user(self, d):
        if any(d[k] is None for k in FIELDS["user"][0]):
            return "bad_value"
        if d["access"] not in self.roles:
            return "unknown_role"
        self.registered[tuple(d[k] for k in FIELDS["user"][0])] += 1


def replay_log(folder, kinds=tuple(FIELDS)):
    """(store after the documents of ``kinds``, {seq: reason or None})."""
    store = Store(folder)
    documents = {r["seq"]: r for r in read(folder, "doc_log") if r["kind"] in kinds}
    return store, {seq: store.apply(documents[seq]["kind"], documents[seq]["payload"]) for seq in sorted(documents)}
