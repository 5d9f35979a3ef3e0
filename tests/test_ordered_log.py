"""All kinds applied together in seq order, against a replay of one document at a time."""

import random
import tempfile
import time
from collections import Counter

import pytest

from stockroom import jobs
from stockroom.operators.publish import read_version
from stockroom.plans.apply import alone, contest, log, ordered
from stockroom.sources.tables import load_state, read_doc_log
from tests.mixed_replay import replay_log
from tests.replay import read
from tests.test_scenarios import _folder


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def check_state(before, after, store):
    """Every table of the new state against the replayed store."""
    entry = ("barcode", "name", "description", "amount", "price", "is_delete")
    assert counted(after.products, *entry) == Counter((b, *[p[c] for c in entry[1:]]) for b, p in store.products.items())
    assert after.products.select("id").distinct().count() == len(store.products)
    added = lambda name: getattr(after, name).exceptAll(getattr(before, name))
    assert counted(added("product_history"), *entry) == store.product_history
    assert counted(added("dispatch_history"), "date", "employee_id", "status_id", "customer_id") == store.dispatch_history
    assert counted(added("shipment_history"), "datetime", "supplier_id", "employee_id", "status_id") == store.shipment_history
    users = {r.id: r.access for r in after.users.collect()}
    assert {i: users[i] for i in store.known_users} == store.users
    registered = after.users.where(~after.users.id.isin(list(store.known_users)))
    assert counted(registered, "surname", "name", "patronymic", "login", "password", "access") == store.registered
    dispatches = {r.id: r for r in after.dispatch.collect()}
    assert {i: dispatches[i].status_id for i in store.dispatch} == store.dispatch
    assert all(dispatches[i].employee_id == employee for i, employee in store.closed_by.items())
    assert {r.date for r in dispatches.values()} == store.dispatch_dates
    assert {r.date for r in after.shipments.collect()} == store.shipment_dates
    # Lines name records that exist, new ones included.
    for lines, owner, key in (("products_shipments", "shipments", "shipment_id"), ("product_dispatch", "dispatch", "dispatch_id")):
        new = added(lines)
        assert new.join(getattr(after, owner), new[key] == getattr(after, owner).id, "left_anti").count() == 0
        assert new.join(after.products, new.product_id == after.products.id, "left_anti").count() == 0


def check_log(spark, folder, segments=1):
    state, root = load_state(spark, folder), tempfile.mkdtemp(prefix="ordered-")
    seqs = sorted({r["seq"] for r in read(folder, "doc_log")})
    width = None if segments == 1 else (seqs[-1] + 1) // segments + 1
    verdicts = log.apply_document_log(state, read_doc_log(spark, folder), root, segment_width=width)
    store, expected = replay_log(folder)
    got = {r.seq: r.reason for r in verdicts.collect()}
    assert {s: (got.get(s, "missing"), r) for s, r in expected.items() if got.get(s, "missing") != r} == {}
    assert len(got) == len(expected)
    check_state(state, read_version(spark, root), store)
    return expected


def contested_log(folder, count, seed):
    """Documents, made up for the test, that fight over a few products, names, users and dispatches."""
    draw = random.Random(seed)
    products = draw.sample(read(folder, "products"), 4)
    users = {role: [u["id"] for u in read(folder, "users") if u["access"] == role][:2] for role in (1, 3, 4, 5)}
    people = [u for own in users.values() for u in own]
    dispatches = [d["id"] for d in read(folder, "dispatch") if d["status_id"] == 1][:12]
    barcodes = [p["barcode"] for p in products] + ["NEW-1", "NEW-2", "NEW-3"]
    names = [p["name"] for p in products] + ["Fresh", "Other"]
    date = lambda: f"2025-06-01 10:00:{draw.randint(0, 40):02d}"
    person = lambda role: draw.choice(users[role] if draw.random() < 0.9 else people)
    line = lambda: {"barcode": draw.choice(barcodes), "amount": draw.randint(0, 60)}
    make = {
        "shipment": lambda: {"date": f"{date()}.{draw.randint(0, 99)}", "supplier_id": person(4), "emp_id": person(3), "products": [
            line() | {"name": draw.choice(names), "description": "d", "price": 5} for _ in range(draw.randint(0, 2))]},
        "open": lambda: {"date": date(), "date_create": "2025-06-01", "customer_id": person(5), "products": [line()]},
        "close": lambda: {"date": date(), "customer_id": person(5), "emp_id": person(3), "dispatch_id": draw.choice(dispatches),
                          "products": [line() for _ in range(draw.randint(0, 2))]},
        "refuse": lambda: {"date": date(), "cus_id": person(5), "emp_id": person(3), "dispatch_id": draw.choice(dispatches)},
        # New products get the next ids; documents must not reach them.
        "edit": lambda: {"id": draw.choice([p["id"] for p in products] + [max(p["id"] for p in read(folder, "products")) + 1]),
                         "name": draw.choice(names), "description": draw.choice(["new", "new", None]), "price": 7},
        "delete": lambda: {"id": draw.choice(products)["id"]},
        "role": lambda: {"user_id": draw.choice(people), "access_id": draw.choice([1, 3, 4, 5, 9])},
        "user": lambda: {c: "x" for c in ("surname", "name", "patronymic", "login", "password")} | {"access": draw.choice([5, 9])},
    }
    kinds = draw.choices(list(make), [6, 2, 8, 1, 8, 1, 1, 1], k=count)
    return _folder(folder, [(kind, make[kind]()) for kind in kinds])


def test_given_log(spark, odd):
    reasons = Counter(check_log(spark, odd).values())
    assert len(reasons) > 15


@pytest.mark.parametrize("segments", [1, 4])
def test_contested_log_in_parts(spark, small, segments):
    reasons = Counter(check_log(spark, contested_log(small, 250, 3), segments).values())
    assert {"name_taken", "short_stock", "closed", "unknown_barcode", "not_employee"} <= set(reasons)


def test_contested_log_in_blocks(spark, small, monkeypatch):
    """Blocks of a few documents hang on what earlier blocks leave."""
    monkeypatch.setattr(contest, "BLOCK_STEPS", 120)
    folder = contested_log(small, 250, 3)
    judged = ordered.judge_in_order(load_state(spark, folder), read_doc_log(spark, folder))
    assert {r.seq: r.reason for r in judged.documents.collect()} == replay_log(folder)[1]


def test_long_chain_of_shipments(spark, small):
    """Each shipment wants a name of the one before it, so every second one is accepted; made up for the test."""
    users = {u["access"]: u["id"] for u in read(small, "users")}
    line = lambda i, name: {"barcode": f"CHAIN-{i}-{name}", "name": f"Chain {name}", "description": "d", "amount": 1, "price": 1}
    docs = [("shipment", {"date": f"2025-06-01 10:00:00.{i}", "supplier_id": users[4], "emp_id": users[3],
                          "products": [line(i, i), line(i, i + 1)]}) for i in range(200)]
    folder, began = _folder(small, docs), time.monotonic()
    verdicts = alone.receive_shipments(load_state(spark, folder), read_doc_log(spark, folder)).verdicts
    assert {r.seq: r.accepted for r in verdicts.collect()} == {i + 1: i % 2 == 0 for i in range(200)}
    assert time.monotonic() - began < 60


def test_change_feed(spark, small):
    store, _ = replay_log(small)
    before = {p["barcode"]: p for p in read(small, "products")}
    entry = ("name", "description", "amount", "price", "is_delete")
    expected = {(b, "changed" if b in before else "added", *[p[c] for c in entry]) for b, p in store.products.items()
                if b not in before or any(before[b][c] != p[c] for c in entry)}
    assert {tuple(r) for r in jobs.product_change_feed(spark, small).collect()} == expected
