"""Picking waves: every open dispatch in one wave, and fewer shelf visits than in order of opening."""

import datetime as dt

import pytest

from stockroom import jobs
from stockroom.plans.picking import picking_waves
from stockroom.sources.tables import load_state
from tests.replay import read
from tests.test_allocation_forecast import _time


def booked_products(folder):
    """Products of each open dispatch, in order of opening."""
    opened = sorted((d for d in read(folder, "dispatch") if d["status_id"] == 1),
                    key=lambda d: (_time(d["date"]) is None, _time(d["date"]) or dt.datetime.min, d["id"]))
    products = {d["id"]: set() for d in opened}
    for line in read(folder, "product_dispatch"):
        if line["dispatch_id"] in products:
            products[line["dispatch_id"]].add(line["product_id"])
    return {i: own for i, own in products.items() if own}


def check_waves(rows, products, wave_size):
    """The shelf visits of the waves and those of waves in order of opening."""
    waves = {}
    for r in rows:
        waves.setdefault(r.wave, []).append(r.dispatch_id)
    assert sorted(i for own in waves.values() for i in own) == sorted(products)
    assert sorted(waves) == list(range(1, -(-len(products) // wave_size) + 1))
    assert all(len(own) <= wave_size for own in waves.values())
    shelves = {w: len(set().union(*[products[i] for i in own])) for w, own in waves.items()}
    assert all((r.products, r.wave_products) == (len(products[r.dispatch_id]), shelves[r.wave]) for r in rows)
    order = list(products)
    return sum(shelves.values()), sum(len(set().union(*[products[i] for i in order[k:k + wave_size]]))
                                      for k in range(0, len(order), wave_size))


def test_waves_of_given_tables(spark, odd):
    products = booked_products(odd)
    visits, plain = check_waves(jobs.picking_waves(spark, odd).collect(), products, 20)
    assert len(products) >= 200 and visits <= 0.9 * plain


@pytest.mark.parametrize("wave_size", [1, 7, 1000])
def test_wave_sizes(spark, small, wave_size):
    visits, plain = check_waves(picking_waves(load_state(spark, small), wave_size).collect(), booked_products(small), wave_size)
    assert visits <= plain


def test_no_open_dispatches(spark, small):
    state = load_state(spark, small)
    state = type(state)(**{**vars(state), "dispatch": state.dispatch.where("status_id <> 1")})
    assert picking_waves(state).collect() == []
