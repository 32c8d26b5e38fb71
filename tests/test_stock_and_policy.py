"""Ledgers, forward fill, current stock and stock policy against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from larder.functions.stats import Z_95, normal_cdf, service_z
from larder.operators import inventory
from larder.operators.common import current_stock
from larder.sources.tables import SCHEMAS

D0 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, 12, 0)


def inv_rows(spark, rows):
    """Inventory rows from (day offset, product, location, level, incoming)."""
    data = [(D0 + dt.timedelta(days=d), p, loc, lvl, 20, 5, inc, 0, T0) for d, p, loc, lvl, inc in rows]
    return spark.createDataFrame(data, SCHEMAS["inventory"])


def tx_rows(spark, rows):
    """Transactions from (id, product, location, quantity, day offset, type)."""
    data = [(i, p, loc, q, 2.0, typ, T0 + dt.timedelta(days=d), None, None, T0)
            for i, p, loc, q, d, typ in rows]
    return spark.createDataFrame(data, SCHEMAS["transactions"])


def fold(opening, sales, rop=None, q=0):
    lvl, out = opening, []
    for s in sales:
        lvl = max(0, lvl - s)
        ordered = rop is not None and lvl <= rop
        if ordered:
            lvl += q
        out.append((lvl, ordered))
    return out


def test_ledger_equals_fold_on_random_series(spark):
    rnd = random.Random(7)
    inv = [(0, 1, 1, 10, 0), (0, 2, 1, -3, 0), (1, 2, 1, 40, 0), (0, 3, 3, None, 0), (2, 3, 3, 5, 0)]
    txs, tid = [], 0
    for p, loc in [(1, 1), (2, 1), (3, 3)]:
        for d in range(1, 40):
            for _ in range(rnd.randint(0, 2)):
                tid += 1
                txs.append((tid, p, loc, rnd.randint(-5, 15), d, rnd.choice(["sale", " SALE", "waste"])))
    txs.append(txs[0])  # a redelivered copy
    got = inventory.stock_ledger(inv_rows(spark, inv), tx_rows(spark, txs)).collect()
    by_key = {}
    seen = set()
    for i, p, loc, q, d, typ in txs:
        if typ.strip().lower() != "sale" or i in seen:
            continue
        seen.add(i)
        by_key.setdefault((p, loc), {}).setdefault(d, 0)
        by_key[(p, loc)][d] += q
    opening = {(1, 1): (0, 10)}  # the others' first levels are negative and missing
    expected = []
    for key, (od, ol) in opening.items():
        days = sorted(d for d in by_key.get(key, {}) if d > od)
        levels = fold(ol, [by_key[key][d] for d in days])
        expected += [(key[0], key[1], D0 + dt.timedelta(days=d), by_key[key][d], lv)
                     for d, (lv, _) in zip(days, levels)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_ledger_worked_example(spark):
    inv = inv_rows(spark, [(0, 1, 1, 10, 0)])
    tx = tx_rows(spark, [(1, 1, 1, 5, 1, "sale"), (2, 1, 1, 20, 2, "sale"),
                         (3, 1, 1, -7, 3, "sale"), (4, 1, 1, 3, 4, "sale")])
    got = [r["level"] for r in inventory.stock_ledger(inv, tx).orderBy("day").collect()]
    assert got == [5, 0, 7, 4]


def test_ledger_with_reorder_equals_fold(spark):
    inv = inv_rows(spark, [(0, 1, 1, 30, 0)])
    sales = [5, 12, 9, 0, 30, 2, 8]
    tx = tx_rows(spark, [(i + 1, 1, 1, s, i + 1, "sale") for i, s in enumerate(sales)])
    products = spark.createDataFrame(
        [(1, "s", "n", "Food", None, 7, 1.0, 1.0, 10, 12, 3, 2, 10.0, 1.0, 0.1, 0.5, 0.4, T0, T0)],
        SCHEMAS["products"])
    suppliers = spark.createDataFrame(
        [(7, "x", None, None, None, None, 2, 25, 30, T0), (7, "x", None, None, None, None, 2, None, 30, T0)],
        SCHEMAS["suppliers"])
    got = inventory.stock_ledger_reorder(inv, tx, products, suppliers).orderBy("day").collect()
    assert [(r["level"], r["ordered"]) for r in got] == fold(30, sales, rop=12, q=25)


def test_forward_fill_carries_last_level_within_key(spark):
    inv = inv_rows(spark, [(0, 1, 1, None, 0), (2, 1, 1, 7, 0), (2, 1, 1, 9, 0), (5, 1, 1, 4, 0),
                           (0, 2, 1, 3, 0), (1, 2, 1, 1, 0)])
    got = {(r["product_id"], (r["date"] - D0).days): (r["level"], r["filled"])
           for r in inventory.forward_fill_levels(inv).collect()}
    assert got[(1, 0)] == (0, True)
    assert got[(1, 1)] == (0, True)
    assert got[(1, 2)] == (9, False)
    assert got[(1, 4)] == (9, True)
    assert got[(1, 5)] == (4, False)
    assert got[(2, 1)] == (1, False)
    assert len(got) == 8


def test_current_stock_picks_latest_date_and_largest_level(spark):
    inv = inv_rows(spark, [(0, 1, 1, 50, 0), (3, 1, 1, -4, 0), (3, 1, 1, 2, 0), (1, 2, 1, None, 0)])
    cur = {r["product_id"]: ((r["date"] - D0).days, r["level"]) for r in current_stock(inv).collect()}
    assert cur == {1: (3, 2), 2: (1, 0)}


def test_service_level_z_and_normal_cdf(spark):
    assert abs(service_z(0.95) - Z_95) < 1e-6
    xs = [-4.0, -1.3, -0.2, 0.0, 0.7, 1.6448536, 3.1]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_cdf("x")).collect()]
    for x, g in zip(xs, got):
        assert abs(g - 0.5 * (1 + math.erf(x / math.sqrt(2)))) < 1e-7


def test_policy_worked_values(spark):
    ss = Z_95 * math.sqrt(7 * 20 ** 2)
    assert abs(ss - 87.0375) < 1e-3
    assert abs(100 * 7 + ss - 787.0375) < 1e-3
    assert abs(math.sqrt(2 * 36500 * 100 / 10) - 854.4004) < 1e-3
