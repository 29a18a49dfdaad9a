"""First-in, first-out costs and stock ages against a replay of every sale."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from helpers import D, invoice, invoices_df, item
from notaspark.operators import costing


def some_invoices(seed: int = 3, n: int = 160):
    """Purchases and sales of a few products, one with most lines; some lines take no part."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lines = []
        for line in range(rng.randint(0, 4)):
            quantity = rng.choice(["0", "1", "2.5", "0.3333", "7", "12.0001"])
            price = rng.choice(["0", "1.25", "3.3333333333", "0.0049999999"])
            lines.append(item(line + 1, rng.choice(["hot", "hot", "hot", "a", "b", "c", "only sold"]), "x", quantity, price,
                              round(float(quantity) * 4, 2)))
        if i % 20 == 3:
            lines.append((9, None, "no code", D(1), D(1), D(1)))
            lines.append((10, "a", "no quantity", None, D(1), D(1)))
            lines.append((11, "a", "no price", D(2), None, D(1)))
        kind = "saida" if any(line[1] == "only sold" for line in lines) else rng.choice(["entrada", "saida"])
        issued = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(120))
        rows.append(invoice(f"k{i:03}", issued.isoformat(), kind, "N", "1", 0, lines))
    return rows


def queues_of(rows):
    """Lines that take part, per product and direction, in order of issue."""
    queues = defaultdict(lambda: ([], []))
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        for line_no, code, _, quantity, price, total in row[8]:
            if code is not None and quantity is not None and quantity > 0:
                queues[code][row[4] == "saida"].append([row[0], line_no, quantity, price or Decimal(0), total, row[1]])
    return queues


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("per_bucket", [50_000, 7])
def test_costs_match_a_replay_of_every_sale(spark, monkeypatch, per_bucket):
    monkeypatch.setattr(costing, "EVENTS_PER_BUCKET", per_bucket)
    rows = some_invoices()
    expected = {}
    for code, (bought, sold) in queues_of(rows).items():
        stock = [[quantity, price] for _, _, quantity, price, _, _ in bought]
        for key, line_no, quantity, _, revenue, _ in sold:
            need, cost = quantity, Decimal(0)
            while need and stock:
                part = min(need, stock[0][0])
                cost += part * stock[0][1]
                need -= part
                stock[0][0] -= part
                if not stock[0][0]:
                    stock.pop(0)
            cost = cents(cost)
            expected[key, line_no] = (code, quantity, revenue, quantity - need, cost, None if need else revenue - cost)
    got = costing.fifo_cost_of_sales(invoices_df(spark, rows).repartition(5)).collect()
    assert {(r.note_key, r.line_no): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
    assert {r.profit is None for r in got} == {True, False}


def test_stock_left_is_the_last_bought(spark):
    rows, as_of = some_invoices(7), dt.date(2024, 3, 31)
    expected = {}
    for code, (bought, sold) in queues_of([r for r in rows if r[1].date() <= as_of]).items():
        gone = sum(line[2] for line in sold)
        for key, line_no, quantity, price, _, issued in bought:
            used = min(gone, quantity)
            gone -= used
            if quantity > used:
                left = quantity - used
                expected[key, line_no] = (code, issued, (as_of - issued.date()).days, left, cents(left * price))
    got = costing.stock_ageing(invoices_df(spark, rows).repartition(5), as_of.isoformat()).collect()
    assert {(r.note_key, r.line_no): tuple(r)[2:] for r in got} == expected and expected


def test_no_invoices(spark):
    none = invoices_df(spark, [])
    assert costing.fifo_cost_of_sales(none).count() == costing.stock_ageing(none, "2024-01-01").count() == 0
