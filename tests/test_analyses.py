"""Analyses checked against exact Python computations and their error bounds."""

from __future__ import annotations

import collections
import math
import random

from pyspark.sql import functions as F

from helpers import D, invoice, invoices_df, item
from notaspark.operators import analytics as N
from notaspark.operators import groups as G
from notaspark.operators import ledger as L
from notaspark.operators import planning as P
from notaspark.sources import tables as T


def random_ledger(spark, n_products=900, n_invoices=1500, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n_invoices):
        items = []
        for j in range(rng.randint(0, 4)):
            code = "HOT" if rng.random() < 0.3 else f"P{rng.randrange(n_products):04d}"
            price = rng.choice(["1.5", "2", "7.25", "30", "0.2", str(rng.randint(1, 99))])
            qty = str(rng.randint(0, 20))
            items.append(item(j + 1, code, "D", qty, price, str(D(qty) * D(price))))
        rows.append(invoice(f"n{i:05d}", f"2024-{1 + i % 12:02d}-{1 + i % 27:02d}T10:00:00",
                            "saida" if rng.random() < 0.6 else "entrada", "X", str(i % 50),
                            "1.00", items, batch=1 + i % 4))
    return invoices_df(spark, rows)


def test_abc_classes_match_a_sorted_scan(spark):
    inv = random_ledger(spark)
    got = {r["product_code"]: (r["sales_value"], r["rank"], r["cum_share"], r["abc_class"])
           for r in N.abc_classification(inv).collect()}
    sales = collections.defaultdict(lambda: D(0))
    for r in L.note_lines(inv.where(F.col("note_type") == "saida")).collect():
        sales[r["product_code"]] += r["total"]
    total = sum(sales.values())
    running = D(0)
    for rank, (code, value) in enumerate(sorted(sales.items(), key=lambda kv: (-kv[1], kv[0])),
                                         start=1):
        running += value
        share = float(running) / float(total)
        cls = "A" if share <= 0.8 or rank == 1 else ("B" if share <= 0.95 else "C")
        assert got[code][:2] == (value, rank)
        assert math.isclose(got[code][2], share, rel_tol=1e-12)
        assert got[code][3] == cls
    assert len(got) == len(sales) > 300


def test_price_outliers_use_the_lower_median(spark):
    inv = random_ledger(spark)
    lines = L.note_lines(inv, "note_key", "note_type").collect()
    groups = collections.defaultdict(list)
    for r in lines:
        groups[(r["product_code"], r["note_type"])].append(r["unit_price"])
    want = set()
    for r in lines:
        prices = sorted(groups[(r["product_code"], r["note_type"])])
        med = prices[math.ceil(len(prices) / 2) - 1]
        if med > 0 and (r["unit_price"] > med * 3 or r["unit_price"] < med / 3):
            want.add((r["note_key"], r["line_no"], med))
    got = {(r["note_key"], r["line_no"], r["median_price"])
           for r in N.price_outliers(inv).collect()}
    assert got == want and want


def test_heavy_hitters_and_sketches_within_bounds(spark, tables_sf001):
    inv = T.stored_invoices(spark, tables_sf001)
    lines = L.note_lines(inv, "issued_at", "note_type").collect()
    counts = collections.Counter(r["product_code"] for r in lines)
    total = sum(counts.values())
    hh = {r["product_code"]: r["lines_estimate"]
          for r in N.heavy_hitter_products(inv, 0.01).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(hh)
    assert all(counts[c] >= 0.009 * total and abs(n - counts[c]) <= 0.001 * total
               for c, n in hh.items())
    exact = collections.defaultdict(set)
    for r in lines:
        exact[(r["issued_at"].date().replace(day=1), r["note_type"])].add(r["product_code"])
    for r in N.approx_distinct_products_by_month(inv).collect():
        n = len(exact[(r["month"], r["note_type"])])
        assert r["distinct_products"] == n if n <= 100 else abs(r["distinct_products"] - n) <= 0.05 * n
    buys = collections.defaultdict(list)
    for r in L.note_lines(inv.where(F.col("note_type") == "entrada")).collect():
        buys[r["product_code"]].append(r["unit_price"])
    for r in N.approx_unit_price_quantiles(inv).collect():
        prices = sorted(buys[r["product_code"]])
        n = len(prices)
        assert r["lines"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert value in prices
            ranks = [i for i, p in enumerate(prices) if p == value]
            slack = max(1, 0.01 * n)
            assert any(abs(i - q * n) <= slack + 1 for i in ranks)


def test_audit_sample_is_reproducible_and_near_its_fraction(spark, tables_sf001):
    inv = T.stored_invoices(spark, tables_sf001)
    a = N.audit_sample(inv, 0.1, seed=3)
    b = N.audit_sample(inv.repartition(5), 0.1, seed=3)
    assert sorted(r["note_key"] for r in a.collect()) == sorted(r["note_key"] for r in b.collect())
    per_group = collections.Counter((r["month"], r["note_type"]) for r in a.collect())
    sizes = collections.Counter((r["month"], r["note_type"]) for r in inv.select(
        F.trunc(F.to_date("issued_at"), "month").alias("month"), "note_type").collect())
    for g, n in sizes.items():
        assert abs(per_group[g] - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def union_find_groups(entities):
    parent = {e["entity_id"]: e["entity_id"] for e in entities}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for e in entities:
        digits = "".join(ch for ch in e["tax_id"] if ch.isdigit())
        if len(digits) == 14:
            by_key["root:" + digits[:8]].append(e["entity_id"])
        by_key["name:" + e["name"]].append(e["entity_id"])
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for e in parent:
        comp[find(e)].append(e)
    return {e: (min(ms), len(ms)) for ms in comp.values() for e in ms}


def test_corporate_groups_match_union_find(spark, tables_sf001):
    ents = L.build_entities(T.stored_invoices(spark, tables_sf001))
    # A chain linked alternately by name and by CNPJ root, made up for the test.
    chain = spark.createDataFrame([
        ("fornecedor:90.000.001/0001-01", "ELO A", "90.000.001/0001-01", "fornecedor"),
        ("cliente:90.000.001/0002-02", "ELO B", "90.000.001/0002-02", "cliente"),
        ("fornecedor:91.000.001/0001-01", "ELO B", "91.000.001/0001-01", "fornecedor"),
        ("cliente:91.000.001/0009-09", "ELO C", "91.000.001/0009-09", "cliente"),
        ("cliente:", "ELO C", "", "cliente"),
    ], ents.schema)
    ents = ents.unionByName(chain)
    nodes = [r for r in ents.collect() if r["tax_id"] != ""]
    want = union_find_groups(nodes)
    got = {r["entity_id"]: (r["group_id"], r["group_size"])
           for r in G.corporate_groups(ents).collect()}
    assert got == want
    assert got["cliente:91.000.001/0009-09"] == ("cliente:90.000.001/0002-02", 4)


def test_forecast_and_reorder_shapes(spark, tables_sf001):
    inv = T.stored_invoices(spark, tables_sf001)
    fc = P.demand_forecast(inv, horizon=2)
    assert fc.where(F.col("forecast_quantity") < 0).count() == 0
    per_product = fc.groupBy("product_code").count().collect()
    assert per_product and all(r["count"] == 2 for r in per_product)
    sug = P.supplier_reorder_suggestions(inv, T.stock_adjustments(spark, tables_sf001))
    rows = sug.collect()
    assert rows and all(r["suggested_quantity"] > 0 for r in rows)
    assert all(r["supplier_id"].startswith("fornecedor:") for r in rows)


def test_products_below_zero_are_always_reordered(spark, tables_sf001):
    inv, moves = T.stored_invoices(spark, tables_sf001), T.stock_adjustments(spark, tables_sf001)
    bought = inv.where("note_type = 'entrada'").selectExpr("explode(items.product_code) AS product_code").distinct()
    below = L.stock_balances(inv, moves).where("stock_quantity < 0").join(bought, "product_code")
    suggested = P.supplier_reorder_suggestions(inv, moves)
    assert below.count() > 0 and below.join(suggested, "product_code", "left_anti").count() == 0
