"""Hand-made ledgers for the first-wins, stock and registration rules."""

from __future__ import annotations

import datetime as dt

from helpers import ADJUSTMENTS, D, invoice, invoices_df, item
from notaspark.operators import ledger as L
from notaspark.operators import reports as R


def adjustments_df(spark, rows):
    return spark.createDataFrame(
        [(seq, batch, code, desc, qty, dt.datetime(2024, 1, 1) + dt.timedelta(days=seq))
         for seq, batch, code, desc, qty in rows], ADJUSTMENTS)


def test_stock_first_description_and_registrations(spark):
    inv = invoices_df(spark, [
        invoice("k1", "2024-01-02T10:00:00", "entrada", "Fornecedor", "11", "100.00",
                [item(1, "0012", "PARAFUSO", "10", "10", "100.00")], batch=1, rank=0),
        invoice("k2", "2024-01-03T10:00:00", "saida", "Cliente", "22", "40.00",
                [item(1, "0012", "parafuso inox", "4", "10", "40.00"),
                 item(2, "X9", "NOVO", "3", "1", "3.00")], batch=2, rank=0),
        invoice("k0", "2023-12-01T10:00:00", "entrada", "Fornecedor", "11", "0.00", [],
                batch=2, rank=1),
    ])
    adj = adjustments_df(spark, [
        (1, 3, " 0012\t", "OUTRO NOME", "5"),      # existing code: +5, description kept
        (2, 3, "Z1", " ZERO ", " 0 "),             # new code, no stock row
        (3, 3, "", "SEM CODIGO", "1"),
        (4, 3, "Z2", "  ", "1"),
        (5, 3, "Z3", "VIRGULA", "1,5"),
        (6, 3, None, None, None),
        (7, 3, "Z4", "EXPOENTE", "1e2"),
    ])
    status = {r["seq"]: (r["status"], r["reason"], r["quantity"])
              for r in L.apply_stock_adjustments(adj).collect()}
    assert status[1] == ("accepted", None, D("5.0000"))
    assert status[2] == ("accepted", None, D("0.0000"))
    assert status[3][1] == "missing_code"
    assert status[4][1] == "missing_description"
    assert status[5] == ("rejected", "bad_quantity", None)
    assert status[6][1] == "missing_code"
    assert status[7] == ("accepted", None, D("100.0000"))

    products = {r["product_code"]: r["description"] for r in L.build_products(inv, adj).collect()}
    assert products == {"0012": "PARAFUSO", "X9": "NOVO", "Z1": "ZERO", "Z4": "EXPOENTE"}
    stock = {r["product_code"]: r["stock_quantity"] for r in L.stock_balances(inv, adj).collect()}
    assert stock == {"0012": D("11"), "X9": D("-3"), "Z4": D("100")}
    negative = {r["product_code"]: r["is_negative"]
                for r in L.negative_stock(L.stock_balances(inv, adj)).collect()}
    assert negative == {"0012": False, "X9": True, "Z4": False}
    report = [r["product_code"] for r in L.inventory_report(inv, adj).collect()]
    assert report == ["Z4", "X9", "0012"]  # by description: EXPOENTE, NOVO, PARAFUSO
    catalog = [r["label"] for r in L.product_catalog(L.build_products(inv, adj)).collect()]
    assert catalog == ["Z4 - EXPOENTE", "X9 - NOVO", "0012 - PARAFUSO", "Z1 - ZERO"]
    registered = {r["product_code"]: (r["is_new"], r["added_quantity"], r["entries"])
                  for r in L.register_products(inv, adj).collect()}
    assert registered == {"0012": (False, D("5"), 1), "Z1": (True, D("0"), 1),
                          "Z4": (True, D("100"), 1)}
    summary = R.stock_summary(L.stock_balances(inv, adj)).first()
    assert (summary["product_count"], summary["net_quantity"], summary["negative_count"]) == (
        3, D("108"), 1)


def test_entities_first_name_roles_and_shared_names(spark):
    inv = invoices_df(spark, [
        invoice("a", "2024-01-01T00:00:00", "entrada", "ACME LTDA", "1", "1.00", [], batch=2),
        invoice("b", "2024-01-01T00:00:00", "entrada", "Acme  Ltda", "1", "1.00", [], batch=1,
                rank=5),
        invoice("c", "2024-01-01T00:00:00", "saida", "ACME VENDAS", "1", "2.00", [], batch=3),
        invoice("d", "2024-01-01T00:00:00", "saida", "ACME LTDA", "2", "2.00", [], batch=3),
        invoice("e", "2024-01-01T00:00:00", "saida", "SEM DOC", "", "2.00", [], batch=3),
    ])
    ents = {r["entity_id"]: r["name"] for r in L.build_entities(inv).collect()}
    assert ents == {"fornecedor:1": "Acme  Ltda", "cliente:1": "ACME VENDAS",
                    "cliente:2": "ACME LTDA", "cliente:": "SEM DOC"}
    wanted = spark.createDataFrame([("ACME LTDA",), ("ACME LTDA",), ("NINGUEM",)], "name string")
    names = R.resolve_entity_names(wanted, L.build_entities(inv)).collect()
    assert [(r["name"], r["entity_id"]) for r in names] == [("ACME LTDA", "cliente:2")]
    both = R.entities_in_both_roles(inv).collect()
    assert [(r["tax_id"], r["supplier_name"], r["customer_name"], r["purchases"], r["sales"])
            for r in both] == [("1", "Acme  Ltda", "ACME VENDAS", D("2.00"), D("2.00"))]


def test_period_bounds_cover_whole_days(spark):
    inv = invoices_df(spark, [
        invoice("late", "2025-01-31T23:00:00", "entrada", "A", "1", "7.00", [],
                raw="2025-01-31T23:00:00-03:00"),
        invoice("next", "2025-02-01T00:00:00", "saida", "A", "1", "3.00", []),
        invoice("first", "2025-01-01T00:00:00", "saida", "A", "1", "1.00", []),
    ])
    kept = {r["note_key"] for r in R.filter_period(inv, "2025-01-01", "2025-01-31").collect()}
    assert kept == {"late", "first"}
    summary = R.financial_summary(inv, "2025-01-01", "2025-01-31").first()
    assert (summary["entrada"], summary["saida"], summary["saldo"]) == (D("7.00"), D("1.00"),
                                                                        D("6.00"))
    empty = R.financial_summary(inv, "2030-01-01", "2030-12-31").collect()
    assert [(r["entrada"], r["saida"], r["saldo"]) for r in empty] == [(D(0), D(0), D(0))]


def test_history_filters_combine_and_product_counts_once(spark):
    inv = invoices_df(spark, [
        invoice("h1", "2024-05-01T10:00:00", "entrada", "A", "1", "50.00",
                [item(1, "P", "X", "1", "1", "1"), item(2, "P", "X", "2", "1", "2")]),
        invoice("h2", "2024-05-02T10:00:00", "saida", "B", "1", "10.00",
                [item(1, "P", "X", "1", "1", "1")]),
        invoice("h3", "2024-07-01T10:00:00", "entrada", "A", "1", "10.00",
                [item(1, "P", "X", "1", "1", "1")]),
    ])
    ents = L.build_entities(inv)
    rows = R.movement_history(inv, ents, "2024-01-01", "2024-06-30", "entrada", "P",
                              "fornecedor:1").collect()
    assert [(r["note_key"], r["total"]) for r in rows] == [("h1", D("50.00"))]
    assert R.history_count(R.movement_history(inv, ents, product_code="P")).first()["n"] == 3
    assert R.movement_history(inv, ents, entity_id="fornecedor:9").count() == 0
    assert R.movement_history(inv, ents, note_type="other").count() == 3


def test_first_wins_ignores_partitioning(spark, tables_sf001):
    from notaspark.sources import tables as T
    inv = T.stored_invoices(spark, tables_sf001)
    adj = T.stock_adjustments(spark, tables_sf001)
    shuffled_inv = inv.repartition(13, "tax_id").sortWithinPartitions("path")
    shuffled_adj = adj.repartition(5)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(L.build_entities(inv)) == rows(L.build_entities(shuffled_inv))
    assert rows(L.build_products(inv, adj)) == rows(L.build_products(shuffled_inv, shuffled_adj))
    assert rows(L.stock_balances(inv, adj)) == rows(L.stock_balances(shuffled_inv, shuffled_adj))
