"""Reports on a small ledger whose results are worked out by hand."""

from __future__ import annotations

import pytest

from helpers import ADJUSTMENTS, LOGINS, D, invoice, invoices_df, item, listing_df, nfe_xml, ts
from notaspark.operators import access, ledger, quality, reports, stock_history
from notaspark.plans import importer


@pytest.fixture(scope="module")
def ledger_of_three(spark):
    return invoices_df(spark, [
        invoice("a", "2024-01-02", "entrada", "Beta", "1", "50", [item(1, "P", "FIRST NAME", 10, 4, 40), item(2, "Q", "Q", 1, 10, 10)]),
        invoice("b", "2024-01-03", "saida", "Alfa", "2", "90", [item(1, "P", "other name", 12, 7, 84), item(2, "P", "other name", 1, 6, 6)], batch=2),
        invoice("c", "2024-01-05", "entrada", "beta", "1", "15", [item(1, "P", "third name", 3, 5, 15)], batch=3)])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_invoice_items_show_the_first_description(spark, ledger_of_three):
    keys = spark.createDataFrame([("b",), ("b",), ("missing",)], "note_key string")
    got = reports.invoice_items(ledger_of_three, keys, ledger.build_products(ledger_of_three, None))
    assert sorted(rows(got)) == [("b", 1, "P", "FIRST NAME", D(12), D(7), D(84)), ("b", 2, "P", "FIRST NAME", D(1), D(6), D(6))]


def test_dashboard_warns_of_negative_stock(spark, ledger_of_three):
    entry = spark.createDataFrame([(1, 9, "Q", "Q", "-5", ts("2024-01-09"))], ADJUSTMENTS)
    assert rows(reports.dashboard_summary(ledger_of_three, None)) == [(2, D(1), 0, D(65), D(90), D(-25), False)]
    assert rows(reports.dashboard_summary(ledger_of_three, entry)) == [(2, D(-4), 1, D(65), D(90), D(-25), True)]


def test_directory_lists_first_names_in_order(ledger_of_three):
    got = ledger.entity_directory(ledger.build_entities(ledger_of_three))
    assert rows(got) == [("cliente:2", "Alfa", "cliente"), ("fornecedor:1", "Beta", "fornecedor")]


def test_recent_attempts_come_newest_first(spark):
    log = spark.createDataFrame([("ann", ts("2024-01-01T10:00:00"), True), ("bob", ts("2024-01-02T10:00:00.250000"), False),
                                 ("ann", ts("2024-01-02T10:00:00.250000"), True)], LOGINS)
    got = access.recent_access_log(log, 2).collect()
    assert [(r.username, r.success_label, r.ts_text) for r in got] == [
        ("ann", "Sim", "2024-01-02 10:00:00.250000"), ("bob", "Não", "2024-01-02 10:00:00.250000")]


def test_late_files_are_counted_in_days(spark):
    # Files are dated 2025-01-01.
    docs = listing_df(spark, [(f"file:/{i}.xml", 1, 0, nfe_xml(key=f"NFe{i}", dh_emi=issued).encode())
                              for i, issued in enumerate(["2024-12-02T23:00:00-03:00", "2024-12-01", "?"])])
    got = quality.late_arrivals(importer.loose_candidates(docs), 30).collect()
    assert [(r.path, r.days_late) for r in got] == [("file:/1.xml", 31)]


def test_first_negative_balance_and_its_depth(ledger_of_three):
    got = stock_history.first_negative_stock(stock_history.stock_running_balance(ledger_of_three))
    assert rows(got) == [("P", "b", ts("2024-01-03"), D(-3), D(-3))]


def test_purchase_prices_are_compared_with_the_last(ledger_of_three):
    got = stock_history.unit_price_changes(ledger_of_three)
    assert sorted((r.product_code, r.note_key, r.previous_price, r.change_pct) for r in got.collect()) == [
        ("P", "a", None, None), ("P", "c", D(4), 25.0), ("Q", "a", None, None)]
