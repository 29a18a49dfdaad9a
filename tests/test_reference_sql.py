"""Every job with a plain-SQL statement must agree with DuckDB on the test tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

from helpers import data_dir
from notaspark import jobs
from notaspark.operators import access as A
from notaspark.operators import analytics as N
from notaspark.operators import ledger as L
from notaspark.operators import planning as P
from notaspark.operators import quality as Q
from notaspark.operators import reports as R
from notaspark.operators import stock_history as H
from notaspark.plans import exports as X
from notaspark.sources import files as S

TABLES = ["stored_invoices", "nfe_documents", "nfe_archives", "stock_adjustments",
          "login_attempts"]
YEAR = dict(start_date="2024-01-01", end_date="2024-12-31")
HISTORY = dict(start_date="2024-01-01", end_date="2024-12-31", note_type="entrada",
               product_code="7890000000017", entity_id="fornecedor:61.904.227/0001-38")

CASES = {
    "financial_summary": (jobs.financial_summary, YEAR, R.FINANCIAL_SUMMARY_2024_SQL),
    "monthly_financial_summary": (jobs.monthly_financial_summary, {},
                                  R.MONTHLY_FINANCIAL_SUMMARY_SQL),
    "filter_period": (jobs.filter_period, YEAR, R.FILTER_PERIOD_2024_SQL),
    "filter_direction": (jobs.filter_direction, dict(note_type="entrada"),
                         R.FILTER_DIRECTION_ENTRADA_SQL),
    "filter_entity": (jobs.filter_entity, dict(entity_id=HISTORY["entity_id"]),
                      R.FILTER_ENTITY_HOT_SUPPLIER_SQL),
    "list_invoices": (jobs.list_invoices, YEAR, R.LIST_INVOICES_2024_SQL),
    "movement_history": (jobs.movement_history, HISTORY, R.MOVEMENT_HISTORY_ALL_FILTERS_SQL),
    "history_count": (jobs.history_count, HISTORY, R.HISTORY_COUNT_ALL_FILTERS_SQL),
    "invoices_with_product": (jobs.invoices_with_product,
                              dict(product_code="7890000000017"),
                              R.INVOICES_WITH_HOT_PRODUCT_SQL),
    "invoice_items": (jobs.invoice_items, dict(start_date="2024-03-01", end_date="2024-03-31"),
                      R.INVOICE_ITEMS_MARCH_2024_SQL),
    "resolve_entity_names": (jobs.resolve_entity_names, {}, R.RESOLVE_ENTITY_NAMES_SQL),
    "entity_directory": (jobs.entity_directory, {}, L.ENTITY_DIRECTORY_SQL),
    "product_catalog": (jobs.product_catalog, {}, L.PRODUCT_CATALOG_SQL),
    "extract_items": (jobs.extract_items, {}, L.EXTRACT_ITEMS_SQL),
    "build_entities": (jobs.build_entities, {}, L.BUILD_ENTITIES_SQL),
    "build_products": (jobs.build_products, {}, L.BUILD_PRODUCTS_SQL),
    "apply_stock_adjustments": (jobs.apply_stock_adjustments, {},
                                L.APPLY_STOCK_ADJUSTMENTS_SQL),
    "register_products": (jobs.register_products, {}, L.REGISTER_PRODUCTS_SQL),
    "stock_balances": (jobs.stock_balances, {}, L.STOCK_BALANCES_SQL),
    "negative_stock": (jobs.negative_stock, {}, L.NEGATIVE_STOCK_SQL),
    "inventory_report": (jobs.inventory_report, {}, L.INVENTORY_REPORT_SQL),
    "stock_summary": (jobs.stock_summary, {}, R.STOCK_SUMMARY_SQL),
    "dashboard_summary": (jobs.dashboard_summary, {}, R.DASHBOARD_SUMMARY_SQL),
    "stock_as_of": (jobs.stock_as_of, dict(as_of="2024-06-30"), R.STOCK_AS_OF_MID_2024_SQL),
    "product_movement_summary": (jobs.product_movement_summary, {},
                                 R.PRODUCT_MOVEMENT_SUMMARY_SQL),
    "stock_running_balance": (jobs.stock_running_balance, {}, H.STOCK_RUNNING_BALANCE_SQL),
    "first_negative_stock": (jobs.first_negative_stock, {}, H.FIRST_NEGATIVE_STOCK_SQL),
    "unit_price_changes": (jobs.unit_price_changes, {}, H.UNIT_PRICE_CHANGES_SQL),
    "monthly_stock_valuation": (jobs.monthly_stock_valuation, {},
                                H.MONTHLY_STOCK_VALUATION_SQL),
    "supplier_share": (jobs.supplier_share, {}, P.SUPPLIER_SHARE_SQL),
    "entity_totals": (jobs.entity_totals, {}, R.ENTITY_TOTALS_SQL),
    "top_counterparties": (jobs.top_counterparties, dict(k=20), R.TOP_20_COUNTERPARTIES_SQL),
    "entities_in_both_roles": (jobs.entities_in_both_roles, {}, R.ENTITIES_IN_BOTH_ROLES_SQL),
    "header_total_mismatch": (jobs.header_total_mismatch, {}, Q.HEADER_TOTAL_MISMATCH_SQL),
    "line_total_mismatch": (jobs.line_total_mismatch, {}, Q.LINE_TOTAL_MISMATCH_SQL),
    "entity_name_variants": (jobs.entity_name_variants, {}, Q.ENTITY_NAME_VARIANTS_SQL),
    "product_description_variants": (jobs.product_description_variants, {},
                                     Q.PRODUCT_DESCRIPTION_VARIANTS_SQL),
    "shared_name_entities": (jobs.shared_name_entities, {}, Q.SHARED_NAME_ENTITIES_SQL),
    "invoices_without_lines": (jobs.invoices_without_lines, {}, Q.INVOICES_WITHOUT_LINES_SQL),
    "imputed_dates": (jobs.imputed_dates, {}, Q.IMPUTED_DATES_SQL),
    "notes_table": (jobs.rebuild_ledger_notes, {}, L.NOTES_TABLE_SQL),
    "access_log": (jobs.append_access_log, {}, A.ACCESS_LOG_SQL),
    "failed_login_streaks": (jobs.failed_login_streaks, {}, A.FAILED_LOGIN_STREAKS_SQL),
    "recent_access_log": (jobs.recent_access_log, dict(limit=500), A.RECENT_500_ACCESS_LOG_SQL),
    "login_daily_activity": (jobs.login_daily_activity, {}, A.LOGIN_DAILY_ACTIVITY_SQL),
    "suspicious_accounts": (jobs.suspicious_accounts, {}, A.SUSPICIOUS_ACCOUNTS_SQL),
    "user_name_case_collisions": (jobs.user_name_case_collisions, {},
                                  A.USER_NAME_CASE_COLLISIONS_SQL),
    "abc_classification": (jobs.abc_classification, {}, N.ABC_CLASSIFICATION_SQL),
    "product_margin": (jobs.product_margin, {}, N.PRODUCT_MARGIN_SQL),
    "price_outliers": (jobs.price_outliers, {}, N.PRICE_OUTLIERS_SQL),
    "heavy_hitter_products": (jobs.heavy_hitter_products, dict(threshold=0.01),
                              N.HEAVY_HITTER_PRODUCTS_1PCT_SQL),
    "financial_report_rows": (jobs.export_financial_csv, YEAR, X.FINANCIAL_REPORT_2024_SQL),
    "history_rows": (jobs.export_history_csv,
                     dict(start_date="2024-01-01", end_date="2024-06-30", note_type="saida"),
                     X.HISTORY_REPORT_SALES_H1_2024_SQL),
    "incremental_stock_balances": (jobs.incremental_stock_balances, {}, L.STOCK_BALANCES_SQL),
    "access_log_rows": (jobs.export_access_log_csv, {}, X.ACCESS_LOG_REPORT_SQL),
    "inventory_rows": (jobs.export_inventory_csv, {}, X.INVENTORY_REPORT_ROWS_SQL),
    "scan_files": (jobs.scan_files, {}, S.SCAN_FILES_SQL),
    "scan_directory": (jobs.scan_directory, dict(directory="file:/srv/nfe/"),
                       S.SCAN_DIRECTORY_SRV_NFE_SQL),
}

# Queries whose SQL fixes the row order (an ORDER BY on a total key).
ORDERED = {"list_invoices", "movement_history", "entity_directory", "product_catalog",
           "inventory_report", "recent_access_log", "suspicious_accounts",
           "financial_report_rows", "history_rows", "inventory_rows"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _folders():
    out = [f"{data_dir()}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_dir()), "odd")
    if os.path.isdir(f"{data_dir()}/odd"):
        out.append(f"{data_dir()}/odd")
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: os.path.basename(p))
def tables(request):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{request.param}/{t}.parquet')")
    return request.param, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, workdir, name):
    folder, con = tables
    job, params, sql = CASES[name]
    if "out_dir" in job.__code__.co_varnames:
        params = dict(params, out_dir=workdir)
    df = job(spark, folder, **params)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    rel = con.sql(sql)
    want = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert collections.Counter(got) == collections.Counter(want)
    if name in ORDERED:
        assert got == want
