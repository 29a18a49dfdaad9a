"""Plan properties the jobs rely on at scale: pushdown, pruning, no pair joins."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from notaspark import jobs

PARAMS = {
    "financial_summary": dict(start_date="2024-01-01", end_date="2024-12-31"),
    "filter_period": dict(start_date="2024-01-01", end_date="2024-12-31"),
    "filter_entity": dict(entity_id="fornecedor:61.904.227/0001-38"),
    "movement_history": dict(start_date="2024-01-01", end_date="2024-12-31",
                             note_type="entrada", product_code="7890000000017",
                             entity_id="fornecedor:61.904.227/0001-38"),
    "history_count": dict(note_type="entrada"),
    "invoices_with_product": dict(product_code="7890000000017"),
    "stock_as_of": dict(as_of="2024-06-30"),
    "stock_ageing": dict(as_of="2025-06-30"),
    "scan_directory": dict(directory="file:/srv/nfe/"),
    "import_directory": dict(directory="file:/srv/nfe/entrada/"),
    "trace_recalled_lots": dict(made_from="2024-01-10", made_to="2024-01-14"),
}
# Jobs that write files or run iterations are exercised elsewhere.
SKIP = {"export_financial_csv", "export_history_csv", "export_access_log_csv",
        "export_inventory_csv", "rebuild_ledger_tables", "incremental_stock_balances",
        "append_access_log_table", "corporate_groups", "median_batch"}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_")
              and fn.__annotations__.get("return") == "DataFrame"
              and name not in SKIP)


def plan_of(df) -> str:
    """The formatted physical plan, with full scan filters and read schemas."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_pair_joins(spark, small_tables, name):
    plan = plan_of(getattr(jobs, name)(spark, small_tables, **PARAMS.get(name, {})))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_period_and_entity_filters_reach_the_scan(spark, small_tables):
    plan = plan_of(jobs.movement_history(spark, small_tables, **PARAMS["movement_history"]))
    assert "GreaterThanOrEqual(issued_at" in plan and "LessThan(issued_at" in plan
    assert "EqualTo(tax_id,61.904.227/0001-38)" in plan
    assert "EqualTo(note_type,entrada)" in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = plan_of(jobs.financial_summary(spark, small_tables, **PARAMS["financial_summary"]))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "items" not in schema and "entity_name" not in schema
