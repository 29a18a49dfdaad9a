"""Ready-to-run ledger jobs: each reads a tables folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
tables it needs lazily from ``tables_dir`` (see
:mod:`notaspark.sources.tables`) and returns the result without collecting it,
so callers can ``show``, ``write`` or ``explain`` it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.operators import access as A
from notaspark.operators import analytics as N
from notaspark.operators import baskets as B
from notaspark.operators import costing as K
from notaspark.operators import descriptions as D
from notaspark.operators import groups as G
from notaspark.operators import ledger as L
from notaspark.operators import planning as P
from notaspark.operators import quality as Q
from notaspark.operators import recalls as RC
from notaspark.operators import reports as R
from notaspark.operators import stock_history as H
from notaspark.operators import taxes as TX
from notaspark.plans import access_log as AL
from notaspark.plans import exports as E
from notaspark.plans import importer as I
from notaspark.plans import ledger_tables as LT
from notaspark.plans import monthly_archives as MA
from notaspark.session import fresh_subdir, scratch_dir
from notaspark.sources import archives as Z
from notaspark.sources import files as S
from notaspark.sources import nfe_xml as X
from notaspark.sources import tables as T


def _inv(spark, d):
    return T.stored_invoices(spark, d)


def _adj(spark, d):
    return T.stock_adjustments(spark, d)


# --------------------------------------------------------------- money


def financial_summary(spark: SparkSession, tables_dir: str, start_date=None,
                      end_date=None) -> DataFrame:
    """Purchases, sales and balance (purchases - sales) over an optional period."""
    return R.financial_summary(_inv(spark, tables_dir), start_date, end_date)


def monthly_financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, sales, balance and invoice count per issue month."""
    return R.monthly_financial_summary(_inv(spark, tables_dir))


def financial_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, sales and balance by month, direction and counterparty, with all subtotals."""
    return R.financial_totals_by_level(_inv(spark, tables_dir))


def fifo_cost_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and gross profit of every sold line, first in, first out."""
    return K.fifo_cost_of_sales(_inv(spark, tables_dir))


def stock_ageing(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Purchases that the stock of a day comes from, with their age and value."""
    return K.stock_ageing(_inv(spark, tables_dir), as_of)


def entity_totals(spark: SparkSession, tables_dir: str, start_date=None,
                  end_date=None) -> DataFrame:
    """Invoice count, total and first/last issue per counterparty."""
    return R.entity_totals(_inv(spark, tables_dir), start_date, end_date)


def top_counterparties(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k largest suppliers and k largest customers by invoiced total."""
    return R.top_counterparties(R.entity_totals(_inv(spark, tables_dir)), k)


def entities_in_both_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax ids that are both supplier and customer."""
    return R.entities_in_both_roles(_inv(spark, tables_dir))


# ------------------------------------------------------------- filters


def filter_period(spark: SparkSession, tables_dir: str, start_date=None,
                  end_date=None) -> DataFrame:
    """Invoices issued within the optional date range, both end days whole."""
    return R.filter_period(_inv(spark, tables_dir), start_date, end_date).select(
        "note_key", "issued_at", "note_type", "total")


def filter_direction(spark: SparkSession, tables_dir: str, note_type=None) -> DataFrame:
    """Invoices of one direction; any other value keeps all."""
    return R.filter_direction(_inv(spark, tables_dir), note_type).select(
        "note_key", "note_type", "total")


def filter_entity(spark: SparkSession, tables_dir: str, entity_id=None) -> DataFrame:
    """Invoices of one counterparty id; an empty id keeps all."""
    return R.filter_entity(_inv(spark, tables_dir), entity_id).select(
        "note_key", "entity_id", "total")


# ------------------------------------------------------------ listings


def list_invoices(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                  note_type=None) -> DataFrame:
    """A period's invoices with counterparty names, by issue time."""
    inv = _inv(spark, tables_dir)
    return R.list_invoices(inv, L.build_entities(inv), start_date, end_date, note_type)


def movement_history(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                     note_type=None, product_code=None, entity_id=None) -> DataFrame:
    """Invoices matching all given filters, by issue time."""
    inv = _inv(spark, tables_dir)
    # Names come from all invoices of an entity; with an entity filter only
    # that entity's invoices are read for it (the filter reaches the scan).
    named = R.filter_entity(inv, entity_id) if entity_id else inv
    return R.movement_history(inv, L.build_entities(named), start_date, end_date, note_type,
                              product_code, entity_id)


def history_count(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Number of invoices the movement history returns for the same filters."""
    return R.history_count(movement_history(spark, tables_dir, **filters))


def invoices_with_product(spark: SparkSession, tables_dir: str, product_code: str) -> DataFrame:
    """Invoices containing a product, once each, with the whole invoice total."""
    return R.invoices_with_product(_inv(spark, tables_dir), product_code)


def invoice_items(spark: SparkSession, tables_dir: str, start_date=None,
                  end_date=None) -> DataFrame:
    """Lines of the invoices issued in a period, with catalogue descriptions."""
    inv = _inv(spark, tables_dir)
    keys = R.filter_period(inv, start_date, end_date).select("note_key")
    return R.invoice_items(inv, keys, L.build_products(inv, _adj(spark, tables_dir)))


def resolve_entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every ledger counterparty name to all entity ids bearing it."""
    entities = L.build_entities(_inv(spark, tables_dir))
    return R.resolve_entity_names(entities.select("name"), entities)


def entity_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All counterparties of both roles, by name."""
    return L.entity_directory(L.build_entities(_inv(spark, tables_dir)))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All catalogue products with a 'code - description' label, by description."""
    inv = _inv(spark, tables_dir)
    return L.product_catalog(L.build_products(inv, _adj(spark, tables_dir)))


# -------------------------------------------------------------- ledger


def extract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The note items table: one row per stored invoice line."""
    return L.extract_items(_inv(spark, tables_dir))


def build_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties, one per tax id and role, named by their first invoice."""
    return L.build_entities(_inv(spark, tables_dir))


def build_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalogue with first descriptions, from lines and registrations."""
    return L.build_products(_inv(spark, tables_dir), _adj(spark, tables_dir))


def apply_stock_adjustments(spark: SparkSession, tables_dir: str,
                            ledger_dir: str | None = None) -> DataFrame:
    """Store manual product registrations in the ledger; returns each with status and reason.

    Entries are known by their ``seq``: a later call stores those added since.
    """
    store = ledger_store(spark, tables_dir, ledger_dir)
    entries = store.not_yet_registered(_adj(spark, tables_dir))
    if store.registrations() is None or not entries.isEmpty():
        store.register_products(entries, f"registrations/{len(store.committed()) + 1}")
    return store.registrations().select("seq", "product_code", "description", "quantity",
                                        "status", "reason")


def register_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted registrations per code: description, whether new, stock added."""
    return L.register_products(_inv(spark, tables_dir), _adj(spark, tables_dir))


def stock_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per product from signed invoice lines and accepted adjustments."""
    return L.stock_balances(_inv(spark, tables_dir), _adj(spark, tables_dir))


def negative_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows flagged when below zero."""
    return L.negative_stock(stock_balances(spark, tables_dir))


def inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock with catalogue description, by description."""
    return L.inventory_report(_inv(spark, tables_dir), _adj(spark, tables_dir))


def stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with stock rows, net quantity and how many are negative."""
    return R.stock_summary(stock_balances(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock summary, all-time money totals and the negative-stock alert."""
    return R.dashboard_summary(_inv(spark, tables_dir), _adj(spark, tables_dir))


def stock_as_of(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Stock at the end of a given day."""
    return R.stock_as_of(_inv(spark, tables_dir), _adj(spark, tables_dir), as_of)


def product_movement_summary(spark: SparkSession, tables_dir: str, start_date=None,
                             end_date=None) -> DataFrame:
    """Quantities and values in and out per product."""
    return R.product_movement_summary(_inv(spark, tables_dir), start_date, end_date)


def stock_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running stock balance of each product after every invoice that moves it."""
    return H.stock_running_balance(_inv(spark, tables_dir))


def first_negative_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First invoice that took each product's running balance below zero."""
    return H.first_negative_stock(H.stock_running_balance(_inv(spark, tables_dir)))


def monthly_stock_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing stock per product and month, valued at the latest purchase cost."""
    return H.monthly_stock_valuation(_inv(spark, tables_dir), _adj(spark, tables_dir))


def unit_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase unit prices beside the previous purchase price of the product."""
    return H.unit_price_changes(_inv(spark, tables_dir))


# ------------------------------------------------------------- quality


def header_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose declared total differs from the sum of their lines."""
    return Q.header_total_mismatch(_inv(spark, tables_dir))


def line_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose total is not quantity x unit price in cents."""
    return Q.line_total_mismatch(_inv(spark, tables_dir))


def entity_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparties with more than one spelling of their name."""
    inv = _inv(spark, tables_dir)
    return Q.entity_name_variants(inv, L.build_entities(inv))


def product_description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes printed with more than one description."""
    inv = _inv(spark, tables_dir)
    return Q.product_description_variants(inv, L.product_ledger(inv, _adj(spark, tables_dir)))


def shared_name_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by several counterparties."""
    return Q.shared_name_entities(L.build_entities(_inv(spark, tables_dir)))


def invoices_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored invoices with no item lines."""
    return Q.invoices_without_lines(_inv(spark, tables_dir))


def imputed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored invoices whose issue date was replaced by the import time."""
    return Q.imputed_dates(_inv(spark, tables_dir))


def split_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions whose stock is split over several product codes."""
    return D.split_stock_products(inventory_report(spark, tables_dir))


def misspelt_descriptions(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of catalogue descriptions that differ only slightly."""
    return D.misspelt_descriptions(build_products(spark, tables_dir), threshold)


def invoice_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing numbers in the company's own sales invoices."""
    return TX.invoice_number_gaps(_inv(spark, tables_dir))


def double_billed_invoices(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Purchases that a supplier may have billed twice."""
    return TX.double_billed_invoices(_inv(spark, tables_dir), days)


def rebuild_ledger_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notes table derived from the stored invoices."""
    return L.notes_table(_inv(spark, tables_dir))


# -------------------------------------------------------------- access


def append_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed access-log rows of a batch of login attempts, every row kept."""
    return A.access_log(T.login_attempts(spark, tables_dir))


def failed_login_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lockouts: every third consecutive failure of a user."""
    return A.failed_login_streaks(T.login_attempts(spark, tables_dir))


def recent_access_log(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Most recent login attempts with display labels."""
    return A.recent_access_log(T.login_attempts(spark, tables_dir), limit)


def login_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes and failures per user and day."""
    return A.login_daily_activity(T.login_attempts(spark, tables_dir))


def suspicious_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with lockouts ranked for review."""
    attempts = T.login_attempts(spark, tables_dir)
    return A.suspicious_accounts(attempts, A.failed_login_streaks(attempts))


def user_name_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names logged under spellings that differ only in case."""
    return A.user_name_case_collisions(T.login_attempts(spark, tables_dir))




# -------------------------------------------------------------- import


def _docs(spark, d):
    return T.nfe_documents(spark, d)


def _zips(spark, d):
    return T.nfe_archives(spark, d)


def scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files routed to xml or zip by extension, each path once."""
    return S.scan_files(_docs(spark, tables_dir), _zips(spark, tables_dir))


def scan_directory(spark: SparkSession, tables_dir: str, directory: str) -> DataFrame:
    """Every `.xml` path below a directory prefix, once each."""
    return S.scan_directory(_docs(spark, tables_dir), _zips(spark, tables_dir), directory)


def scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XML members of readable ZIP archives."""
    return Z.scan_archives(_zips(spark, tables_dir))


def _accepted(spark, d) -> DataFrame:
    return I.loose_candidates(_docs(spark, d)).where(F.col("reason").isNull())


def extract_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted loose invoice document as one nested invoice row."""
    return _accepted(spark, tables_dir).select("path", *X.INVOICE_COLUMNS)


def quarantine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected documents and unreadable archives, one reason each."""
    loose = I.loose_candidates(_docs(spark, tables_dir))
    members = I.archive_candidates(_zips(spark, tables_dir))
    return (loose.unionByName(members).where(F.col("reason").isNotNull())
            .select("path", "member", "reason"))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected documents per run and reason, with a sample path."""
    loose = I.loose_candidates(_docs(spark, tables_dir))
    members = I.archive_candidates(_zips(spark, tables_dir))
    rejects = loose.unionByName(members).where(F.col("reason").isNotNull())
    return I.reject_reason_summary(rejects)


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access keys of accepted documents: the Id with every 'NFe' removed."""
    return _accepted(spark, tables_dir).select("path", "raw_id", "note_key")


def resolve_issue_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue text, wall-clock issue time and the imputed-date flag per document."""
    return _accepted(spark, tables_dir).select("path", "issued_raw", "issued_at", "date_imputed")


def classify_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tpNF text and the resulting direction per accepted document."""
    return _accepted(spark, tables_dir).select("path", "tp_nf", "note_type")


def resolve_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty role, tax id and name per accepted document."""
    return _accepted(spark, tables_dir).select("path", "note_type", "entity_role", "tax_id",
                                               "entity_name")


def coerce_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared totals as exact decimals and whether every number is valid."""
    loose = I.loose_candidates(_docs(spark, tables_dir))
    structural = [X.MALFORMED, X.NO_INFNFE, X.NO_IDE, X.NO_EMIT_OR_DEST]
    return (loose.where(F.col("reason").isNull() | ~F.col("reason").isin(structural))
            .select("path", "total", F.col("reason").isNull().alias("numbers_ok")))


def late_arrivals(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Accepted documents whose file is dated more than ``days`` after issue."""
    return Q.late_arrivals(_accepted(spark, tables_dir), days)


def _outcomes(candidates: DataFrame, spark, d) -> DataFrame:
    return I.import_outcomes(candidates, _inv(spark, d).select("note_key"))


def dedupe_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First accepted document per access key; later ones and stored keys are duplicates."""
    out = _outcomes(I.loose_candidates(_docs(spark, tables_dir)), spark, tables_dir)
    return out.where(F.col("status") != I.ERROR).select("path", "note_key", "is_new")


def icms_tax_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods value and ICMS tax per month, direction and operation code."""
    return TX.icms_tax_book(I.all_candidates(_docs(spark, tables_dir), _zips(spark, tables_dir), ("taxes",)))


def trace_recalled_lots(spark: SparkSession, tables_dir: str, made_from, made_to) -> DataFrame:
    """Purchases and sales of goods from lots made in a period, to recall them."""
    documents = I.all_candidates(_docs(spark, tables_dir), _zips(spark, tables_dir), ("lots",))
    return RC.trace_recalled_lots(documents, made_from, made_to)


def monthly_xml_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack the XML of every valid invoice into ZIP archives per month and direction; returns what lies where."""
    return MA.write_monthly_archives(_docs(spark, tables_dir), _zips(spark, tables_dir),
                                     out_dir or fresh_subdir(spark, "xml-archives"))


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates whose content differs from the kept copy."""
    out = _outcomes(I.with_lines_digest(I.loose_candidates(_docs(spark, tables_dir))), spark, tables_dir)
    return I.duplicate_key_conflicts(out, _inv(spark, tables_dir))


def ledger_store(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> I.LedgerStore:
    """The ledger kept in ``ledger_dir`` on top of the stored invoices.

    Importing into the same folder again adds only what is new. Without a
    folder, a new one below the scratch folder is used.
    """
    return I.LedgerStore(spark, ledger_dir or fresh_subdir(spark, "ledger"), _inv(spark, tables_dir))


def load_invoices(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Store the new loose invoices of every run; returns the stored rows."""
    store = ledger_store(spark, tables_dir, ledger_dir)
    store.import_runs(_docs(spark, tables_dir), selection="files")
    new = store.imported()
    new = _inv(spark, tables_dir).limit(0) if new is None else new
    return new.where(F.col("member").isNull()).select(*I.STORED_COLUMNS)


def import_batch(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Import every run into the ledger; one outcome per loose file and archive member."""
    store = ledger_store(spark, tables_dir, ledger_dir)
    store.import_runs(_docs(spark, tables_dir), _zips(spark, tables_dir))
    return store.outcomes()


def update_ledger(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Import every run into the ledger; returns its invoices as stored, old and new."""
    store = ledger_store(spark, tables_dir, ledger_dir)
    store.import_runs(_docs(spark, tables_dir), _zips(spark, tables_dir))
    return store.invoices().select(*I.STORED_COLUMNS)


def reconcile_stock_after_import(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Store all pending runs and registrations at once; returns how each product's stock moved."""
    store = ledger_store(spark, tables_dir, ledger_dir)
    store.reconcile(_docs(spark, tables_dir), _zips(spark, tables_dir), _adj(spark, tables_dir))
    return L.stock_reconciliation(_inv(spark, tables_dir), store.imported(), _adj(spark, tables_dir))


def import_directory(spark: SparkSession, tables_dir: str, directory: str,
                     ledger_dir: str | None = None) -> DataFrame:
    """Import the `.xml` files below one directory prefix; one outcome per file."""
    store = ledger_store(spark, tables_dir, ledger_dir)
    below = F.col("path").startswith(directory)
    store.import_runs(_docs(spark, tables_dir).where(below), selection=f"directory {directory}")
    return (store.outcomes().where(below & Z.is_xml_path(F.col("path")))
            .select("path", "note_key", "status", "reason"))


def import_archives(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Import the XML members of every archive; one outcome per member or bad archive."""
    store = ledger_store(spark, tables_dir, ledger_dir)
    store.import_runs(_docs(spark, tables_dir).limit(0), _zips(spark, tables_dir), selection="archives")
    return (store.outcomes().where(Z.is_zip_path(F.col("path")))
            .select("path", "member", "note_key", "status", "reason"))


def _batch_outcomes(spark, d) -> DataFrame:
    """What importing every run would give, without storing it."""
    return _outcomes(I.all_candidates(_docs(spark, d), _zips(spark, d)), spark, d)


def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, duplicated and failed documents over all sources."""
    return I.import_summary(_batch_outcomes(spark, tables_dir))


def outcomes_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, duplicated and failed documents per run."""
    return I.outcomes_by_batch(_batch_outcomes(spark, tables_dir))


# ------------------------------------------------------------ analyses


def abc_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products classed A/B/C by cumulative share of sales value."""
    return N.abc_classification(_inv(spark, tables_dir))


def product_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average cost, average price and gross margin per product."""
    return N.product_margin(_inv(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Lines priced far from their product's median in the same direction."""
    return N.price_outliers(_inv(spark, tables_dir), factor)


def approx_distinct_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per month and direction."""
    return N.approx_distinct_products_by_month(_inv(spark, tables_dir))


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile purchase price per product."""
    return N.approx_unit_price_quantiles(_inv(spark, tables_dir))


def heavy_hitter_products(spark: SparkSession, tables_dir: str,
                          threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all invoice lines."""
    return N.heavy_hitter_products(_inv(spark, tables_dir), threshold)


def audit_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                 seed: int = 7) -> DataFrame:
    """A reproducible random sample of stored invoices for manual audit."""
    return N.audit_sample(_inv(spark, tables_dir), fraction, seed)


def corporate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty families linked by CNPJ root or identical name."""
    return G.corporate_groups(L.build_entities(_inv(spark, tables_dir)))


def demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3,
                    window_months: int = 12) -> DataFrame:
    """Outbound quantity forecast per product for the coming months."""
    return P.demand_forecast(_inv(spark, tables_dir), horizon, window_months)


def supplier_reorder_suggestions(spark: SparkSession, tables_dir: str,
                                 cover_months: float = 2.0) -> DataFrame:
    """Purchase suggestions per product with the supplier to order from."""
    return P.supplier_reorder_suggestions(_inv(spark, tables_dir), _adj(spark, tables_dir),
                                          cover_months)


def products_sold_together(spark: SparkSession, tables_dir: str, min_invoices: int = 5) -> DataFrame:
    """Pairs of products that customers buy together more often than chance."""
    return B.products_sold_together(_inv(spark, tables_dir), min_invoices)


def supplier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplier's share of every product's purchases, with the main supplier."""
    inv = _inv(spark, tables_dir)
    return P.supplier_share(inv, L.build_entities(inv))


# ------------------------------------------------------------- writers


def _out_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """A new folder for one job's output: below ``out_dir`` or the scratch folder."""
    base = out_dir.rstrip("/") if out_dir else scratch_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def export_financial_csv(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the period's invoices as CSV into a new folder; returns the rows."""
    inv = _inv(spark, tables_dir)
    return E.export_financial_csv(inv, L.build_entities(inv),
                                  _out_dir(spark, out_dir, "financial-report"),
                                  start_date, end_date)


def export_history_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       **filters) -> DataFrame:
    """Write the filtered movement history as CSV into a new folder; returns the rows."""
    history = movement_history(spark, tables_dir, **filters)
    return E.export_history_csv(history, _out_dir(spark, out_dir, "history"))


def export_access_log_csv(spark: SparkSession, tables_dir: str, limit: int | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write the access log as CSV into a new folder; returns the rows."""
    return E.export_access_log_csv(T.login_attempts(spark, tables_dir),
                                   _out_dir(spark, out_dir, "access-log"), limit)


def export_inventory_csv(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write the inventory report as CSV into a new folder; returns the rows."""
    return E.export_inventory_csv(inventory_report(spark, tables_dir),
                                  _out_dir(spark, out_dir, "inventory"))


def rebuild_ledger_tables(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write note items, entities, products and inventory; return the notes table."""
    return LT.rebuild_ledger_tables(_inv(spark, tables_dir), _adj(spark, tables_dir),
                                    _out_dir(spark, out_dir, "ledger"))


def median_batch(invoices: DataFrame) -> int:
    """The (lower) median run id of the stored invoices."""
    return int(invoices.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")
               .first()[0])


def incremental_stock_balances(spark: SparkSession, tables_dir: str,
                               cutoff_batch: int | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Balances folded forward from the snapshot at ``cutoff_batch`` (default: median run).

    The prior snapshot is written first and read back, as a daily job would
    find it; the new balances are then written as the next snapshot.
    """
    inv, adj = _inv(spark, tables_dir), _adj(spark, tables_dir)
    cutoff = median_batch(inv) if cutoff_batch is None else cutoff_batch
    folder = _out_dir(spark, out_dir, "stock-snapshots")
    prior_path = LT.write_snapshot(LT.balances_up_to(inv, adj, cutoff), folder, cutoff)
    prior = spark.read.parquet(prior_path)
    result = LT.incremental_stock_balances(inv, adj, cutoff, prior)
    last = inv.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(LT.write_snapshot(result, folder, max(int(last), cutoff + 1)))


def append_access_log_table(spark: SparkSession, tables_dir: str, batch: int = 1,
                            out_dir: str | None = None) -> DataFrame:
    """Append the login attempts as one batch of a new access-log table, twice.

    The second append of the same batch is skipped, so the table holds every
    attempt exactly once; returns the table's rows.
    """
    table = AL.AccessLogTable(spark, _out_dir(spark, out_dir, "access-log-table"))
    attempts = T.login_attempts(spark, tables_dir)
    table.append(attempts, batch)
    table.append(attempts, batch)
    return table.read()
