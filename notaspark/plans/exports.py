"""CSV exports of the financial report, the movement history and the access log.

Every export is a semicolon-separated CSV with a header and no index column.
Values containing the separator, a quote or a line break are quoted, with the
quote doubled; surrounding spaces are kept. The output is a folder of part
files (each with the header) written by the executors in sorted order, so no
report passes through the driver. An empty report writes nothing. The report
rows are computed once (stored) for the emptiness test, the file and the
returned DataFrame; both are sorted as they are read back, because a stored
table has no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators import access as A
from notaspark.operators import ledger as L
from notaspark.operators import reports as R
from notaspark.session import materialize

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write ``df`` as the ledger's CSV format; returns False (writing nothing) if empty."""
    if df.isEmpty():
        return False
    writer = df.write.mode(mode)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return True


def _export(rows: DataFrame, order: list[Column], path: str, mode: str, unwritten: tuple[str, ...] = ()) -> DataFrame:
    """Store ``rows``, write them sorted as CSV and return them sorted.

    Columns that start with an underscore only serve the order; ``unwritten`` ones
    are returned but not written.
    """
    ordered = materialize(rows, "report").orderBy(*order)
    shown = ordered.select(*[c for c in rows.columns if not c.startswith("_")])
    write_csv(shown.drop(*unwritten), path, mode)
    return shown


def financial_report_rows(invoices: DataFrame, entities: DataFrame, start_date=None,
                          end_date=None) -> DataFrame:
    """The period's invoices: key;date;type;entity;total."""
    listing = R.list_invoices(invoices, entities, start_date, end_date)
    return (listing.select(
        F.col("note_key").alias("key"),
        C.clock_text("issued_at", "T").alias("date"),
        F.col("note_type").alias("type"),
        F.col("entity_name").alias("entity"),
        C.two_decimals_text("total").alias("total")))


def export_financial_csv(invoices: DataFrame, entities: DataFrame, path: str, start_date=None,
                         end_date=None, mode: str = "errorifexists") -> DataFrame:
    """Write the financial report CSV and return its rows (empty period: no file)."""
    rows = financial_report_rows(invoices, entities, start_date, end_date)
    return _export(rows, [F.col("date"), F.col("key")], path, mode)


def history_rows(history: DataFrame) -> DataFrame:
    """Movement history as Data;Tipo;Entidade;Total, with note_key and the issue time."""
    return (history.select(
        "note_key",
        F.substring(C.clock_text("issued_at"), 1, 10).alias("Data"),
        F.col("note_type").alias("Tipo"),
        F.col("entity_name").alias("Entidade"),
        C.two_decimals_text("total").alias("Total"),
        F.col("issued_at").alias("_ts")))


def export_history_csv(history: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the history CSV without note_key and return the rows with it."""
    return _export(history_rows(history), [F.col("_ts"), F.col("note_key")], path, mode, ("note_key",))


def access_log_rows(attempts: DataFrame, limit: int | None = None) -> DataFrame:
    """Access log as Usuário;Data/Hora;Sucesso, newest first.

    The time is ISO text (``T`` separator, microseconds only when non-zero) and
    success is 0 or 1.
    """
    recent = A.recent_access_log(attempts, limit)
    base = C.clock_text("ts", "T")
    frac = C.micros_text("ts")
    iso = F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
    return recent.select(
        F.col("username").alias("Usuário"),
        iso.alias("Data/Hora"),
        F.col("success").cast("int").alias("Sucesso"), F.col("ts").alias("_ts"))


def export_access_log_csv(attempts: DataFrame, path: str, limit: int | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    newest_first = [F.desc("_ts"), F.col("Usuário"), F.col("Sucesso")]
    return _export(access_log_rows(attempts, limit), newest_first, path, mode)


def inventory_rows(inventory: DataFrame) -> DataFrame:
    """Inventory report as Código;Descrição;Quantidade."""
    return inventory.select(F.col("product_code").alias("Código"),
                            F.col("description").alias("Descrição"),
                            F.col("stock_quantity").cast("string").alias("Quantidade"))


def export_inventory_csv(inventory: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    return _export(inventory_rows(inventory), [F.col("Descrição"), F.col("Código")], path, mode)


# ------------------------------------------- the same results in plain SQL (DuckDB)

FINANCIAL_REPORT_2024_SQL = f"""WITH {L.ENTITIES_SQL_CTE}
SELECT i.note_key AS key, strftime(i.issued_at, '%Y-%m-%dT%H:%M:%S') AS date,
       i.note_type AS type, e.name AS entity, CAST(i.total AS VARCHAR) AS total
FROM (SELECT *, {L.ROLE_SQL} || ':' || tax_id AS entity_id FROM stored_invoices) i
LEFT JOIN ent e USING (entity_id)
WHERE CAST(i.issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY date, key"""

HISTORY_REPORT_SALES_H1_2024_SQL = f"""WITH {L.ENTITIES_SQL_CTE}
SELECT i.note_key, strftime(i.issued_at, '%Y-%m-%d') AS "Data", i.note_type AS "Tipo",
       e.name AS "Entidade", CAST(i.total AS VARCHAR) AS "Total"
FROM (SELECT *, {L.ROLE_SQL} || ':' || tax_id AS entity_id FROM stored_invoices) i
LEFT JOIN ent e USING (entity_id)
WHERE CAST(i.issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND i.note_type = 'saida'
ORDER BY i.issued_at, i.note_key"""

ACCESS_LOG_REPORT_SQL = """
SELECT username AS "Usuário",
       CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS "Data/Hora",
       CAST(success AS INTEGER) AS "Sucesso"
FROM login_attempts ORDER BY ts DESC, username, success"""

INVENTORY_REPORT_ROWS_SQL = f"""WITH {L.LEDGER_CTES}
SELECT b.product_code AS "Código", p.description AS "Descrição",
       CAST(b.stock_quantity AS VARCHAR) AS "Quantidade"
FROM bal b JOIN prod p USING (product_code) ORDER BY p.description, b.product_code"""
