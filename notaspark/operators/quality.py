"""Data-quality reviews of the ledger: inconsistent totals, spellings and dates.

Per-invoice checks use higher-order functions on the nested items array, so
they need no explode and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators import ledger as L


def lines_total(items="items"):
    """Exact sum of an invoice's line totals (0 for no lines)."""
    zero = F.lit(0).cast(C.MONEY_SUM)
    return F.aggregate(items, zero, lambda acc, x: (acc + x["total"]).cast(C.MONEY_SUM))


def header_total_mismatch(invoices: DataFrame) -> DataFrame:
    """Invoices with lines whose declared total differs from the sum of the lines."""
    out = (invoices.where(F.size("items") > 0)
           .select("note_key", "note_type", "total", lines_total().alias("lines_total")))
    return (out.where(F.col("total") != F.col("lines_total"))
            .withColumn("difference", (F.col("total") - F.col("lines_total")).cast(C.MONEY_SUM)))


def line_total_mismatch(invoices: DataFrame) -> DataFrame:
    """Lines whose total is not quantity x unit price rounded half-up to cents."""
    lines = L.extract_items(invoices)
    expected = F.round(F.col("quantity") * F.col("unit_price"), 2).cast(C.MONEY_SUM)
    return (lines.withColumn("expected", expected)
            .where(F.col("total") != F.col("expected"))
            .select("note_key", "line_no", "product_code", "quantity", "unit_price", "total",
                    "expected",
                    (F.col("total") - F.col("expected")).cast(C.MONEY_SUM).alias("difference")))


def _spellings(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys with at least two distinct exact values, and those values sorted.

    Distinct (key, value) pairs are found first with map-side combining; only
    keys that really have variants collect their (distinct) values.
    """
    pairs = df.select(key, value).distinct()
    counts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
    multi = counts.where(F.col("variants") >= 2)
    return (pairs.join(multi.select(key), key, "left_semi")
            .groupBy(key).agg(F.array_sort(F.collect_list(value)).alias("values"),
                              F.count(F.lit(1)).alias("variants")))


def entity_name_variants(invoices: DataFrame, entities: DataFrame) -> DataFrame:
    """Counterparties whose invoices spell their name in more than one way."""
    inv = L.with_entity(invoices)
    found = _spellings(inv, "entity_id", "entity_name")
    return (found.join(entities.select("entity_id", F.col("name").alias("kept_name")),
                       "entity_id", "inner")
            .select("entity_id", "kept_name", "variants", F.col("values").alias("names")))


def product_description_variants(invoices: DataFrame, products_ledger: DataFrame) -> DataFrame:
    """Product codes printed with more than one description on invoice lines."""
    lines = L.note_lines(invoices)
    found = _spellings(lines, "product_code", "description")
    return (found.join(products_ledger.select(
                "product_code", F.col("description").alias("catalogue_description"), "lines"),
                "product_code", "inner")
            .select("product_code", "catalogue_description", "variants",
                    F.col("values").alias("descriptions"), "lines"))


def shared_name_entities(entities: DataFrame) -> DataFrame:
    """Names held by two or more counterparties, with their ids sorted."""
    return (entities.groupBy("name")
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.array_sort(F.collect_list("entity_id")).alias("entity_ids"))
            .where(F.col("entities") >= 2))


def invoices_without_lines(invoices: DataFrame) -> DataFrame:
    return (invoices.where(F.size("items") == 0)
            .select("note_key", "issued_at", "note_type", "tax_id", "total"))


def imputed_dates(invoices: DataFrame) -> DataFrame:
    return (invoices.where(F.col("date_imputed"))
            .select("note_key", "issued_raw", "issued_at", "batch_id", "path"))


def late_arrivals(accepted: DataFrame, days: int) -> DataFrame:
    """Accepted documents whose file date is more than ``days`` after the issue date."""
    late = F.datediff(F.to_date("modified_at"), F.to_date("issued_at"))
    return (accepted.where(~F.col("date_imputed"))
            .withColumn("days_late", late.cast("int"))
            .where(F.col("days_late") > days)
            .select("path", "note_key", "issued_at", "modified_at", "days_late"))


# ------------------------------------------- the same results in plain SQL (DuckDB)

HEADER_TOTAL_MISMATCH_SQL = f"""WITH {L.LINES_SQL_CTE},
sums AS (SELECT note_key, CAST(sum(total) AS DECIMAL(38,2)) AS lines_total
         FROM lines GROUP BY note_key)
SELECT s.note_key, s.note_type, s.total, m.lines_total,
       CAST(s.total - m.lines_total AS DECIMAL(38,2)) AS difference
FROM stored_invoices s JOIN sums m USING (note_key)
WHERE s.total <> m.lines_total"""

LINE_TOTAL_MISMATCH_SQL = f"""WITH {L.LINES_SQL_CTE},
chk AS (SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(38,2)) AS expected FROM lines)
SELECT note_key, line_no, product_code, quantity, unit_price, total, expected,
       CAST(total - expected AS DECIMAL(38,2)) AS difference
FROM chk WHERE total <> expected"""

ENTITY_NAME_VARIANTS_SQL = f"""WITH {L.ENTITIES_SQL_CTE},
names AS (
  SELECT {L.ROLE_SQL} || ':' || tax_id AS entity_id, count(DISTINCT entity_name) AS variants,
         list_sort(list(DISTINCT entity_name)) AS names
  FROM stored_invoices GROUP BY 1 HAVING count(DISTINCT entity_name) >= 2)
SELECT n.entity_id, e.name AS kept_name, n.variants, n.names
FROM names n JOIN ent e USING (entity_id)"""

PRODUCT_DESCRIPTION_VARIANTS_SQL = f"""WITH {L.LEDGER_CTES},
des AS (
  SELECT product_code, count(DISTINCT description) AS variants,
         list_sort(list(DISTINCT description)) AS descriptions, count(*) AS lines
  FROM lines GROUP BY product_code HAVING count(DISTINCT description) >= 2)
SELECT d.product_code, p.description AS catalogue_description, d.variants, d.descriptions,
       d.lines
FROM des d JOIN prod p USING (product_code)"""

SHARED_NAME_ENTITIES_SQL = f"""WITH {L.ENTITIES_SQL_CTE}
SELECT name, count(*) AS entities, list_sort(list(entity_id)) AS entity_ids
FROM ent GROUP BY name HAVING count(*) >= 2"""

INVOICES_WITHOUT_LINES_SQL = """
SELECT note_key, issued_at, note_type, tax_id, total FROM stored_invoices WHERE len(items) = 0"""

IMPUTED_DATES_SQL = """
SELECT note_key, issued_raw, issued_at, batch_id, path FROM stored_invoices WHERE date_imputed"""
