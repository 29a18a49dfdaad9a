"""The ledger's derived tables, computed from immutable facts.

Facts are the stored invoices (header plus an ``items`` array, one row per
invoice) and the manual stock adjustments. Everything else -- note items,
counterparties, the product catalogue and stock balances -- is an aggregate over
them, so the tables can never disagree after a failed load.

"First" always means the smallest import order (run, source rank, path, archive
member, line), never the physical row order, so results do not depend on how
the data happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C

ITEM_COLUMNS = ["line_no", "product_code", "description", "quantity", "unit_price", "total"]


def note_lines(invoices: DataFrame, *header: str) -> DataFrame:
    """One row per item of each invoice (none for an invoice without items).

    ``header`` names invoice columns to carry next to the line columns; the
    line total is called ``total`` and the invoice total is not carried.
    """
    return (invoices.select(*header, F.explode("items").alias("line"))
            .select(*header, *[F.col("line." + c).alias(c) for c in ITEM_COLUMNS]))


def extract_items(invoices: DataFrame) -> DataFrame:
    """The note items table: note_key, line_no and the line as stored."""
    return note_lines(invoices, "note_key")


def with_entity(invoices: DataFrame) -> DataFrame:
    """Add entity_role and entity_id (role:tax_id) of each invoice's counterparty."""
    return (invoices.withColumn("entity_role", C.entity_role("note_type"))
            .withColumn("entity_id", C.entity_id("note_type", "tax_id")))


def build_entities(invoices: DataFrame) -> DataFrame:
    """Counterparties, one per (tax id, role), named by their first invoice.

    One aggregation; ``min_by`` combines map-side, so a supplier present on a
    large share of the invoices costs one buffer per task, not one row per invoice.
    """
    return (with_entity(invoices)
            .groupBy("entity_id", "tax_id", "entity_role")
            .agg(F.min_by("entity_name", C.import_order()).alias("name"))
            .select("entity_id", "name", "tax_id", F.col("entity_role").alias("entity_type")))


def entity_names(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id", F.col("name").alias("entity_name"))


# ---------------------------------------------------------------- adjustments

ADJ_ACCEPTED = "accepted"
ADJ_REJECTED = "rejected"


def validate_adjustments(adjustments: DataFrame) -> DataFrame:
    """Check typed product registrations.

    Fields are stripped of surrounding white space. An entry is accepted with a
    non-empty code and description and a quantity that is blank/null (0) or a
    finite decimal number (plain or exponent form, optional sign, dot
    separator) that fits decimal(15,4). The first failing check names the
    reason: missing_code, missing_description, bad_quantity.
    Keeps batch_id and entered_at for the movements built from accepted entries.
    """
    code = C.strip_ws("product_code")
    desc = C.strip_ws("description")
    qty_text = C.strip_ws("quantity")
    blank = qty_text.isNull() | (qty_text == "")
    qty = F.when(blank, F.lit(0).cast(C.QUANTITY)).otherwise(C.parse_decimal(qty_text, C.QUANTITY))
    reason = (F.when(code.isNull() | (code == ""), F.lit("missing_code"))
              .when(desc.isNull() | (desc == ""), F.lit("missing_description"))
              .when(qty.isNull(), F.lit("bad_quantity")))
    return adjustments.select(
        "seq", "batch_id", "entered_at",
        code.alias("product_code"), desc.alias("description"),
        F.when(reason.isNull(), qty).alias("quantity"),
        F.when(reason.isNull(), F.lit(ADJ_ACCEPTED)).otherwise(F.lit(ADJ_REJECTED)).alias("status"),
        reason.alias("reason"))


def apply_stock_adjustments(adjustments: DataFrame) -> DataFrame:
    """One row per entry: seq, stripped code and description, quantity, status, reason."""
    return validate_adjustments(adjustments).select(
        "seq", "product_code", "description", "quantity", "status", "reason")


def accepted_adjustments(adjustments: DataFrame) -> DataFrame:
    return validate_adjustments(adjustments).where(F.col("status") == ADJ_ACCEPTED)


# ------------------------------------------------------------- product facts

def product_facts(invoices: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """Every fact about a product code, as rows of one shape.

    Columns: product_code, description, seen (order key of "first
    description"), movement (signed stock change or null), is_line,
    adj_quantity (accepted adjustment quantity or null), and ``moved_on``
    (issue time of a line or entry time of an adjustment). An adjustment
    sorts after every line of its run.
    """
    lines = note_lines(invoices, "note_type", "issued_at", "batch_id", "source_rank", "path",
                       "member")
    line_facts = lines.select(
        "product_code", "description",
        F.struct(F.col("batch_id"), F.lit(0).alias("kind"), F.col("source_rank"),
                 F.col("path"), F.col("member").isNull().alias("member_missing"),
                 F.coalesce("member", F.lit("")).alias("member"), F.col("line_no"),
                 F.lit(0).cast("bigint").alias("seq")).alias("seen"),
        C.signed_quantity("note_type", "quantity").cast(C.QUANTITY_SUM).alias("movement"),
        F.lit(True).alias("is_line"),
        F.lit(None).cast(C.QUANTITY).alias("adj_quantity"),
        F.col("issued_at").alias("moved_on"))
    if adjustments is None:
        return line_facts
    adj = accepted_adjustments(adjustments)
    adj_facts = adj.select(
        "product_code", "description",
        F.struct(F.col("batch_id"), F.lit(1).alias("kind"), F.lit(0).alias("source_rank"),
                 F.lit("").alias("path"), F.lit(False).alias("member_missing"),
                 F.lit("").alias("member"), F.lit(0).alias("line_no"),
                 F.col("seq")).alias("seen"),
        F.when(F.col("quantity") != 0, F.col("quantity").cast(C.QUANTITY_SUM)).alias("movement"),
        F.lit(False).alias("is_line"),
        F.col("quantity").alias("adj_quantity"),
        F.col("entered_at").alias("moved_on"))
    return line_facts.unionByName(adj_facts)


def product_ledger(invoices: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """Catalogue and stock in a single aggregation over all product facts.

    Per product_code: description (first seen), stock_quantity (exact sum of
    movements), movements (count; 0 means no stock row), lines, and the
    adjustment figures register_products reports. One shuffle serves the
    catalogue, the balances and the inventory report.
    """
    facts = product_facts(invoices, adjustments)
    return (facts.groupBy("product_code")
            .agg(F.min_by("description", "seen").alias("description"),
                 F.sum("movement").cast(C.QUANTITY_SUM).alias("stock_quantity"),
                 F.count("movement").alias("movements"),
                 F.count_if(F.col("is_line")).alias("lines"),
                 F.count("adj_quantity").alias("entries"),
                 F.sum("adj_quantity").cast(C.QUANTITY_SUM).alias("added_quantity")))


def build_products(invoices: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """The product catalogue: one row per exact code, with its first description."""
    return product_ledger(invoices, adjustments).select("product_code", "description")


def stock_balances(invoices: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """Stock per product with at least one movement; negative stock allowed.

    A line with quantity 0 is a movement; an adjustment of 0 is not.
    """
    return (product_ledger(invoices, adjustments).where(F.col("movements") > 0)
            .select("product_code", "stock_quantity"))


def stock_from_movements(movements: DataFrame) -> DataFrame:
    """Fold rows of (product_code, movement) into balances; used for increments."""
    return (movements.groupBy("product_code")
            .agg(F.sum("movement").cast(C.QUANTITY_SUM).alias("stock_quantity")))


def register_products(invoices: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Accepted registrations per code: catalogue description, whether new, added stock."""
    return (product_ledger(invoices, adjustments).where(F.col("entries") > 0)
            .select("product_code", "description",
                    (F.col("lines") == 0).alias("is_new"),
                    F.coalesce("added_quantity", F.lit(0).cast(C.QUANTITY_SUM))
                    .alias("added_quantity"),
                    "entries"))


def stock_reconciliation(stored: DataFrame, imported: DataFrame | None, adjustments: DataFrame) -> DataFrame:
    """Each product's opening stock, receipts, shipments, manual changes and closing stock.

    ``stored`` are the invoices before an import and ``imported`` those it added. One
    row per code with a line or a non-zero manual entry; the description is the first seen.
    """
    opening = product_facts(stored, adjustments).withColumn(
        "part", F.when(F.col("is_line"), F.lit("opening")).otherwise(F.lit("adjusted")))
    facts = opening
    if imported is not None:
        received = product_facts(imported.where(F.col("note_type") == C.ENTRADA), None)
        shipped = product_facts(imported.where(F.col("note_type") != C.ENTRADA), None)
        facts = (opening.unionByName(received.withColumn("part", F.lit("received")))
                 .unionByName(shipped.withColumns({"part": F.lit("shipped"), "movement": -F.col("movement")})))
    zero = F.lit(0).cast(C.QUANTITY_SUM)
    total = lambda part: F.coalesce(F.sum(F.when(F.col("part") == part, F.col("movement"))), zero).cast(C.QUANTITY_SUM).alias(part)
    parts = ["opening", "received", "shipped", "adjusted"]
    sums = facts.groupBy("product_code").agg(
        F.min_by("description", "seen").alias("description"), *map(total, parts),
        F.bool_or(F.col("is_line") | F.col("movement").isNotNull()).alias("moved"))
    closing = (F.col("opening") + F.col("received") - F.col("shipped") + F.col("adjusted")).cast(C.QUANTITY_SUM)
    return sums.where("moved").select("product_code", "description", *parts, closing.alias("closing"))


def negative_stock(balances: DataFrame) -> DataFrame:
    return balances.withColumn("is_negative", F.col("stock_quantity") < 0)


def inventory_report(invoices: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """Stock rows with catalogue description, by description then code.

    Balances and catalogue come from the same aggregation, so the inner match
    costs no join.
    """
    return (product_ledger(invoices, adjustments).where(F.col("movements") > 0)
            .select("product_code", "description", "stock_quantity")
            .orderBy("description", "product_code"))


def product_catalog(products: DataFrame) -> DataFrame:
    """All catalogue products with a 'code - description' label."""
    return (products.withColumn("label", F.concat("product_code", F.lit(" - "), "description"))
            .orderBy("description", "product_code"))


def entity_directory(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id", "name", "entity_type").orderBy("name", "entity_id")


def notes_table(invoices: DataFrame) -> DataFrame:
    """The notes table: one header row per stored invoice, linked to its entity."""
    return with_entity(invoices).select("note_key", "issued_at", "issued_raw", "note_type",
                                        "entity_id", "total")


# ------------------------------------------- the same results in plain SQL (DuckDB)
# Plain-SQL statements of the same tables, over views named like the input
# tables; the tests run them in DuckDB and compare with the Spark operators.

ROLE_SQL = "CASE WHEN note_type = 'entrada' THEN 'fornecedor' ELSE 'cliente' END"

LINES_SQL_CTE = """
lines AS (
  SELECT s.note_key, s.note_type, s.issued_at, s.batch_id, s.source_rank, s.path, s.member,
         l.line_no, l.product_code, l.description, l.quantity, l.unit_price, l.total
  FROM stored_invoices s, unnest(s.items) AS u(l))"""

ENTITIES_SQL_CTE = f"""
ent AS (
  SELECT role || ':' || tax_id AS entity_id, entity_name AS name, tax_id, role AS entity_type
  FROM (SELECT *, {ROLE_SQL} AS role,
               row_number() OVER (PARTITION BY tax_id, {ROLE_SQL}
                                  ORDER BY batch_id, source_rank, path, member NULLS LAST) AS rn
        FROM stored_invoices)
  WHERE rn = 1)"""

ADJUSTMENTS_SQL_CTE = r"""
adj_text AS (
  SELECT seq, batch_id, entered_at,
         regexp_replace(product_code, '^\s+|\s+$', '', 'g') AS product_code,
         regexp_replace(description, '^\s+|\s+$', '', 'g') AS description,
         regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS qtext
  FROM stock_adjustments),
adj_qty AS (
  SELECT *, CASE WHEN qtext IS NULL OR qtext = '' THEN CAST(0 AS DECIMAL(15,4))
                 WHEN regexp_full_match(qtext, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(qtext AS DECIMAL(15,4)) END AS q
  FROM adj_text),
adj AS (
  SELECT *, CASE WHEN product_code IS NULL OR product_code = '' THEN 'missing_code'
                 WHEN description IS NULL OR description = '' THEN 'missing_description'
                 WHEN q IS NULL THEN 'bad_quantity' END AS reason
  FROM adj_qty),
acc AS (SELECT * FROM adj WHERE reason IS NULL)"""

PRODUCTS_SQL_CTE = """
prod AS (
  SELECT product_code, description FROM (
    SELECT product_code, description,
           row_number() OVER (PARTITION BY product_code
                              ORDER BY batch_id, kind, source_rank, path, member_missing,
                                       member, line_no, seq) AS rn
    FROM (SELECT product_code, description, batch_id, 0 AS kind, source_rank, path,
                 member IS NULL AS member_missing, coalesce(member, '') AS member, line_no,
                 0 AS seq
          FROM lines
          UNION ALL
          SELECT product_code, description, batch_id, 1, 0, '', false, '', 0, seq FROM acc))
  WHERE rn = 1)"""

MOVEMENTS_SQL_CTE = """
mov AS (
  SELECT product_code, CASE WHEN note_type = 'entrada' THEN quantity ELSE -quantity END AS m
  FROM lines
  UNION ALL
  SELECT product_code, q FROM acc WHERE q <> 0),
bal AS (
  SELECT product_code, CAST(sum(m) AS DECIMAL(38,4)) AS stock_quantity
  FROM mov GROUP BY product_code)"""

LEDGER_CTES = ",".join([LINES_SQL_CTE, ADJUSTMENTS_SQL_CTE, PRODUCTS_SQL_CTE, MOVEMENTS_SQL_CTE])

EXTRACT_ITEMS_SQL = f"""WITH {LINES_SQL_CTE}
SELECT note_key, line_no, product_code, description, quantity, unit_price, total FROM lines"""

BUILD_ENTITIES_SQL = f"WITH {ENTITIES_SQL_CTE} SELECT * FROM ent"

APPLY_STOCK_ADJUSTMENTS_SQL = f"""WITH {ADJUSTMENTS_SQL_CTE}
SELECT seq, product_code, description, CASE WHEN reason IS NULL THEN q END AS quantity,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM adj"""

BUILD_PRODUCTS_SQL = f"WITH {LEDGER_CTES} SELECT * FROM prod"

STOCK_BALANCES_SQL = f"WITH {LEDGER_CTES} SELECT * FROM bal"

NEGATIVE_STOCK_SQL = f"""WITH {LEDGER_CTES}
SELECT product_code, stock_quantity, stock_quantity < 0 AS is_negative FROM bal"""

INVENTORY_REPORT_SQL = f"""WITH {LEDGER_CTES}
SELECT b.product_code, p.description, b.stock_quantity
FROM bal b JOIN prod p USING (product_code) ORDER BY p.description, b.product_code"""

REGISTER_PRODUCTS_SQL = f"""WITH {LEDGER_CTES}
SELECT a.product_code, p.description,
       NOT EXISTS (SELECT 1 FROM lines l WHERE l.product_code = a.product_code) AS is_new,
       CAST(sum(a.q) AS DECIMAL(38,4)) AS added_quantity, count(*) AS entries
FROM acc a JOIN prod p USING (product_code)
GROUP BY a.product_code, p.description"""

PRODUCT_CATALOG_SQL = f"""WITH {LEDGER_CTES}
SELECT product_code, description, product_code || ' - ' || description AS label
FROM prod ORDER BY description, product_code"""

ENTITY_DIRECTORY_SQL = f"""WITH {ENTITIES_SQL_CTE}
SELECT entity_id, name, entity_type FROM ent ORDER BY name, entity_id"""

NOTES_TABLE_SQL = f"""SELECT note_key, issued_at, issued_raw, note_type,
       {ROLE_SQL} || ':' || tax_id AS entity_id, total FROM stored_invoices"""
