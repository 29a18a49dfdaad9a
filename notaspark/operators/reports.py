"""Financial, listing and movement-history reports over stored invoices.

Filters are plain column predicates, so Catalyst pushes the period bound into
the Parquet scan and drops any filter that is not given. Reports that need a
counterparty's ledger name join the (much smaller) entity table on its natural
id; AQE broadcasts it when it is small and splits skewed partitions when a
single supplier dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notaspark.functions import columns as C
from notaspark.operators import ledger as L

# ------------------------------------------------------------------- filters


def filter_period(invoices: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Invoices whose issue date lies in the optional range, both days whole.

    On a store partitioned by ``issue_month`` the same bounds are also put on
    that column, so whole month folders outside the period are never listed.
    """
    if start_date is None and end_date is None:
        return invoices
    kept = invoices.where(C.issued_within(start_date, end_date))
    if "issue_month" in invoices.columns:
        if start_date is not None:
            kept = kept.where(F.col("issue_month") >= C.as_date(start_date).replace(day=1))
        if end_date is not None:
            kept = kept.where(F.col("issue_month") <= C.as_date(end_date).replace(day=1))
    return kept


def filter_direction(invoices: DataFrame, note_type=None) -> DataFrame:
    """Invoices of one direction; anything but 'entrada' or 'saida' keeps all."""
    if note_type not in (C.ENTRADA, C.SAIDA):
        return invoices
    return invoices.where(F.col("note_type") == note_type)


def filter_entity(invoices: DataFrame, entity_id=None) -> DataFrame:
    """Invoices of one counterparty (role:tax_id); an empty id keeps all."""
    out = L.with_entity(invoices) if "entity_id" not in invoices.columns else invoices
    if not entity_id:
        return out
    # Split the id so the test is on stored columns (note_type, tax_id) and
    # reaches the Parquet reader as pushed filters.
    role, sep, tax_id = str(entity_id).partition(":")
    if not sep or role not in (C.SUPPLIER, C.CUSTOMER):
        return out.where(F.lit(False))
    note_type = C.ENTRADA if role == C.SUPPLIER else C.SAIDA
    return out.where((F.col("note_type") == note_type) & (F.col("tax_id") == tax_id))


def filter_product(invoices: DataFrame, product_code=None) -> DataFrame:
    """Invoices with at least one line of the product (exact code), once each.

    Tested on the nested items array of each invoice row: no join, no shuffle.
    """
    if product_code is None:
        return invoices
    return invoices.where(F.exists("items", lambda x: x["product_code"] == F.lit(product_code)))


# --------------------------------------------------------- financial totals


def _direction_sums() -> list:
    zero = F.lit(0).cast(C.MONEY_SUM)
    entrada = F.coalesce(F.sum(F.when(F.col("note_type") == C.ENTRADA, F.col("total"))), zero)
    saida = F.coalesce(F.sum(F.when(F.col("note_type") == C.SAIDA, F.col("total"))), zero)
    return [entrada.cast(C.MONEY_SUM).alias("entrada"), saida.cast(C.MONEY_SUM).alias("saida")]


def financial_summary(invoices: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Purchases, sales and saldo = purchases - sales; exactly one row.

    A global aggregate: partial sums per task, one tiny final merge.
    """
    return (filter_period(invoices, start_date, end_date)
            .agg(*_direction_sums())
            .withColumn("saldo", (F.col("entrada") - F.col("saida")).cast(C.MONEY_SUM)))


def monthly_financial_summary(invoices: DataFrame) -> DataFrame:
    """Purchases, sales, saldo and invoice count per issue month."""
    return (invoices.groupBy(C.month_of("issued_at").alias("month"))
            .agg(*_direction_sums(), F.count(F.lit(1)).alias("invoices"))
            .select("month", "entrada", "saida",
                    (F.col("entrada") - F.col("saida")).cast(C.MONEY_SUM).alias("saldo"),
                    "invoices"))


def financial_totals_by_level(invoices: DataFrame) -> DataFrame:
    """Invoice count, purchases, sales and saldo at six levels, in one report.

    Levels: month, direction and counterparty; month and direction; month; direction and
    counterparty; direction; everything. A column that a level does not use is null.
    Invoices are added up per month and counterparty first; subtotals add up those rows.
    """
    keys = [F.col("month"), F.col("note_type"), F.col("entity_id")]
    rows = (L.with_entity(invoices).groupBy(C.month_of("issued_at").alias("month"), "note_type", "entity_id")
            .agg(*_direction_sums(), F.count(F.lit(1)).alias("invoices")))
    sums = [F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast(C.MONEY_SUM).alias(c) for c in ("entrada", "saida")]]
    levels = rows.groupingSets([keys, keys[:2], keys[:1], keys[1:], keys[1:2]], *keys).agg(*sums)
    everything = rows.agg(*sums).select(           # there even without invoices
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("month", "note_type", "entity_id")], "*")
    return levels.unionByName(everything).withColumn(
        "saldo", (F.col("entrada") - F.col("saida")).cast(C.MONEY_SUM))


# ----------------------------------------------------------------- listings

LISTING_COLUMNS = ["note_key", "issued_at", "note_type", "entity_id", "entity_name", "total"]


def with_entity_names(invoices: DataFrame, entities: DataFrame) -> DataFrame:
    """Attach the ledger name (first name) of each invoice's counterparty."""
    return L.with_entity(invoices).drop("entity_name").join(
        L.entity_names(entities), "entity_id", "left")


def list_invoices(invoices: DataFrame, entities: DataFrame, start_date=None, end_date=None,
                  note_type=None) -> DataFrame:
    """A period's invoices of an optional direction with counterparty names, by time."""
    kept = filter_direction(filter_period(invoices, start_date, end_date), note_type)
    return (with_entity_names(kept, entities).select(*LISTING_COLUMNS)
            .orderBy("issued_at", "note_key"))


def movement_history(invoices: DataFrame, entities: DataFrame, start_date=None, end_date=None,
                     note_type=None, product_code=None, entity_id=None) -> DataFrame:
    """Invoices passing every given filter (period, direction, product, entity), by time.

    With an entity filter only that entity's name is needed, so the entity
    table is filtered by the same id before the join.
    """
    kept = filter_period(invoices, start_date, end_date)
    kept = filter_direction(kept, note_type)
    kept = filter_product(kept, product_code)
    kept = filter_entity(kept, entity_id)
    if entity_id:
        entities = entities.where(F.col("entity_id") == entity_id)
    return (with_entity_names(kept, entities).select(*LISTING_COLUMNS)
            .orderBy("issued_at", "note_key"))


def history_count(history: DataFrame) -> DataFrame:
    return history.agg(F.count(F.lit(1)).alias("n"))


def invoices_with_product(invoices: DataFrame, product_code: str) -> DataFrame:
    return filter_product(invoices, product_code).select("note_key", "issued_at", "note_type",
                                                         "total")


def invoice_items(invoices: DataFrame, keys: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of the invoices whose keys are in ``keys``, with catalogue descriptions.

    The key set is de-duplicated by the semi join itself; keys without an
    invoice give nothing.
    """
    chosen = invoices.join(keys.select("note_key"), "note_key", "left_semi")
    lines = L.extract_items(chosen).drop("description")
    return (lines.join(products.select("product_code", "description"), "product_code", "left")
            .select("note_key", "line_no", "product_code", "description", "quantity",
                    "unit_price", "total"))


def resolve_entity_names(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Every entity bearing each given name exactly; repeated names count once."""
    wanted = names.select("name").distinct()
    return wanted.join(entities.select("name", "entity_id"), "name", "inner")


# --------------------------------------------------------------- per entity


def entity_totals(invoices: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Invoice count, total and first/last issue per counterparty in the period.

    One aggregation over all invoices: the ledger name needs every invoice of
    the entity, while the figures count only the period's, so the period is a
    condition inside the aggregates rather than a join of two aggregates.
    """
    inv = L.with_entity(invoices)
    if start_date is None and end_date is None:
        in_period = F.lit(True)
    else:
        in_period = C.issued_within(start_date, end_date)
    agg = (inv.withColumn("in_period", in_period)
           .groupBy("entity_id", F.col("entity_role").alias("entity_type"))
           .agg(F.min_by("entity_name", C.import_order()).alias("name"),
                F.count_if("in_period").alias("invoices"),
                F.sum(F.when(F.col("in_period"), F.col("total"))).cast(C.MONEY_SUM).alias("total"),
                F.min(F.when(F.col("in_period"), F.col("issued_at"))).alias("first_issued"),
                F.max(F.when(F.col("in_period"), F.col("issued_at"))).alias("last_issued")))
    return agg.where(F.col("invoices") > 0).select(
        "entity_id", "name", "entity_type", "invoices", "total", "first_issued", "last_issued")


def top_counterparties(totals: DataFrame, k: int) -> DataFrame:
    """The k largest suppliers and k largest customers by invoiced total.

    Each role is a distributed top-k (per-task top k, then one merge), never a
    sort of all entities of a role in one task; the rank window runs on the
    2k chosen rows only.
    """
    shares = totals.groupBy("entity_type").agg(F.sum("total").alias("type_total"))
    picked = None
    for role in (C.SUPPLIER, C.CUSTOMER):
        top = (totals.where(F.col("entity_type") == role)
               .orderBy(F.col("total").desc(), F.col("entity_id").asc()).limit(k))
        picked = top if picked is None else picked.unionByName(top)
    rank = F.row_number().over(Window.partitionBy("entity_type")
                               .orderBy(F.col("total").desc(), F.col("entity_id").asc()))
    return (picked.join(F.broadcast(shares), "entity_type")
            .select("entity_type", rank.cast("int").alias("rank"), "entity_id", "name", "total",
                    F.when(F.col("type_total") != 0,
                           F.col("total").cast("double") / F.col("type_total").cast("double"))
                    .alias("share")))


def entities_in_both_roles(invoices: DataFrame) -> DataFrame:
    """Tax ids that are both supplier and customer, with names and money per role."""
    inbound = F.col("note_type") == C.ENTRADA
    order = C.import_order()
    agg = (invoices.groupBy("tax_id")
           .agg(F.count_if(inbound).alias("n_in"), F.count_if(~inbound).alias("n_out"),
                F.min_by(F.when(inbound, F.col("entity_name")), F.when(inbound, order))
                .alias("supplier_name"),
                F.min_by(F.when(~inbound, F.col("entity_name")), F.when(~inbound, order))
                .alias("customer_name"),
                F.sum(F.when(inbound, F.col("total"))).cast(C.MONEY_SUM).alias("purchases"),
                F.sum(F.when(~inbound, F.col("total"))).cast(C.MONEY_SUM).alias("sales")))
    return (agg.where((F.col("n_in") > 0) & (F.col("n_out") > 0))
            .select("tax_id", "supplier_name", "customer_name", "purchases", "sales"))


# -------------------------------------------------------------- per product


def product_movement_summary(invoices: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Quantities and values in and out, net movement, lines and invoices per product.

    Two aggregations instead of a distinct count: per (product, invoice) first,
    which also collapses repeated lines of one invoice, then per product.
    """
    lines = L.note_lines(filter_period(invoices, start_date, end_date), "note_key", "note_type")
    inbound = F.col("note_type") == C.ENTRADA
    per_note = (lines.groupBy("product_code", "note_key")
                .agg(F.sum(F.when(inbound, F.col("quantity"))).alias("qi"),
                     F.sum(F.when(inbound, F.col("total"))).alias("vi"),
                     F.sum(F.when(~inbound, F.col("quantity"))).alias("qo"),
                     F.sum(F.when(~inbound, F.col("total"))).alias("vo"),
                     F.count(F.lit(1)).alias("n")))
    zq, zm = F.lit(0).cast(C.QUANTITY_SUM), F.lit(0).cast(C.MONEY_SUM)
    per_product = (per_note.groupBy("product_code")
                   .agg(F.coalesce(F.sum("qi"), zq).cast(C.QUANTITY_SUM).alias("qty_in"),
                        F.coalesce(F.sum("vi"), zm).cast(C.MONEY_SUM).alias("value_in"),
                        F.coalesce(F.sum("qo"), zq).cast(C.QUANTITY_SUM).alias("qty_out"),
                        F.coalesce(F.sum("vo"), zm).cast(C.MONEY_SUM).alias("value_out"),
                        F.sum("n").cast("bigint").alias("lines"),
                        F.count(F.lit(1)).alias("invoices")))
    return per_product.select(
        "product_code", "qty_in", "value_in", "qty_out", "value_out",
        (F.col("qty_in") - F.col("qty_out")).cast(C.QUANTITY_SUM).alias("net_quantity"),
        "lines", "invoices")


def stock_as_of(invoices: DataFrame, adjustments: DataFrame | None, as_of) -> DataFrame:
    """Stock at the end of ``as_of``: lines issued and adjustments entered up to then."""
    facts = L.product_facts(filter_period(invoices, None, as_of), adjustments)
    facts = facts.where(F.col("is_line") | C.issued_within(None, as_of, ts="moved_on"))
    return (facts.where(F.col("movement").isNotNull())
              .select("product_code", "movement")
              .transform(L.stock_from_movements))


# ------------------------------------------------------------------ summary


def stock_summary(inventory: DataFrame) -> DataFrame:
    """Products with stock rows, net quantity (negatives included), count below zero."""
    return inventory.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast(C.QUANTITY_SUM).alias("net_quantity"),
        F.count_if(F.col("stock_quantity") < 0).alias("negative_count"))


def dashboard_summary(invoices: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """Stock summary beside all-time money totals, with a negative-stock alert.

    Both halves are one-row global aggregates; they are stacked and folded
    into one row instead of being joined.
    """
    stock_cols = ["product_count", "net_quantity", "negative_count"]
    money_cols = ["entrada", "saida", "saldo"]
    stock = stock_summary(L.stock_balances(invoices, adjustments))
    money = financial_summary(invoices)
    types = dict(stock.dtypes + money.dtypes)
    stacked = (stock.select(*stock_cols, *[F.lit(None).cast(types[c]).alias(c) for c in money_cols])
               .unionByName(money.select(*[F.lit(None).cast(types[c]).alias(c)
                                           for c in stock_cols], *money_cols)))
    return (stacked.agg(*[F.max(c).alias(c) for c in stock_cols + money_cols])
            .withColumn("negative_alert", F.col("negative_count") > 0))


# ------------------------------------------- the same results in plain SQL (DuckDB)

_ENTITY_ID_SQL = f"{L.ROLE_SQL} || ':' || tax_id"
_IN_2024_SQL = "CAST(issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"
_MONEY_SQL = """CAST(coalesce(sum(total) FILTER (WHERE note_type = 'entrada'), 0) AS DECIMAL(38,2))
         AS entrada,
       CAST(coalesce(sum(total) FILTER (WHERE note_type = 'saida'), 0) AS DECIMAL(38,2)) AS saida"""

FINANCIAL_SUMMARY_2024_SQL = f"""
SELECT entrada, saida, CAST(entrada - saida AS DECIMAL(38,2)) AS saldo
FROM (SELECT {_MONEY_SQL} FROM stored_invoices WHERE {_IN_2024_SQL})"""

MONTHLY_FINANCIAL_SUMMARY_SQL = f"""
SELECT month, entrada, saida, CAST(entrada - saida AS DECIMAL(38,2)) AS saldo, invoices
FROM (SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month, {_MONEY_SQL},
             count(*) AS invoices
      FROM stored_invoices GROUP BY 1)"""

FILTER_PERIOD_2024_SQL = f"""
SELECT note_key, issued_at, note_type, total FROM stored_invoices WHERE {_IN_2024_SQL}"""

FILTER_DIRECTION_ENTRADA_SQL = """
SELECT note_key, note_type, total FROM stored_invoices WHERE note_type = 'entrada'"""

FILTER_ENTITY_HOT_SUPPLIER_SQL = f"""
SELECT note_key, entity_id, total
FROM (SELECT *, {_ENTITY_ID_SQL} AS entity_id FROM stored_invoices)
WHERE entity_id = 'fornecedor:61.904.227/0001-38'"""

_LISTING_SQL = f"""WITH {L.ENTITIES_SQL_CTE}
SELECT i.note_key, i.issued_at, i.note_type, i.entity_id, e.name AS entity_name, i.total
FROM (SELECT *, {_ENTITY_ID_SQL} AS entity_id FROM stored_invoices) i
LEFT JOIN ent e USING (entity_id)"""

LIST_INVOICES_2024_SQL = f"""{_LISTING_SQL}
WHERE CAST(i.issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY i.issued_at, i.note_key"""

_HISTORY_WHERE_SQL = """
WHERE CAST(i.issued_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND i.note_type = 'entrada'
  AND i.entity_id = 'fornecedor:61.904.227/0001-38'
  AND EXISTS (SELECT 1 FROM unnest(i.items) AS u(l) WHERE l.product_code = '7890000000017')"""

MOVEMENT_HISTORY_ALL_FILTERS_SQL = f"""{_LISTING_SQL}
{_HISTORY_WHERE_SQL}
ORDER BY i.issued_at, i.note_key"""

HISTORY_COUNT_ALL_FILTERS_SQL = f"""SELECT count(*) AS n FROM ({_LISTING_SQL}
{_HISTORY_WHERE_SQL})"""

INVOICES_WITH_HOT_PRODUCT_SQL = """
SELECT note_key, issued_at, note_type, total FROM stored_invoices
WHERE EXISTS (SELECT 1 FROM unnest(items) AS u(l) WHERE l.product_code = '7890000000017')"""

INVOICE_ITEMS_MARCH_2024_SQL = f"""WITH {L.LEDGER_CTES}
SELECT l.note_key, l.line_no, l.product_code, p.description, l.quantity, l.unit_price, l.total
FROM lines l JOIN prod p USING (product_code)
WHERE l.note_key IN (SELECT note_key FROM stored_invoices
                     WHERE CAST(issued_at AS DATE) BETWEEN DATE '2024-03-01'
                                                       AND DATE '2024-03-31')"""

RESOLVE_ENTITY_NAMES_SQL = f"""WITH {L.ENTITIES_SQL_CTE}
SELECT n.name, e.entity_id FROM (SELECT DISTINCT name FROM ent) n JOIN ent e USING (name)"""

_ENTITY_TOTALS_SQL = f"""WITH {L.ENTITIES_SQL_CTE},
tot AS (SELECT {_ENTITY_ID_SQL} AS entity_id, count(*) AS invoices,
               CAST(sum(total) AS DECIMAL(38,2)) AS total, min(issued_at) AS first_issued,
               max(issued_at) AS last_issued
        FROM stored_invoices GROUP BY 1)"""

ENTITY_TOTALS_SQL = f"""{_ENTITY_TOTALS_SQL}
SELECT t.entity_id, e.name, e.entity_type, t.invoices, t.total, t.first_issued, t.last_issued
FROM tot t JOIN ent e USING (entity_id)"""

TOP_20_COUNTERPARTIES_SQL = f"""{_ENTITY_TOTALS_SQL},
ranked AS (
  SELECT e.entity_type, t.entity_id, e.name, t.total,
         row_number() OVER (PARTITION BY e.entity_type ORDER BY t.total DESC, t.entity_id) AS rank,
         CAST(t.total AS DOUBLE) / CAST(sum(t.total) OVER (PARTITION BY e.entity_type) AS DOUBLE)
           AS share
  FROM tot t JOIN ent e USING (entity_id))
SELECT entity_type, CAST(rank AS INTEGER) AS rank, entity_id, name, total, share
FROM ranked WHERE rank <= 20"""

ENTITIES_IN_BOTH_ROLES_SQL = f"""WITH {L.ENTITIES_SQL_CTE},
both_roles AS (
  SELECT tax_id,
         CAST(sum(total) FILTER (WHERE note_type = 'entrada') AS DECIMAL(38,2)) AS purchases,
         CAST(sum(total) FILTER (WHERE note_type = 'saida') AS DECIMAL(38,2)) AS sales
  FROM stored_invoices GROUP BY tax_id
  HAVING count(*) FILTER (WHERE note_type = 'entrada') > 0
     AND count(*) FILTER (WHERE note_type = 'saida') > 0)
SELECT b.tax_id, s.name AS supplier_name, c.name AS customer_name, b.purchases, b.sales
FROM both_roles b
JOIN ent s ON s.entity_id = 'fornecedor:' || b.tax_id
JOIN ent c ON c.entity_id = 'cliente:' || b.tax_id"""

PRODUCT_MOVEMENT_SUMMARY_SQL = f"""WITH {L.LINES_SQL_CTE}
SELECT product_code, qty_in, value_in, qty_out, value_out,
       CAST(qty_in - qty_out AS DECIMAL(38,4)) AS net_quantity, lines, invoices
FROM (SELECT product_code,
         CAST(coalesce(sum(quantity) FILTER (WHERE note_type = 'entrada'), 0) AS DECIMAL(38,4))
           AS qty_in,
         CAST(coalesce(sum(total) FILTER (WHERE note_type = 'entrada'), 0) AS DECIMAL(38,2))
           AS value_in,
         CAST(coalesce(sum(quantity) FILTER (WHERE note_type = 'saida'), 0) AS DECIMAL(38,4))
           AS qty_out,
         CAST(coalesce(sum(total) FILTER (WHERE note_type = 'saida'), 0) AS DECIMAL(38,2))
           AS value_out,
         count(*) AS lines, count(DISTINCT note_key) AS invoices
      FROM lines GROUP BY product_code)"""

STOCK_AS_OF_MID_2024_SQL = f"""WITH {L.LEDGER_CTES},
mov_as_of AS (
  SELECT product_code, CASE WHEN note_type = 'entrada' THEN quantity ELSE -quantity END AS m
  FROM lines WHERE CAST(issued_at AS DATE) <= DATE '2024-06-30'
  UNION ALL
  SELECT product_code, q FROM acc WHERE q <> 0 AND CAST(entered_at AS DATE) <= DATE '2024-06-30')
SELECT product_code, CAST(sum(m) AS DECIMAL(38,4)) AS stock_quantity
FROM mov_as_of GROUP BY product_code"""

STOCK_SUMMARY_SQL = f"""WITH {L.LEDGER_CTES}
SELECT count(*) AS product_count,
       CAST(coalesce(sum(stock_quantity), 0) AS DECIMAL(38,4)) AS net_quantity,
       count(*) FILTER (WHERE stock_quantity < 0) AS negative_count
FROM bal"""

DASHBOARD_SUMMARY_SQL = f"""WITH {L.LEDGER_CTES},
st AS (SELECT count(*) AS product_count,
              CAST(coalesce(sum(stock_quantity), 0) AS DECIMAL(38,4)) AS net_quantity,
              count(*) FILTER (WHERE stock_quantity < 0) AS negative_count FROM bal),
mo AS (SELECT {_MONEY_SQL} FROM stored_invoices)
SELECT product_count, net_quantity, negative_count, entrada, saida,
       CAST(entrada - saida AS DECIMAL(38,2)) AS saldo, negative_count > 0 AS negative_alert
FROM st, mo"""
