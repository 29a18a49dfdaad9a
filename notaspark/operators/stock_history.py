"""Stock and price history of each product, in issue order.

Ordered per-product work uses the bucketed scans of
:mod:`notaspark.operators.windows` with the issue day as bucket: a product
present on a large share of all lines is spread over one unit of work per
(product, day), while the per-product carry table stays at one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notaspark.functions import columns as C
from notaspark.operators import ledger as L
from notaspark.operators.windows import previous_value, running_aggregates


def _day(ts: str):
    """Bucket of the ordered scans: the calendar day of a wall-clock time."""
    return F.to_date(ts)


def stock_running_balance(invoices: DataFrame) -> DataFrame:
    """Balance of each product after every invoice that moves it.

    Lines are first summed per (product, invoice); the balance is the running
    sum of those changes ordered by issue time, then key, starting at 0. The
    lines are hash-partitioned once by (product, day): the per-invoice sum and
    the running window both use that partitioning, so neither shuffles again.
    """
    lines = (L.note_lines(invoices, "note_key", "note_type", "issued_at")
             .withColumn("bucket", _day("issued_at"))
             .repartition("product_code", "bucket"))
    changes = (lines.groupBy("product_code", "bucket", "note_key", "issued_at")
               .agg(F.sum(C.signed_quantity("note_type", "quantity")).cast(C.QUANTITY_SUM)
                    .alias("change")))
    out = running_aggregates(changes, ["product_code"],
                             [F.col("issued_at"), F.col("note_key")], "bucket",
                             sums={"balance": "change"})
    return out.select("product_code", "note_key", "issued_at", "change",
                      F.col("balance").cast(C.QUANTITY_SUM).alias("balance"))


def first_negative_stock(running: DataFrame) -> DataFrame:
    """Per product that ever goes below zero: the first invoice that took it there."""
    order = F.struct("issued_at", "note_key")
    negative = F.col("balance") < 0
    first = F.struct("note_key", "issued_at", "balance")
    agg = (running.groupBy("product_code")
           .agg(F.min_by(F.when(negative, first), F.when(negative, order)).alias("first"),
                F.min("balance").alias("min_balance")))
    return (agg.where(F.col("first").isNotNull())
            .select("product_code", "first.note_key", "first.issued_at", "first.balance",
                    F.col("min_balance").cast(C.QUANTITY_SUM).alias("min_balance")))


def unit_price_changes(invoices: DataFrame) -> DataFrame:
    """Each purchase line's unit price beside the product's previous purchase price."""
    lines = (L.note_lines(invoices.where(F.col("note_type") == C.ENTRADA),
                          "note_key", "issued_at")
             .withColumn("bucket", _day("issued_at")))
    order = [F.col("issued_at"), F.col("note_key"), F.col("line_no")]
    out = previous_value(lines, ["product_code"], order, "bucket", "unit_price",
                         "previous_price", F.struct("issued_at", "note_key", "line_no"))
    prev = F.col("previous_price")
    pct = F.when(prev.isNotNull() & (prev != 0),
                 (F.col("unit_price").cast("double") - prev.cast("double"))
                 / prev.cast("double") * 100.0)
    return out.select("product_code", "note_key", "line_no", "issued_at", "unit_price",
                      "previous_price", pct.alias("change_pct"))


def monthly_stock_valuation(invoices: DataFrame, adjustments: DataFrame | None) -> DataFrame:
    """Closing stock of each product in every month it moved, valued at its last cost.

    Movements are those of the stock balances (signed lines, non-zero accepted
    adjustments) by the month they happened; the closing quantity is their
    running sum. The unit cost is the unit price of the latest purchase line up
    to that month. Rows are one per (product, month), so the per-product
    windows run over at most one row per calendar month.
    """
    facts = L.product_facts(invoices, adjustments).where(F.col("movement").isNotNull())
    monthly = (facts.groupBy("product_code", C.month_of("moved_on").alias("month"))
               .agg(F.sum("movement").cast(C.QUANTITY_SUM).alias("change")))
    buys = L.note_lines(invoices.where(F.col("note_type") == C.ENTRADA),
                        "note_key", "issued_at")
    last_cost = (buys.groupBy("product_code", C.month_of("issued_at").alias("month"))
                 .agg(F.max_by("unit_price", F.struct("issued_at", "note_key", "line_no"))
                      .alias("month_cost")))
    by_month = Window.partitionBy("product_code").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    out = (monthly.join(last_cost, ["product_code", "month"], "left")
           .withColumn("stock_quantity", F.sum("change").over(by_month).cast(C.QUANTITY_SUM))
           .withColumn("unit_cost", F.last("month_cost", ignorenulls=True).over(by_month)))
    return out.select("product_code", "month", "change", "stock_quantity", "unit_cost",
                      (F.col("stock_quantity") * F.col("unit_cost")).cast(C.MONEY_SUM)
                      .alias("stock_value"))


# ------------------------------------------- the same results in plain SQL (DuckDB)

_CHANGES_SQL = f"""WITH {L.LINES_SQL_CTE},
chg AS (
  SELECT product_code, note_key, issued_at,
         CAST(sum(CASE WHEN note_type = 'entrada' THEN quantity ELSE -quantity END)
              AS DECIMAL(38,4)) AS change
  FROM lines GROUP BY product_code, note_key, issued_at),
run AS (
  SELECT *, CAST(sum(change) OVER (PARTITION BY product_code ORDER BY issued_at, note_key
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS DECIMAL(38,4)) AS balance
  FROM chg)"""

STOCK_RUNNING_BALANCE_SQL = f"""{_CHANGES_SQL}
SELECT product_code, note_key, issued_at, change, balance FROM run"""

FIRST_NEGATIVE_STOCK_SQL = f"""{_CHANGES_SQL},
neg AS (
  SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY issued_at, note_key) AS rn
  FROM run WHERE balance < 0),
low AS (SELECT product_code, min(balance) AS min_balance FROM run GROUP BY product_code)
SELECT n.product_code, n.note_key, n.issued_at, n.balance, l.min_balance
FROM neg n JOIN low l USING (product_code) WHERE n.rn = 1"""

UNIT_PRICE_CHANGES_SQL = f"""WITH {L.LINES_SQL_CTE},
buys AS (
  SELECT product_code, note_key, line_no, issued_at, unit_price,
         lag(unit_price) OVER (PARTITION BY product_code
                               ORDER BY issued_at, note_key, line_no) AS previous_price
  FROM lines WHERE note_type = 'entrada')
SELECT *, CASE WHEN previous_price IS NOT NULL AND previous_price <> 0
               THEN (CAST(unit_price AS DOUBLE) - CAST(previous_price AS DOUBLE))
                    / CAST(previous_price AS DOUBLE) * 100.0 END AS change_pct
FROM buys"""

MONTHLY_STOCK_VALUATION_SQL = f"""WITH {L.LEDGER_CTES},
moves AS (
  SELECT product_code, CAST(date_trunc('month', issued_at) AS DATE) AS month,
         CASE WHEN note_type = 'entrada' THEN quantity ELSE -quantity END AS m
  FROM lines
  UNION ALL
  SELECT product_code, CAST(date_trunc('month', entered_at) AS DATE), q FROM acc WHERE q <> 0),
monthly AS (SELECT product_code, month, CAST(sum(m) AS DECIMAL(38,4)) AS change
            FROM moves GROUP BY product_code, month),
costs AS (
  SELECT product_code, CAST(date_trunc('month', issued_at) AS DATE) AS month,
         arg_max(unit_price, {{'t': issued_at, 'k': note_key, 'l': line_no}}) AS month_cost
  FROM lines WHERE note_type = 'entrada' GROUP BY 1, 2),
run AS (
  SELECT m.product_code, m.month, m.change,
         CAST(sum(m.change) OVER w AS DECIMAL(38,4)) AS stock_quantity,
         last(c.month_cost IGNORE NULLS) OVER w AS unit_cost
  FROM monthly m LEFT JOIN costs c USING (product_code, month)
  WINDOW w AS (PARTITION BY m.product_code ORDER BY m.month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT product_code, month, change, stock_quantity, unit_cost,
       CAST(stock_quantity * unit_cost AS DECIMAL(38,2)) AS stock_value
FROM run"""
