"""Purchase planning: outbound demand forecasts and reorder suggestions.

Both work on monthly outbound quantities per product. Months without sales
count as zero: the trend is a least-squares line fitted in closed form from
per-product sums (Σq, Σt·q), where the month index t runs over a fixed
window, so missing months need no generated rows and everything is one
aggregation per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators import ledger as L


def monthly_outbound(invoices: DataFrame) -> DataFrame:
    """Outbound quantity per (product_code, month)."""
    lines = L.note_lines(invoices.where(F.col("note_type") == C.SAIDA), "issued_at")
    return (lines.groupBy("product_code", C.month_of("issued_at").alias("month"))
            .agg(F.sum("quantity").cast("double").alias("qty")))


def _trend(invoices: DataFrame, window_months: int) -> DataFrame:
    """Per product: mean monthly outbound quantity and least-squares slope.

    The window is the last ``window_months`` calendar months up to the latest
    month with a real issue date (imputed import times do not move it).
    """
    n = window_months
    last_month = (invoices.where(~F.col("date_imputed"))
                  .agg(F.max(C.month_of("issued_at"))).scalar())
    monthly = monthly_outbound(invoices)
    t = (F.lit(n - 1) - F.months_between(last_month, F.col("month")).cast("int"))
    windowed = monthly.withColumn("t", t).where((F.col("t") >= 0) & (F.col("t") < n))
    s_t = n * (n - 1) / 2.0
    s_tt = (n - 1) * n * (2 * n - 1) / 6.0
    denom = n * s_tt - s_t * s_t
    agg = (windowed.groupBy("product_code")
           .agg(F.sum("qty").alias("s_q"), F.sum(F.col("t") * F.col("qty")).alias("s_tq"),
                F.count(F.lit(1)).alias("months_with_sales")))
    slope = (F.lit(n) * F.col("s_tq") - F.lit(s_t) * F.col("s_q")) / F.lit(denom) \
        if denom else F.lit(0.0)
    return (agg.withColumn("slope", slope)
            .withColumn("mean_qty", F.col("s_q") / F.lit(float(n)))
            .withColumn("intercept", (F.col("s_q") - F.col("slope") * F.lit(s_t)) / F.lit(float(n)))
            .withColumn("last_month", F.lit(last_month)))


def demand_forecast(invoices: DataFrame, horizon: int = 3, window_months: int = 12) -> DataFrame:
    """Forecast outbound quantity per product for the next ``horizon`` months.

    One row per (product_code, forecast_month): the fitted trend line extended
    past the last month, floored at zero, beside the window's mean.
    """
    trend = _trend(invoices, window_months)
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    rows = trend.select("*", h)
    at = F.col("intercept") + F.col("slope") * (F.lit(window_months - 1) + F.col("h"))
    return rows.select(
        "product_code",
        F.add_months(F.col("last_month"), F.col("h")).alias("forecast_month"),
        F.greatest(at, F.lit(0.0)).alias("forecast_quantity"),
        F.col("mean_qty").alias("mean_monthly_quantity"),
        "slope", "months_with_sales")


def supplier_reorder_suggestions(invoices: DataFrame, adjustments: DataFrame | None,
                                 cover_months: float = 2.0, window_months: int = 3) -> DataFrame:
    """Purchase suggestions per product with the supplier to buy from.

    Target stock is ``cover_months`` of the recent monthly sales pace; the
    suggestion is the shortfall of current stock, rounded up. The supplier is
    the one that delivered the largest quantity of the product (latest
    purchase breaks ties), with its last unit price.
    """
    pace = _trend(invoices, window_months).select("product_code",
                                                  F.col("mean_qty").alias("monthly_pace"))
    stock = L.stock_balances(invoices, adjustments)
    buys = L.note_lines(invoices.where(F.col("note_type") == C.ENTRADA), "tax_id", "entity_name",
                        "issued_at", "note_key")
    per_supplier = (buys.groupBy("product_code", "tax_id")
                    .agg(F.sum("quantity").alias("bought"),
                         F.max_by(F.struct("unit_price", "entity_name"),
                                  F.struct("issued_at", "note_key", "line_no")).alias("last"),
                         F.max("issued_at").alias("last_bought")))
    best = (per_supplier.groupBy("product_code")
            .agg(F.max_by(F.struct(F.col("tax_id"), F.col("last.entity_name").alias("name"),
                                   F.col("last.unit_price").alias("price")),
                          F.struct("bought", "last_bought", "tax_id")).alias("s")))
    target = F.col("monthly_pace") * F.lit(cover_months)
    have = F.coalesce(F.col("stock_quantity").cast("double"), F.lit(0.0))
    # Products below zero need stock even if none was sold lately.
    out = (pace.join(stock, "product_code", "full").join(best, "product_code", "inner")
           .withColumn("monthly_pace", F.coalesce("monthly_pace", F.lit(0.0)))
           .withColumn("suggested_quantity", F.ceil(target - have).cast("bigint")))
    return (out.where(F.col("suggested_quantity") > 0)
            .select("product_code",
                    F.coalesce("stock_quantity", F.lit(0).cast(C.QUANTITY_SUM))
                    .alias("stock_quantity"),
                    "monthly_pace", "suggested_quantity",
                    F.concat(F.lit(C.SUPPLIER + ":"), F.col("s.tax_id")).alias("supplier_id"),
                    F.col("s.name").alias("supplier_name"),
                    F.col("s.price").alias("last_unit_price"),
                    (F.col("suggested_quantity").cast("double") * F.col("s.price").cast("double"))
                    .alias("estimated_cost")))


def supplier_share(invoices: DataFrame, entities: DataFrame) -> DataFrame:
    """Each supplier's share of every product's purchased quantity.

    One row per (product, supplier) with purchases: quantity, value, lines,
    share of the product's purchased quantity (null when that is 0), and
    whether it is the product's main supplier (largest quantity, then the
    smallest id). Two aggregations and equi-joins; no per-product window, so
    a product bought from very many suppliers is not gathered in one task.
    """
    buys = L.note_lines(invoices.where(F.col("note_type") == C.ENTRADA), "tax_id")
    per_supplier = (buys.groupBy("product_code", "tax_id")
                    .agg(F.sum("quantity").cast(C.QUANTITY_SUM).alias("quantity"),
                         F.sum("total").cast(C.MONEY_SUM).alias("value"),
                         F.count(F.lit(1)).alias("lines"))
                    .withColumn("supplier_id", C.entity_id(F.lit(C.ENTRADA), F.col("tax_id"))))
    per_product = (per_supplier.groupBy("product_code")
                   .agg(F.sum("quantity").alias("product_quantity"),
                        F.max("quantity").alias("main_quantity")))
    first_main = (per_supplier.join(per_product, "product_code")
                  .where(F.col("quantity") == F.col("main_quantity"))
                  .groupBy("product_code").agg(F.min("supplier_id").alias("main_supplier")))
    share = F.when(F.col("product_quantity") != 0,
                   F.col("quantity").cast("double") / F.col("product_quantity").cast("double"))
    return (per_supplier.join(per_product, "product_code")
            .join(first_main, "product_code")
            .join(L.entity_names(entities).withColumnRenamed("entity_id", "supplier_id")
                  .withColumnRenamed("entity_name", "supplier_name"), "supplier_id", "left")
            .select("product_code", "supplier_id", "supplier_name", "quantity", "value",
                    "lines", share.alias("share"),
                    (F.col("supplier_id") == F.col("main_supplier")).alias("is_main")))


SUPPLIER_SHARE_SQL = f"""WITH {L.LINES_SQL_CTE}, {L.ENTITIES_SQL_CTE},
per_supplier AS (
  SELECT product_code, 'fornecedor:' || tax_id AS supplier_id,
         CAST(sum(quantity) AS DECIMAL(38,4)) AS quantity,
         CAST(sum(total) AS DECIMAL(38,2)) AS value, count(*) AS lines
  FROM (SELECT l.*, s.tax_id FROM lines l JOIN stored_invoices s USING (note_key))
  WHERE note_type = 'entrada' GROUP BY 1, 2),
per_product AS (SELECT product_code, sum(quantity) AS product_quantity,
                       max(quantity) AS main_quantity FROM per_supplier GROUP BY 1),
main AS (SELECT p.product_code, min(p.supplier_id) AS main_supplier
         FROM per_supplier p JOIN per_product q USING (product_code)
         WHERE p.quantity = q.main_quantity GROUP BY 1)
SELECT p.product_code, p.supplier_id, e.name AS supplier_name, p.quantity, p.value, p.lines,
       CASE WHEN q.product_quantity <> 0
            THEN CAST(p.quantity AS DOUBLE) / CAST(q.product_quantity AS DOUBLE) END AS share,
       p.supplier_id = m.main_supplier AS is_main
FROM per_supplier p JOIN per_product q USING (product_code) JOIN main m USING (product_code)
LEFT JOIN ent e ON e.entity_id = p.supplier_id"""
