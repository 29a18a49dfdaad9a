"""Analyses of the ledger: Pareto classes, margins, price outliers, sketches, samples.

Approximate operators use Spark's mergeable sketches (HyperLogLog for
distinct counts, Greenwald-Khanna for quantiles), so each task summarises its
rows and only small sketches cross the network.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notaspark.functions import columns as C
from notaspark.operators import ledger as L
from notaspark.operators.windows import running_aggregates

ABC_A_SHARE = 0.8    # class A: products up to 80% of cumulative sales value
ABC_B_SHARE = 0.95   # class B: up to 95%; the rest is class C
VALUE_BUCKETS = 256  # quantile buckets for the distributed running share


def abc_classification(invoices: DataFrame) -> DataFrame:
    """Products ranked by sales value with cumulative share and A/B/C class.

    The running share is a global ordered scan. Instead of one task holding
    every product, products are cut into value buckets at approximate
    quantiles (buckets keep the descending order), and the running sum runs per
    bucket plus the carry of all larger-valued buckets.
    """
    sales = (L.note_lines(invoices.where(F.col("note_type") == C.SAIDA))
             .groupBy("product_code")
             .agg(F.sum("total").cast(C.MONEY_SUM).alias("sales_value")))
    probs = [i / VALUE_BUCKETS for i in range(1, VALUE_BUCKETS)]
    bounds = sales.agg(F.percentile_approx(F.col("sales_value").cast("double"), probs, 10000)
                       ).scalar()
    # Bucket 0 holds the largest values, so ascending bucket = descending value.
    bucketed = (sales.withColumn("bounds", bounds)
                .withColumn("bucket", F.size(F.filter(
                    "bounds", lambda b: b > F.col("sales_value").cast("double"))))
                .drop("bounds"))
    order = [F.col("sales_value").desc(), F.col("product_code").asc()]
    ranked = running_aggregates(
        bucketed.withColumn("one", F.lit(1).cast("bigint")), [], order, "bucket",
        sums={"running_value": "sales_value", "rank": "one"})
    grand = sales.agg(F.sum("sales_value")).scalar()
    out = ranked.withColumn("cum_share", F.when(grand != 0, F.col("running_value").cast("double")
                                                / grand.cast("double")))
    cls = (F.when((F.col("cum_share") <= ABC_A_SHARE) | (F.col("rank") == 1), F.lit("A"))
           .when(F.col("cum_share") <= ABC_B_SHARE, F.lit("B")).otherwise(F.lit("C")))
    return out.select("product_code", "sales_value", F.col("rank").cast("int").alias("rank"),
                      "cum_share", cls.alias("abc_class"))


def product_margin(invoices: DataFrame) -> DataFrame:
    """Average purchase cost and sale price per product and the implied margin."""
    lines = L.note_lines(invoices, "note_type")
    inbound = F.col("note_type") == C.ENTRADA
    agg = (lines.groupBy("product_code")
           .agg(F.sum(F.when(inbound, F.col("total"))).alias("v_in"),
                F.sum(F.when(inbound, F.col("quantity"))).alias("q_in"),
                F.sum(F.when(~inbound, F.col("total"))).alias("v_out"),
                F.sum(F.when(~inbound, F.col("quantity"))).alias("q_out")))
    avg_cost = F.when(F.col("q_in") != 0, F.col("v_in").cast("double") / F.col("q_in").cast("double"))
    avg_price = F.when(F.col("q_out") != 0,
                       F.col("v_out").cast("double") / F.col("q_out").cast("double"))
    qty_sold = F.coalesce(F.col("q_out"), F.lit(0)).cast(C.QUANTITY_SUM)
    return (agg.select("product_code", avg_cost.alias("avg_cost"), avg_price.alias("avg_price"),
                       qty_sold.alias("qty_sold"))
            .withColumn("margin", (F.col("avg_price") - F.col("avg_cost"))
                        * F.col("qty_sold").cast("double")))


def price_outliers(invoices: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines priced above factor x or below 1/factor of their group's lower median.

    The lower median (value at position ceil(n/2)) is exact: prices are first
    counted per (product, direction, price), then a running count over the
    distinct prices finds the median position. Distinct prices per group are
    far fewer than lines, and the lines never gather in one task.
    """
    lines = L.note_lines(invoices, "note_key", "note_type")
    group = ["product_code", "note_type"]
    counts = lines.groupBy(*group, "unit_price").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group).orderBy("unit_price").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(*group)
    cum = (counts.withColumn("cum", F.sum("n").over(w))
           .withColumn("group_n", F.sum("n").over(totals)))
    medians = (cum.where(F.col("cum") >= F.ceil(F.col("group_n") / 2))
               .groupBy(*group).agg(F.min("unit_price").alias("median_price")))
    joined = lines.join(medians, group, "inner")
    ratio = F.when(F.col("median_price") != 0,
                   F.col("unit_price").cast("double") / F.col("median_price").cast("double"))
    times = F.lit(Decimal(str(factor)))       # exact: a price at the limit is no outlier
    far = (F.col("unit_price") > times * F.col("median_price")) | \
          (times * F.col("unit_price") < F.col("median_price"))
    return (joined.where((F.col("median_price") > 0) & far)
            .select("note_key", "line_no", "product_code", "note_type", "unit_price",
                    "median_price", ratio.alias("ratio")))


def approx_distinct_products_by_month(invoices: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct product codes per issue month and direction (HLL sketch).

    With 2^14 registers the relative error is about 0.8%; small counts are
    exact because the sketch keeps individual hashes until it fills.
    """
    lines = L.note_lines(invoices, "issued_at", "note_type")
    return (lines.groupBy(C.month_of("issued_at").alias("month"), "note_type")
            .agg(F.hll_sketch_agg(F.xxhash64("product_code"), lg_config_k).alias("sketch"))
            .select("month", "note_type",
                    F.round(F.hll_sketch_estimate("sketch")).cast("bigint")
                    .alias("distinct_products")))


def approx_unit_price_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile purchase unit price per product (GK sketch).

    Returned values occur among the product's prices; their rank error is at
    most 1/accuracy of the line count.
    """
    lines = L.note_lines(invoices.where(F.col("note_type") == C.ENTRADA))
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (lines.groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("product_code", "lines",
                    F.col("q")[0].cast(C.UNIT_PRICE).alias("p50"),
                    F.col("q")[1].cast(C.UNIT_PRICE).alias("p90")))


def heavy_hitter_products(invoices: DataFrame, threshold: float) -> DataFrame:
    """Products with at least ``threshold`` of all invoice lines.

    Per-product counts combine map-side (a hot product is one counter per
    task); the grand total is a scalar subquery summed from those counts.
    """
    counts = (L.note_lines(invoices).groupBy("product_code")
              .agg(F.count(F.lit(1)).alias("lines_estimate")))
    total = counts.agg(F.sum("lines_estimate")).scalar()
    return (counts.where(F.col("lines_estimate") >= total * F.lit(threshold))
            .select("product_code", "lines_estimate"))


def audit_sample(invoices: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """Each invoice chosen independently with probability ``fraction``.

    The draw is a hash of the access key and the seed, so the same seed gives
    the same sample however the table is split into files and partitions.
    """
    chosen = invoices.where(C.uniform_hash(seed, "note_key") < F.lit(fraction))
    return chosen.select("note_key", C.month_of("issued_at").alias("month"), "note_type",
                         "total")


# ------------------------------------------- the same results in plain SQL (DuckDB)

ABC_CLASSIFICATION_SQL = f"""WITH {L.LINES_SQL_CTE},
sales AS (SELECT product_code, CAST(sum(total) AS DECIMAL(38,2)) AS sales_value
          FROM lines WHERE note_type = 'saida' GROUP BY product_code),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY sales_value DESC, product_code) AS rank,
         CAST(sum(sales_value) OVER (ORDER BY sales_value DESC, product_code
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(sales_value) OVER () AS DOUBLE) AS cum_share
  FROM sales)
SELECT product_code, sales_value, CAST(rank AS INTEGER) AS rank, cum_share,
       CASE WHEN cum_share <= 0.8 OR rank = 1 THEN 'A' WHEN cum_share <= 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked"""

PRODUCT_MARGIN_SQL = f"""WITH {L.LINES_SQL_CTE},
sums AS (
  SELECT product_code,
         sum(total) FILTER (WHERE note_type = 'entrada') AS v_in,
         sum(quantity) FILTER (WHERE note_type = 'entrada') AS q_in,
         sum(total) FILTER (WHERE note_type = 'saida') AS v_out,
         sum(quantity) FILTER (WHERE note_type = 'saida') AS q_out
  FROM lines GROUP BY product_code),
avgs AS (
  SELECT product_code,
         CASE WHEN q_in <> 0 THEN CAST(v_in AS DOUBLE) / CAST(q_in AS DOUBLE) END AS avg_cost,
         CASE WHEN q_out <> 0 THEN CAST(v_out AS DOUBLE) / CAST(q_out AS DOUBLE) END AS avg_price,
         CAST(coalesce(q_out, 0) AS DECIMAL(38,4)) AS qty_sold
  FROM sums)
SELECT *, (avg_price - avg_cost) * CAST(qty_sold AS DOUBLE) AS margin FROM avgs"""

PRICE_OUTLIERS_SQL = f"""WITH {L.LINES_SQL_CTE},
med AS (SELECT product_code, note_type, quantile_disc(unit_price, 0.5) AS median_price
        FROM lines GROUP BY product_code, note_type)
SELECT l.note_key, l.line_no, l.product_code, l.note_type, l.unit_price, m.median_price,
       CAST(l.unit_price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio
FROM lines l JOIN med m USING (product_code, note_type)
WHERE m.median_price > 0
  AND (l.unit_price > m.median_price * 3 OR l.unit_price < m.median_price / 3)"""

HEAVY_HITTER_PRODUCTS_1PCT_SQL = f"""WITH {L.LINES_SQL_CTE},
counts AS (SELECT product_code, count(*) AS lines_estimate FROM lines GROUP BY product_code)
SELECT product_code, lines_estimate FROM counts
WHERE lines_estimate >= (SELECT sum(lines_estimate) FROM counts) * 0.01"""
