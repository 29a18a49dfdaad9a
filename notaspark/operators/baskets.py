"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators import ledger as L
from notaspark.session import materialize


def products_sold_together(invoices: DataFrame, min_invoices: int = 5) -> DataFrame:
    """Pairs of products on the same sales invoice more often than chance.

    Returns product_a, product_b, invoices (with both), invoices_a, invoices_b and lift,
    how many times more often than if they were bought independently. A product counts
    once per invoice.

    A pair is no more frequent than its rarer product, so products on fewer than
    ``min_invoices`` invoices are dropped before any pair is formed. Pairs are then formed
    within one invoice, whose lines the invoice format limits to 990, and counted map-side.
    """
    sales = invoices.where(F.col("note_type") == C.SAIDA)
    sold = materialize(L.note_lines(sales, "note_key").where(F.col("product_code").isNotNull())
                       .select("note_key", "product_code").distinct(), "sold")
    considered = sold.select("note_key").distinct().count()
    frequent = sold.groupBy("product_code").agg(F.count("*").alias("n")).where(F.col("n") >= min_invoices)
    baskets = (sold.join(frequent, "product_code").groupBy("note_key")
               .agg(F.sort_array(F.collect_list(F.struct("product_code", "n"))).alias("products"))
               .where(F.size("products") > 1))
    first = baskets.select("products", F.posexplode("products").alias("at", "a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = (first.select("a", F.explode(later).alias("b"))
             .groupBy(F.col("a.product_code").alias("product_a"), F.col("b.product_code").alias("product_b"),
                      F.col("a.n").alias("invoices_a"), F.col("b.n").alias("invoices_b"))
             .agg(F.count("*").alias("invoices")).where(F.col("invoices") >= min_invoices))
    lift = F.col("invoices").cast("double") * considered / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return (pairs.withColumn("lift", lift).where("lift > 1")
            .select("product_a", "product_b", "invoices", "invoices_a", "invoices_b", "lift"))
