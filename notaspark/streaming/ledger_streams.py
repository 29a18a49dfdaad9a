"""Continuously maintained ledger aggregates over arriving invoices and adjustments.

Invoices may arrive long after they were issued, and re-sent keys at any age,
so no watermark is used: state is keyed by issue month (bounded by the
calendar) or by product code (bounded by the catalogue), and a late invoice
updates its own month. State lives in the checkpoint folder, so a restarted
query resumes where it stopped without losing or double-counting a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notaspark.functions import columns as C
from notaspark.operators import ledger as L
from notaspark.streaming.sinks import latest_per_key, latest_snapshot, start_aggregation, write_epoch

MONTHLY_COLUMNS = ["month", "entrada", "saida", "saldo", "invoices"]

# Parts of the state: it holds a few hundred months at most, or one small row per product.
MONTH_PARTITIONS = 2
PRODUCT_PARTITIONS = 16


def monthly_totals(invoice_stream: DataFrame) -> DataFrame:
    """Streaming monthly purchases, sales, balance and invoice count."""
    inbound = F.col("note_type") == C.ENTRADA
    agg = (invoice_stream.groupBy(C.month_of("issued_at").alias("month"))
           .agg(F.sum(F.when(inbound, F.col("total"))).alias("e"),
                F.sum(F.when(~inbound, F.col("total"))).alias("s"),
                F.count(F.lit(1)).alias("invoices")))
    zero = F.lit(0).cast(C.MONEY_SUM)
    return agg.select(
        "month",
        F.coalesce(F.col("e").cast(C.MONEY_SUM), zero).alias("entrada"),
        F.coalesce(F.col("s").cast(C.MONEY_SUM), zero).alias("saida"),
        (F.coalesce(F.col("e"), zero) - F.coalesce(F.col("s"), zero)).cast(C.MONEY_SUM)
        .alias("saldo"),
        "invoices")


def start_monthly_totals(invoice_stream: DataFrame, checkpoint_dir: str, output_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run :func:`monthly_totals`; each epoch writes the complete (month-sized) table."""
    writer = (monthly_totals(invoice_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, epoch: write_epoch(df, output_dir, epoch)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_aggregation(invoice_stream.sparkSession, writer, MONTH_PARTITIONS)


def read_monthly_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_snapshot(spark, output_dir).select(*MONTHLY_COLUMNS)


def stock_movement_stream(invoice_stream: DataFrame,
                          adjustment_stream: DataFrame | None) -> DataFrame:
    """Signed movements of arriving invoice lines and accepted adjustments.

    Of the invoices, only note_type and the product_code and quantity of items are needed.
    """
    lines = (invoice_stream.select("note_type", F.explode("items").alias("line"))
             .select("line.product_code",
                     C.signed_quantity("note_type", "line.quantity").cast(C.QUANTITY_SUM)
                     .alias("movement")))
    if adjustment_stream is None:
        return lines
    adj = (L.accepted_adjustments(adjustment_stream).where(F.col("quantity") != 0)
           .select("product_code", F.col("quantity").cast(C.QUANTITY_SUM).alias("movement")))
    return lines.unionByName(adj)


def stock_balances_stream(invoice_stream: DataFrame,
                          adjustment_stream: DataFrame | None) -> DataFrame:
    """Streaming stock per product; sums are order-independent, so arrival order is free."""
    return (stock_movement_stream(invoice_stream, adjustment_stream)
            .groupBy("product_code")
            .agg(F.sum("movement").cast(C.QUANTITY_SUM).alias("stock_quantity")))


def start_stock_balances(invoice_stream: DataFrame, adjustment_stream: DataFrame | None,
                         checkpoint_dir: str, output_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run :func:`stock_balances_stream` in update mode; each epoch writes changed products."""
    writer = (stock_balances_stream(invoice_stream, adjustment_stream)
              .writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, epoch: write_epoch(df, output_dir, epoch)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_aggregation(invoice_stream.sparkSession, writer, PRODUCT_PARTITIONS)


def read_stock_balances(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_per_key(spark, output_dir, ["product_code"], ["stock_quantity"])
