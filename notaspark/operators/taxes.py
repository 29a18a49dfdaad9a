"""Tax and numbering reports for the authorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators.documents import first_valid_documents
from notaspark.operators.windows import previous_value

NUMBERS_PER_BUCKET = 100_000


def icms_tax_book(documents: DataFrame) -> DataFrame:
    """Lines, goods value and ICMS tax per month, direction and operation code (CFOP).

    ``documents`` are parsed invoices with ``taxes`` and the reject ``reason``. Of those
    that share an access key only the first in import order counts; month is null where
    the issue date is unusable.
    """
    first = first_valid_documents(documents, "issued_at", "note_type", "taxes")
    lines = first.select(C.month_of("issued_at").alias("month"), "note_type", F.explode("taxes").alias("tax"))
    return lines.groupBy("month", "note_type", F.col("tax.cfop").alias("cfop")).agg(
        F.count("*").alias("lines"), F.sum("tax.value").cast(C.MONEY_SUM).alias("value"),
        F.sum("tax.icms").cast(C.MONEY_SUM).alias("icms"))


def invoice_number_gaps(invoices: DataFrame) -> DataFrame:
    """Ranges of missing numbers in the company's own sales invoices.

    Issuer, model, series and number are read from access keys of 44 digits; each
    series counts by itself, from its lowest to its highest number present. A company may
    have a single series, so numbers are compared in ranges of ``NUMBERS_PER_BUCKET``, and
    only the last number of each range is carried over to the next.
    """
    own = invoices.where((F.col("note_type") == C.SAIDA) & F.col("note_key").rlike(r"^[0-9]{44}\z"))
    series = ["issuer", "model", "series"]
    numbers = own.select(
        F.substring("note_key", 7, 14).alias("issuer"), F.substring("note_key", 21, 2).alias("model"),
        F.substring("note_key", 23, 3).alias("series"), F.substring("note_key", 26, 9).cast("long").alias("number")).distinct()
    numbers = numbers.withColumn("range", F.floor(F.col("number") / NUMBERS_PER_BUCKET))
    steps = previous_value(numbers, series, [F.col("number")], "range", "number", "before", F.struct("number"))
    return steps.where(F.col("number") - F.col("before") > 1).select(
        *series, (F.col("before") + 1).alias("first_missing"), (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - F.col("before") - 1).alias("missing"))


def double_billed_invoices(invoices: DataFrame, days: int = 30) -> DataFrame:
    """Purchases whose supplier billed the same total at most ``days`` days before.

    Returns note_key, previous_key, tax_id, total, days_apart and same_items. Each invoice
    is compared with the one just before it of the same supplier and total; a fixed
    monthly bill is split by month.
    """
    content = F.transform("items", lambda x: F.struct(*[x[c] for c in (
        "product_code", "description", "quantity", "unit_price", "total")]))
    bills = invoices.where((F.col("note_type") == C.ENTRADA) & (F.col("total") > 0) & (F.col("tax_id") != "")).select(
        "note_key", "tax_id", "total", "issued_at", C.month_of("issued_at").alias("month"),
        F.struct("note_key", "issued_at", content.alias("content")).alias("bill"))
    steps = previous_value(bills, ["tax_id", "total"], [F.col("issued_at"), F.col("note_key")], "month", "bill", "before",
                           F.struct("issued_at", "note_key"))
    apart = F.date_diff(F.to_date("issued_at"), F.to_date("before.issued_at"))
    return steps.where(apart <= days).select(
        "note_key", F.col("before.note_key").alias("previous_key"), "tax_id", "total", apart.alias("days_apart"),
        (F.col("bill.content") == F.col("before.content")).alias("same_items"))
