"""Cost of goods sold and age of goods in stock, first in, first out.

Bought and sold units of a product queue in the order of issue, and the k-th unit sold
costs what the k-th unit bought did. The cost of the first k units bought is a running
total that is straight between two purchases, so a sold line costs the difference of its
values at the line's two ends. Finding the purchase that an end falls into is a running
maximum over purchases and ends together; no sale meets all purchases of its product.

Both running passes cut a product's rows into buckets, so a product with a large share
of all lines is spread over tasks. Sums are whole numbers of the smallest units, since
decimals of 38 digits would lose places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators import ledger as L
from notaspark.operators.windows import running_aggregates

WHOLE = "decimal(38,0)"
EVENTS_PER_BUCKET = 50_000


def _in_units(c: Column | str, digits: int) -> Column:
    """A decimal with ``digits`` places as a whole number of its smallest unit."""
    return (C.col_of(c) * F.lit(10 ** digits).cast(WHOLE)).cast(WHOLE)


def _cents(c: Column) -> Column:
    """Money from units of 1e-14, rounded half-up to cents."""
    half, cent = F.lit(5 * 10 ** 11).cast(WHOLE), F.lit(10 ** 12).cast(WHOLE)
    size = F.abs(c) + half
    whole = ((size - size % cent) / cent).cast("decimal(36,0)")
    return (F.when(c < 0, -whole).otherwise(whole) * F.lit("0.01").cast("decimal(2,2)")).cast(C.MONEY_SUM)


def _quantity(c: Column) -> Column:
    """A quantity from units of 1e-4."""
    return (c * F.lit("0.0001").cast("decimal(4,4)")).cast(C.QUANTITY_SUM)


def queued_lines(invoices: DataFrame) -> DataFrame:
    """Lines with a code and a quantity above 0, with ``upto``, the units of their product
    bought or sold up to and including the line, and ``spent_upto``, what these were billed at.
    """
    lines = L.note_lines(invoices, "note_key", "note_type", "issued_at").where(
        F.col("product_code").isNotNull() & (F.col("quantity") > 0))
    price = F.coalesce("unit_price", F.lit(0).cast(C.UNIT_PRICE))
    lines = lines.select(
        "product_code", "note_key", "line_no", "issued_at", "quantity", F.col("total").alias("revenue"),
        (F.col("note_type") == C.ENTRADA).alias("bought"), C.month_of("issued_at").alias("month"),
        _in_units("quantity", 4).alias("units"), _in_units(price, 10).alias("price"))
    lines = lines.withColumn("spent", (F.col("units") * F.col("price")).cast(WHOLE))
    return running_aggregates(
        lines, ["product_code", "bought"], [F.col("issued_at"), F.col("note_key"), F.col("line_no")],
        "month", sums={"upto": "units", "spent_upto": "spent"})


def stock_ageing(invoices: DataFrame, as_of) -> DataFrame:
    """Purchased lines with units left at the end of a day, their age and what they cost.

    Goods bought first are sold first, so the units left are the last ones bought. Returns
    note_key, line_no, product_code, issued_at, age_days, quantity_left and value_left.
    """
    lines = queued_lines(invoices.where(C.issued_within(None, as_of)))
    sold = lines.where("not bought").groupBy("product_code").agg(F.sum("units").cast(WHOLE).alias("sold"))
    left = F.least("units", F.col("upto") - F.coalesce("sold", F.lit(0).cast(WHOLE)))
    held = lines.where("bought").join(sold, "product_code", "left").withColumn("left", left.cast(WHOLE)).where("left > 0")
    return held.select(
        "note_key", "line_no", "product_code", "issued_at",
        F.date_diff(F.lit(C.as_date(as_of)), F.to_date("issued_at")).alias("age_days"),
        _quantity(F.col("left")).alias("quantity_left"), _cents(F.col("left") * F.col("price")).alias("value_left"))


def fifo_cost_of_sales(invoices: DataFrame) -> DataFrame:
    """Cost and gross profit of every sold line.

    Returns note_key, line_no, product_code, quantity, revenue, costed_quantity (what of
    it is matched to bought units), cost and profit, which is null unless all of the line
    is matched. Lines without a code or a quantity above 0 take no part.
    """
    queues = queued_lines(invoices).withColumn("from", F.col("upto") - F.col("units"))
    totals = queues.groupBy("product_code").agg(
        F.coalesce(F.sum(F.when(F.col("bought"), F.col("units"))), F.lit(0)).cast(WHOLE).alias("supply"),
        F.count("*").alias("lines"))
    queues = queues.join(totals, "product_code")

    purchase = F.struct(F.col("from").alias("from"), (F.col("spent_upto") - F.col("spent")).alias("before"), "price")
    bought = queues.where("bought").select(
        "product_code", "supply", "lines", F.col("from").alias("at"), purchase.alias("purchase"),
        *[F.lit(None).cast(queues.schema[c].dataType).alias(c) for c in SALE], F.lit(0).alias("side"))
    ends = F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(-1).alias("side")),
                             F.struct(F.col("upto").alias("at"), F.lit(1).alias("side")))).alias("end")
    sold = (queues.where("not bought").select("product_code", "supply", "lines", *SALE, ends)
            .select("product_code", "supply", "lines", F.least("end.at", "supply").alias("at"),
                    F.lit(None).cast(bought.schema["purchase"].dataType).alias("purchase"), *SALE, "end.side"))
    share = F.when(F.col("supply") > 0, F.col("at").cast("double") / F.col("supply").cast("double")).otherwise(0.0)
    events = bought.unionByName(sold).withColumn(
        "bucket", F.floor(share * F.ceil(F.col("lines") / EVENTS_PER_BUCKET)))
    # Where a purchase and an end of a sale meet, both sides give the same cost.
    order = [F.col("at"), F.abs("side"), F.col("note_key"), F.col("line_no"), F.col("side")]
    found = running_aggregates(events, ["product_code"], order, "bucket", maxes={"into": "purchase"})
    cost = F.coalesce(F.col("into.before") + (F.col("at") - F.col("into.from")) * F.col("into.price"), F.lit(0))
    lines = (found.where("side != 0").groupBy("product_code", *SALE).agg(
        F.sum(F.col("at") * F.col("side")).cast(WHOLE).alias("units"),
        F.sum(cost.cast(WHOLE) * F.col("side")).cast(WHOLE).alias("cost")))
    out = lines.select("note_key", "line_no", "product_code", "quantity", "revenue",
                       _quantity(F.col("units")).alias("costed_quantity"), _cents(F.col("cost")).alias("cost"))
    profit = F.when(F.col("costed_quantity") == F.col("quantity"), F.col("revenue") - F.col("cost"))
    return out.withColumn("profit", profit.cast(C.MONEY_SUM))


# What names a sold line; its place in the queue tells repeated rows apart.
SALE = ["note_key", "line_no", "quantity", "revenue", "from"]
