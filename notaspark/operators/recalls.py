"""Following recalled goods from their suppliers to the customers who have them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators.documents import first_valid_documents


def trace_recalled_lots(documents: DataFrame, made_from, made_to) -> DataFrame:
    """One row per lot on an invoice line that was made from ``made_from`` to ``made_to``.

    ``documents`` are parsed invoices with ``lots`` and the reject ``reason``. Purchases
    name the supplier, sales the customer to warn. Of documents that share an access key
    only the first in import order counts. Lots of other days are dropped before documents
    are shuffled; a lot without a valid date of manufacture is never traced.
    """
    made = lambda lot: lot["made_on"].between(F.lit(C.as_date(made_from)), F.lit(C.as_date(made_to)))
    first = first_valid_documents(documents.withColumn("lots", F.filter("lots", made)),
                                  "note_type", "tax_id", "entity_name", "lots")
    lots = first.select("note_key", "note_type", "tax_id", "entity_name", F.explode("lots").alias("l"))
    return lots.select("note_key", "l.line_no", "l.lot_no", "l.product_code", "l.lot", "l.made_on",
                       "note_type", "tax_id", "entity_name", "l.quantity")
