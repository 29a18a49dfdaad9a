"""Choosing among parsed invoice documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C


def first_valid_documents(candidates: DataFrame, *columns: str) -> DataFrame:
    """note_key and ``columns`` of the first valid document, in import order, of each access key.

    The first is a minimum that combines map-side, so the empty key of all documents
    without one does not gather in one task.
    """
    first = F.min_by(F.struct(*columns), C.import_order()).alias("first")
    return (candidates.where(F.col("reason").isNull()).groupBy("note_key").agg(first)
            .select("note_key", "first.*"))
