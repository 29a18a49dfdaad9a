"""Writing the derived ledger tables and incremental stock snapshots.

The stored invoices and the stock adjustments are the only facts; the notes,
note items, entities, products and inventory tables are rebuilt from them in
one job. Stock can also be carried forward: the balances of a cutoff run plus
the movements of later runs equal a full recomputation, so a daily job only
reads what arrived since the last snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators import ledger as L
from notaspark.session import materialize

TABLES = ("notes", "note_items", "entities", "products", "inventory")


def ledger_tables(invoices: DataFrame, adjustments: DataFrame | None,
                  reuse: bool = False) -> dict[str, DataFrame]:
    """The five derived tables as lazy DataFrames.

    Products and inventory come from one aggregation; with ``reuse`` it is
    computed once (checkpointed) for both.
    """
    products = L.product_ledger(invoices, adjustments)
    if reuse:
        products = materialize(products)
    return {
        "notes": L.notes_table(invoices),
        "note_items": L.extract_items(invoices),
        "entities": L.build_entities(invoices),
        "products": products.select("product_code", "description"),
        "inventory": products.where(F.col("movements") > 0)
                             .select("product_code", "stock_quantity"),
    }


def rebuild_ledger_tables(invoices: DataFrame, adjustments: DataFrame | None,
                          out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write note_items, entities, products and inventory below ``out_dir``; return notes.

    Notes are partitioned by issue month so period reports prune files.
    ``out_dir`` should be a new folder: existing tables are not replaced.
    """
    tables = ledger_tables(invoices, adjustments, reuse=True)
    for name in ("note_items", "entities", "products", "inventory"):
        tables[name].write.mode(mode).parquet(f"{out_dir.rstrip('/')}/{name}")
    notes = tables["notes"]
    (notes.withColumn("issue_month", C.month_of("issued_at"))
     .write.mode(mode).partitionBy("issue_month").parquet(f"{out_dir.rstrip('/')}/notes"))
    return notes


def movements_after(invoices: DataFrame, adjustments: DataFrame | None,
                    cutoff_batch: int) -> DataFrame:
    """Signed stock movements of runs after ``cutoff_batch`` (lines and adjustments)."""
    later_inv = invoices.where(F.col("batch_id") > cutoff_batch)
    later_adj = (None if adjustments is None
                 else adjustments.where(F.col("batch_id") > cutoff_batch))
    facts = L.product_facts(later_inv, later_adj)
    return facts.where(F.col("movement").isNotNull()).select("product_code", "movement")


def balances_up_to(invoices: DataFrame, adjustments: DataFrame | None,
                   cutoff_batch: int) -> DataFrame:
    """Stock balances over runs up to and including ``cutoff_batch``."""
    return L.stock_balances(
        invoices.where(F.col("batch_id") <= cutoff_batch),
        None if adjustments is None else adjustments.where(F.col("batch_id") <= cutoff_batch))


def fold_balances(prior: DataFrame, movements: DataFrame) -> DataFrame:
    """Prior balances plus new movements; a product only in either side is kept."""
    return L.stock_from_movements(
        prior.select("product_code", F.col("stock_quantity").cast(C.QUANTITY_SUM)
                     .alias("movement"))
        .unionByName(movements.select("product_code",
                                      F.col("movement").cast(C.QUANTITY_SUM))))


def incremental_stock_balances(invoices: DataFrame, adjustments: DataFrame | None,
                               cutoff_batch: int, prior: DataFrame | None = None) -> DataFrame:
    """Balances after every run, from balances at ``cutoff_batch`` plus later movements.

    ``prior`` is the stored snapshot at the cutoff; without one it is
    computed. Equal to :func:`notaspark.operators.ledger.stock_balances` over
    all runs, for any cutoff.
    """
    if prior is None:
        prior = balances_up_to(invoices, adjustments, cutoff_batch)
    return fold_balances(prior, movements_after(invoices, adjustments, cutoff_batch))


def write_snapshot(balances: DataFrame, snapshots_dir: str, batch_id: int) -> str:
    """Store balances as the snapshot of ``batch_id``; an existing snapshot is kept."""
    path = f"{snapshots_dir.rstrip('/')}/batch_id={batch_id}"
    balances.write.mode("errorifexists").parquet(path)
    return path
