"""Importing invoice files as they arrive, one ledger commit per micro-batch.

Listings of loose files and ZIP archives (the same columns) arrive as Parquet
files in a landing folder (:func:`start_import_stream`), or the invoice files
themselves arrive in a watched folder (:func:`start_folder_import`). Each
micro-batch is imported with the batch rules of
:class:`notaspark.plans.importer.LedgerStore` as one commit, known by the
stream's checkpoint folder and the epoch; a replayed epoch finds its commit marker and writes nothing, so no document is
inserted twice, and a stopped query resumes from its checkpoint. Duplicates
are checked against every stored key, of any age, so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notaspark.plans.importer import LedgerStore
from notaspark.sources.archives import is_zip_path

# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, "
                      "content binary")


def import_micro_batch(store: LedgerStore, listing: DataFrame, source: str) -> None:
    """Split a micro-batch's listing into loose files and archives and commit it."""
    zips = is_zip_path(F.col("path"))
    store.import_commit(source, listing.where(~zips), listing.where(zips))


def start_import_stream(store: LedgerStore, listing_stream: DataFrame, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    writer = (listing_stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, epoch: import_micro_batch(store, df, f"{checkpoint_dir}/{epoch}")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def folder_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """Invoice files (`.xml` and `.zip`, any case) arriving below ``folder``.

    Spark's binary file source lists new files on every trigger; each file is
    read once, whole, by one task.
    """
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_trigger)
            .load(folder))


def import_arrivals(store: LedgerStore, files: DataFrame, source: str) -> None:
    """Import one micro-batch of arrived files as a new run.

    Files that arrive together form one run; within it, path decides the order.
    """
    listing = files.select(
        "path", F.lit(store.next_run()).cast("bigint").alias("batch_id"),
        F.lit(0).alias("source_rank"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "length", "content")
    import_micro_batch(store, listing, source)


def start_folder_import(store: LedgerStore, spark: SparkSession, folder: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Watch ``folder`` and import new invoice files, one ledger commit per micro-batch."""
    writer = (folder_stream(spark, folder).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, epoch: import_arrivals(store, df, f"{checkpoint_dir}/{epoch}")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
