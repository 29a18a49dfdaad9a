"""Reading the ledger's input tables from a folder of Parquet files.

A tables folder holds one Parquet file (or folder) per table:

* ``stored_invoices``  invoices already in the ledger, header plus an items array
* ``nfe_documents``    loose files listed by import runs, with their bytes
* ``nfe_archives``     ZIP archives listed by import runs, with their bytes
* ``stock_adjustments`` manual product registrations, as typed
* ``login_attempts``   the access log
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORED_INVOICES = "stored_invoices"
NFE_DOCUMENTS = "nfe_documents"
NFE_ARCHIVES = "nfe_archives"
STOCK_ADJUSTMENTS = "stock_adjustments"
LOGIN_ATTEMPTS = "login_attempts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def stored_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_INVOICES)


def nfe_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NFE_DOCUMENTS)


def nfe_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NFE_ARCHIVES)


def stock_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOCK_ADJUSTMENTS)


def login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOGIN_ATTEMPTS)
