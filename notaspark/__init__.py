"""notaspark: a Spark-native ledger for Brazilian electronic invoices (NF-e).

The library reads invoice XML documents and ZIP archives, sets invalid documents
aside, keeps the first invoice per access key, and derives the ledger tables
(notes, note items, counterparties, products, stock) plus stock, financial,
movement-history and access-audit reports. Every operator takes and returns
Spark DataFrames so Catalyst plans the work; only XML and ZIP decoding run as
small Python helpers inside Arrow-batched tasks.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
