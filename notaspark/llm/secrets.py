"""Secret scans over every version of a text, each distinct content scanned once.

Versions are addressed by the SHA-256 of their content (a blob). A ledger records
which blob has been scanned under which version of the rules, with its findings.
A scan reads only pairs that the ledger lacks, one copy per blob, and joins the
findings of old and new blobs back to every path that holds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.llm.frames import map_batches, text_column
from notaspark.session import materialize
from notaspark.sources.tables import read_table

RULES_VERSION = 2
KINDS = ("assign", "access", "hex", "private_key")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# A key runs to its END line. Without one it runs on over PEM headers and lines, or long
# words, of base64 alone; line breaks may be escaped, as in JSON.
_PRIVATE_KEY = re.compile(r"""(?x)
    -----BEGIN\ ([A-Z ]*)PRIVATE\ KEY-----
    (?: (?s:(?!-----).)*+ -----END\ \1PRIVATE\ KEY-----
      | (?: (?:\s|\\[nr])*+ (?:Proc-Type|DEK-Info):[^\n\\]*+ )*+
        (?: (?:\s|\\[nr])*+ [A-Za-z0-9+/=]{40,}+
          | [^\S\n]*+ (?:\n|(?:\\r)?\\n) (?:\s|\\[nr])*+ [A-Za-z0-9+/=]++ (?=\s*?(?:\n|\\[nr]|["']|\Z)) )*+ )""")

LEDGER = "blob string, rules int, spans array<struct<kind: string, start: int, end: int>>"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, place in ``KINDS``, end), in order; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in _PRIVATE_KEY.finditer(text)]
    return sorted(found)


def _scan(batch: pa.RecordBatch) -> dict[str, list]:
    return {"spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t)]
                      for t in batch.column(batch.num_columns - 1).to_pylist()]}


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None,
                  rules: int = RULES_VERSION) -> tuple[DataFrame, DataFrame]:
    """Findings per version, and the ledger rows to add.

    ``versions`` has ``text`` and any columns that name a version, such as a path
    and a commit; they come back with ``blob`` and ``spans``, one row per row.
    ``ledger`` holds earlier rows of the second result; with none, all is new.
    Null texts count as empty. Which copy of a blob is read does not matter, so each task
    passes on one copy of a blob only, however many it has read.
    """
    texts = versions.select("*", F.sha2(text_column(versions).cast("binary"), 256).alias("blob"))
    names = materialize(texts.drop("text"), "versions")
    copies, known = texts.select("blob", text_column(versions).alias("text")).dropDuplicates(["blob"]), None
    if ledger is not None:
        known = ledger.where(F.col("rules") == rules)
        copies = copies.join(known.select("blob"), "blob", "left_anti")
    scanned = map_batches(copies.select("blob", F.lit(rules).alias("rules"), "text"), _scan,
                          LEDGER.partition("int, ")[2])
    added = materialize(scanned, "secrets")
    spans = added.select("blob", "spans")
    if known is not None:
        spans = spans.union(known.select("blob", "spans"))
    return names.join(spans.where(F.size("spans") > 0), "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(added.schema["spans"].dataType))), added


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found, _ = scan_versions(documents)
    base = F.filter("spans", lambda s: s.kind != KINDS[3])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
