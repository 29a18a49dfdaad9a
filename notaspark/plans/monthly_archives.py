"""Packing the original invoice XML into ZIP archives for the accountant.

Archives hold one issue month and direction each; a month with more bytes than one archive
should hold fills several. Every archive is written by one task, document after document,
under a hidden name and then renamed, so a task that is run again replaces what it wrote
and no half-written archive is left under a proper name.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.operators.documents import first_valid_documents
from notaspark.session import materialize
from notaspark.sources import nfe_xml as X
from notaspark.sources.archives import expand_archives, is_xml_path
from notaspark.sources.files import first_listing_per_path

ARCHIVE_BYTES = 256 << 20     # of XML, before compression
PACKED = ["note_key", "month", "note_type", "path", "member", "length", "archive"]


class _Archive:
    """A ZIP file that appears in ``folder`` once it is closed."""

    def __init__(self, folder: str, name: str):
        self.files, root = FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        self.files.create_dir(root, recursive=True)
        self.name, self.place, self.hidden = name, f"{root}/{name}", f"{root}/_{uuid.uuid4().hex}"
        self.stream = self.files.open_output_stream(self.hidden)
        self.zip, self.count = zipfile.ZipFile(self.stream, "w"), 0

    def add(self, note_key: str, xml: bytes) -> None:
        self.count += 1
        name = note_key if re.fullmatch("[0-9]{44}", note_key) else f"document-{self.count}"
        self.zip.writestr(zipfile.ZipInfo(f"{name}.xml"), xml, zipfile.ZIP_DEFLATED)

    def close(self) -> None:
        self.zip.close()
        self.stream.close()
        self.files.move(self.hidden, self.place)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write rows, which come archive by archive; returns them without their XML."""
    archive = None
    for batch in batches:
        for name, key, xml in zip(*(batch.column(c) for c in ("archive", "note_key", "xml"))):
            if archive is None or archive.name != name.as_py():
                if archive is not None:
                    archive.close()
                archive = _Archive(folder, name.as_py())
            archive.add(key.as_py(), xml.as_py())
        yield batch.select(PACKED)
    if archive is not None:
        archive.close()


def _valid_documents(documents: DataFrame, archives: DataFrame) -> DataFrame:
    """Parsed loose files and archive members without a reject reason, with their bytes as ``xml``."""
    listed = ["path", "batch_id", "source_rank", "content"]
    loose = first_listing_per_path(documents.where(is_xml_path(F.col("path"))).select(*listed)).withColumns(
        {"member": F.lit(None).cast("string"), "archive_ok": F.lit(True)})
    members = expand_archives(archives.select(*listed)).drop("size")
    parsed = X.parse_documents(loose.unionByName(members).withColumn("xml", F.col("content")))
    return parsed.where(F.col("reason").isNull()).select(
        "note_key", C.month_of("issued_at").alias("month"), "note_type", "path", "member", "batch_id", "source_rank",
        "reason", F.length("xml").cast("long").alias("length"), "xml", F.monotonically_increasing_id().alias("row"))


def write_monthly_archives(documents: DataFrame, archives: DataFrame, folder: str,
                           archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the archives to ``folder``; returns one row per packed document.

    Of valid documents that share an access key only the first in import order is packed,
    its bytes unchanged. Documents without a usable issue date (``month`` is null) have
    archives of their own. Members are named after their access keys. The folder
    must be one that ``pyarrow`` can write to from every executor.
    """
    valid = materialize(_valid_documents(documents, archives), "valid-documents")
    kind = F.concat_ws("-", F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated")), "note_type")
    first = first_valid_documents(valid, "month", "note_type", "length", "row").withColumn("kind", kind)
    parts = first.groupBy("kind").agg(F.ceil(F.sum("length") / archive_bytes).alias("parts"))
    part = F.pmod(F.xxhash64("note_key"), "parts") + 1
    places = first.join(parts, "kind").select("row", F.concat("kind", F.lit("-"), part, F.lit(".zip")).alias("archive"))
    rows = (valid.join(places, "row").select(*PACKED, "xml")
            .repartition("archive").sortWithinPartitions("archive", "note_key"))
    written = materialize(rows.mapInArrow(lambda b: _write(b, folder), rows.drop("xml").schema), "packed")
    return written.withColumn("archive", F.concat(F.lit(folder.rstrip("/") + "/"), "archive"))
