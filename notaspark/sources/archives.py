"""Expanding ZIP archives into one row per invoice XML member.

Archives arrive as rows of bytes (a binary file listing). Each task opens its
archives in memory with :mod:`zipfile`; no archive is unpacked to local disk,
and archives never travel to the driver. An archive that cannot be read gives
one row with ``member`` null and ``archive_ok`` false, so the import can record
a single ``bad_archive`` reject for it while every other archive continues. In a
readable archive, a damaged member alone has ``archive_ok`` false.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


ARCHIVE_MEMBER_FIELDS = [
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("archive_ok", T.BooleanType()),
]


def is_zip_path(path_col) -> "F.Column":
    return F.lower(path_col).endswith(".zip")


def is_xml_path(path_col) -> "F.Column":
    return F.lower(path_col).endswith(".xml")


def _xml_members(data: bytes):
    """(name, bytes) of every `.xml` member at any folder depth, one at a time.

    Folder entries, other files and inner archives are neither opened nor
    listed. Bytes are None for a damaged member, and name too for an archive
    that is damaged as a whole. Damaged data can raise any kind of error.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except Exception:
        yield None, None
        return
    with archive:
        for info in archive.infolist():
            if info.is_dir() or not info.filename.lower().endswith(".xml"):
                continue
            try:
                content = archive.read(info)
            except Exception:
                content = None
            yield info.filename, content


# Member bytes per output batch; bounds what Python holds at once, whatever the
# number and size of the archives. One larger member makes one larger batch.
OUTPUT_BYTES = 32 << 20


def _member_batch(batch, passthrough, rows, members):
    """Members as rows, with the other columns of their archive (``rows`` of ``batch``)."""
    names, contents = [m[0] for m in members], [m[1] for m in members]
    arrays = [batch.column(p).take(pa.array(rows, pa.int64())) for p in passthrough]
    arrays += [pa.array(names, pa.string()),
               pa.array([None if c is None else len(c) for c in contents], pa.int64()),
               pa.array(contents, pa.binary()),
               pa.array([c is not None for c in contents], pa.bool_())]
    return pa.RecordBatch.from_arrays(
        arrays, names=[*passthrough, "member", "size", "content", "archive_ok"])


def _expand_batches(batches, passthrough):
    """mapInArrow body: each archive row becomes its XML members."""
    for batch in batches:
        rows, members, held = [], [], 0
        for i, data in enumerate(batch.column("content")):
            for member in _xml_members(data.as_py() or b""):
                rows.append(i)
                members.append(member)
                held += len(member[1] or b"")
                if held >= OUTPUT_BYTES:
                    yield _member_batch(batch, passthrough, rows, members)
                    rows, members, held = [], [], 0
        yield _member_batch(batch, passthrough, rows, members)


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per XML member of each `.zip` row, damaged ones too, and one per unreadable archive.

    Keeps every input column except ``content``; adds ``member`` (name inside
    the archive, with folders), ``size`` (uncompressed bytes), ``content``
    (member bytes) and ``archive_ok``. Archives are independent, so the work is
    a narrow map: no shuffle, one archive per Python call, parallel across tasks.
    """
    zips = archives.where(is_zip_path(F.col("path")))
    passthrough = [c for c in zips.columns if c != "content"]
    schema = T.StructType([f for f in zips.schema.fields if f.name != "content"]
                          + ARCHIVE_MEMBER_FIELDS)
    return zips.mapInArrow(lambda it: _expand_batches(it, passthrough), schema)


def scan_archives(archives: DataFrame) -> DataFrame:
    """Readable XML members: path, member, batch_id, source_rank, size, content."""
    return (expand_archives(archives)
            .where(F.col("archive_ok"))
            .select("path", "member", "batch_id", "source_rank", "size", "content"))
