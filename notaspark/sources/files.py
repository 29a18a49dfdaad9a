"""Selecting invoice files: loose XML files, ZIP archives and directories.

An import run is a listing of files with their bytes, in the shape Spark's
``binaryFile`` source returns (path, modification time, length, content) plus
the run (``batch_id``) and the position of each file in the run's selection
(``source_rank``). :func:`list_files` builds such a listing from storage; the
other functions route and de-duplicate listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.session import materialize
from notaspark.sources.archives import is_xml_path, is_zip_path


def list_files(spark: SparkSession, paths: list[str], batch_id: int,
               recursive: bool = False, glob: str | None = None) -> DataFrame:
    """List files from storage as an import run.

    ``source_rank`` is the position in ``paths``; with the path text it makes
    "first seen" reproducible. Spark's binary reader skips empty files and
    names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    frames = []
    for rank, p in enumerate(paths):
        frames.append(reader.load(p).withColumn("source_rank", F.lit(rank).cast("int")))
    listing = frames[0]
    for f in frames[1:]:
        listing = listing.unionByName(f)
    # source_rank is the position in the selection; the import order breaks
    # ties within one selected folder by path.
    return listing.select(
        "path", F.lit(batch_id).cast("bigint").alias("batch_id"), "source_rank",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length", "content")


def first_listing_per_path(listing: DataFrame) -> DataFrame:
    """Each path of a listing once, from its smallest (batch_id, source_rank).

    Paths listed more than once are found on the path column alone, and only their
    files are shuffled; all others, and their bytes, stay where they are read.
    """
    repeated = materialize(listing.groupBy("path").agg(F.count("*").alias("n")).where("n > 1").select("path"),
                           "repeated-paths")
    payload = [c for c in listing.columns if c != "path"]
    first = (listing.join(repeated, "path", "left_semi").groupBy("path")
             .agg(F.min_by(F.struct(*payload), F.struct("batch_id", "source_rank")).alias("f"))
             .select("path", *[F.col("f." + c).alias(c) for c in payload]))
    once = listing.join(repeated, "path", "left_anti")
    return once.unionByName(first).select(*listing.columns)


def scan_files(documents: DataFrame, archives: DataFrame) -> DataFrame:
    """Route listed files by extension: `.xml` is kind xml, `.zip` kind zip.

    Other files are dropped. A path listed more than once is kept once, from
    its smallest (batch_id, source_rank).
    """
    cols = ["path", "batch_id", "source_rank", "length", "content"]
    listed = documents.select(*cols).unionByName(archives.select(*cols))
    kind = (F.when(is_xml_path(F.col("path")), F.lit("xml"))
            .when(is_zip_path(F.col("path")), F.lit("zip")))
    files = first_listing_per_path(listed.where(kind.isNotNull()))
    return files.select("path", kind.alias("kind"), "batch_id", "source_rank", "length", "content")


def scan_directory(documents: DataFrame, archives: DataFrame, directory: str) -> DataFrame:
    """Every `.xml` path below ``directory`` (a prefix ending in '/'), once each.

    Archives are never opened: a ZIP below the directory is not an XML path.
    The prefix test is on the path text, so Parquet can prune with it.
    """
    cols = ["path", "batch_id", "source_rank", "content"]
    listed = documents.select(*cols).unionByName(archives.select(*cols))
    return first_listing_per_path(listed.where(F.col("path").startswith(directory) & is_xml_path(F.col("path"))))


# ------------------------------------------- the same results in plain SQL (DuckDB)

_LISTED_SQL = """
  SELECT path, batch_id, source_rank, length, content FROM nfe_documents
  UNION ALL
  SELECT path, batch_id, source_rank, length, content FROM nfe_archives"""

SCAN_FILES_SQL = f"""
SELECT path, kind, batch_id, source_rank, length, content FROM (
  SELECT *, CASE WHEN lower(path) LIKE '%.xml' THEN 'xml'
                 WHEN lower(path) LIKE '%.zip' THEN 'zip' END AS kind,
         row_number() OVER (PARTITION BY path ORDER BY batch_id, source_rank) AS rn
  FROM ({_LISTED_SQL}))
WHERE kind IS NOT NULL AND rn = 1"""

SCAN_DIRECTORY_SRV_NFE_SQL = f"""
SELECT path, batch_id, source_rank, content FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY batch_id, source_rank) AS rn
  FROM ({_LISTED_SQL})
  WHERE starts_with(path, 'file:/srv/nfe/') AND lower(path) LIKE '%.xml')
WHERE rn = 1"""
