"""Atomic, retry-safe commits of several tables without deleting anything.

Every write goes to a new attempt folder ``<table>/commit=N/attempt=<id>``.
When all tables of the attempt are written, one marker row (commit, attempt)
is appended to ``_commits``. Readers see only marked attempts, so a half
written attempt (a lost executor, a killed driver) is simply never read, and a
retry writes a new attempt beside it instead of overwriting or removing files.
If a marker is ever recorded twice for one commit, the smallest attempt id
wins, so every reader agrees.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


MARKER_SCHEMA = "commit bigint, attempt string, source string"


def _read_if_there(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The table at ``path``; None only if no data file was ever written there."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # The second is a table whose writes were all partitioned and without rows.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> DataFrame | None:
        return _read_if_there(self.spark.read.schema(MARKER_SCHEMA), f"{self.root}/_commits")

    def committed(self) -> dict[int, str]:
        """commit id -> attempt id of every committed commit (one row per commit)."""
        marks = self._markers()
        if marks is None:
            return {}
        rows = marks.groupBy("commit").agg(F.min("attempt").alias("attempt")).collect()
        return {r["commit"]: r["attempt"] for r in rows}

    def next_commit(self, source: str) -> int | None:
        """The number for the next commit, or None if ``source`` has been committed.

        Numbers follow the order of commits; ``source`` says what was committed,
        such as a run or one micro-batch of one stream.
        """
        marks = self._markers()
        if marks is None:
            return 1
        last, known = marks.agg(F.max("commit"), F.count_if(F.col("source") == source)).first()
        return None if known else (last or 0) + 1

    def missing(self, sources: list[str]) -> list[str]:
        """Those of ``sources`` that have not been committed, in the order given."""
        marks = self._markers()
        if marks is None:
            return sources
        known = {r["source"] for r in marks.where(F.col("source").isin(sources))
                 .select("source").distinct().collect()}
        return [s for s in sources if s not in known]

    def new_attempt(self) -> str:
        return "a" + uuid.uuid4().hex

    def write(self, table: str, commit: int, attempt: str, df: DataFrame,
              partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/commit={commit}/attempt={attempt}")

    def mark(self, commit: int | range, attempt: str, *sources: str) -> None:
        """Make an attempt readable, with one marker row per source written in it.

        ``commit`` is the number that all sources share, or one number for each, the attempt
        then lying below the last. The rows are one file, so either all of them are seen or none.
        """
        names = sources or (None,)
        numbers = [commit] * len(names) if isinstance(commit, int) else commit
        rows = [(number, attempt, name) for number, name in zip(numbers, names, strict=True)]
        (self.spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))

    def read(self, table: str, commits: list[int] | None = None) -> DataFrame | None:
        """Rows of the committed attempts of ``table`` (optionally of some commits only)."""
        done = self.committed()
        if commits is not None:
            done = {c: a for c, a in done.items() if c in set(commits)}
        if not done:
            return None
        base = f"{self.root}/{table}"
        df = _read_if_there(self.spark.read.option("basePath", base), base)
        if df is None:
            return None
        if commits is not None:      # literal values, so that only these folders are read
            return df.where(F.col("commit").isin(list(done)) & F.col("attempt").isin(list(done.values()))).drop("attempt")
        keep = self.spark.createDataFrame(sorted(done.items()), "commit bigint, attempt string")
        return (df.join(keep, ["commit", "attempt"], "left_semi")
                .drop("attempt"))
