"""Appending login attempts to the access-log table, once per batch.

The log keeps every attempt, failures and repeated rows included. A batch is
numbered by the caller (for example the collection run that produced it);
each batch is one :class:`~notaspark.plans.commits.CommitLog` commit, so the
table knows which batches it holds, skips one already appended, and a retried
job can neither double the log nor leave half a batch visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notaspark.operators.access import access_log
from notaspark.plans.commits import CommitLog

ATTEMPTS = "attempts"


class AccessLogTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def appended_batches(self) -> list[int]:
        return sorted(self.log.committed())

    def append(self, attempts: DataFrame, batch: int) -> bool:
        """Append a batch of attempts; False (nothing written) if already appended."""
        if batch in self.log.committed():
            return False
        attempt = self.log.new_attempt()
        self.log.write(ATTEMPTS, batch, attempt, access_log(attempts))
        self.log.mark(batch, attempt)
        return True

    def read(self) -> DataFrame:
        """Every attempt of every appended batch."""
        rows = self.log.read(ATTEMPTS)
        if rows is None:
            return self.spark.createDataFrame(
                [], "username string, ts timestamp_ntz, success boolean")
        return rows.select("username", "ts", "success")
