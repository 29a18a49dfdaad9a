"""Exactly-once result tables for Structured Streaming micro-batches.

``foreachBatch`` may replay a micro-batch after a failure, with the same epoch
id. Each epoch's rows are written as a :class:`~notaspark.plans.commits.CommitLog`
commit numbered by the epoch: an epoch already committed is skipped, and a
half-written attempt is never read. Readers pick, per key, the row of the
latest committed epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from notaspark.plans.commits import CommitLog

ROWS = "rows"


def file_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest file first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def start_aggregation(spark: SparkSession, writer: DataStreamWriter, partitions: int) -> StreamingQuery:
    """Start a stream that keeps its groups in at most ``partitions`` parts of state.

    Every part is a task with files of its own in each micro-batch, however few groups it
    holds, and their number stays as it is for the life of the checkpoint. So a session's
    setting for large shuffles would be paid for again and again.
    """
    setting = "spark.sql.shuffle.partitions"
    session_wide = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(session_wide), partitions)))
    try:
        return writer.start()      # the stream keeps a copy of the settings
    finally:
        spark.conf.set(setting, session_wide)


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Commit one micro-batch's rows as epoch ``epoch_id`` (once)."""
    log = CommitLog(df.sparkSession, folder)
    if epoch_id in log.committed():
        return
    attempt = log.new_attempt()
    log.write(ROWS, epoch_id, attempt, df)
    log.mark(epoch_id, attempt)


def read_epochs(spark: SparkSession, folder: str) -> DataFrame | None:
    """All committed rows, with the epoch in column ``epoch``."""
    rows = CommitLog(spark, folder).read(ROWS)
    return None if rows is None else rows.withColumnRenamed("commit", "epoch")


def latest_per_key(spark: SparkSession, folder: str, keys: list[str],
                   values: list[str]) -> DataFrame:
    """For each key, the values of the latest epoch that wrote the key.

    One aggregation with map-side combining; nothing is collected.
    """
    changes = read_epochs(spark, folder)
    return (changes.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "epoch").alias("v"))
            .select(*keys, *[F.col("v." + c).alias(c) for c in values]))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the highest committed epoch (for complete-mode outputs)."""
    log = CommitLog(spark, folder)
    last = max(log.committed())
    return log.read(ROWS, [last]).drop("commit")
