"""Session settings the jobs rely on, and the shared scratch folder.

Timestamps in the ledger are wall-clock times without zone (``timestamp_ntz``),
so the session time zone does not change any result; it is pinned to UTC only so
that printed values are stable.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library expects. AQE re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions of about 128 MB; AQE merges smaller ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Invoice documents are a few KB, archives up to a few MB: keep Arrow
    # batches handed to the XML and ZIP decoders small enough for Python memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(master: str = "local[*]", app_name: str = "notaspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    On a cluster, pass ``master=None`` and let spark-submit decide, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle data each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session, where
    driver and executors are one process, gets a new temporary folder instead
    when none is set; on a cluster other hosts could not read it.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="run-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the scratch folder, named for its purpose."""
    return f"{scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "table", partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` once, into the shared scratch folder, for several later uses.

    The written table cuts the lineage and survives lost executors, and later
    plans know its size. With ``partition_by``, filters on those columns read
    only their folders.
    """
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
