"""Lockouts kept up to date from an access log that arrives in any order.

The stream keeps the distinct attempts of each user and hour as state, so a late attempt
touches its own hour only and no earlier log is read again. How many failures an hour
begins with depends on the hours before it, which may still change. So the stream writes
all failures before an hour's first success, and of the rest only the lockouts; runs that
go on from hour to hour are counted when the result is read, from one row per user and hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from notaspark.operators.access import FAILURES_PER_LOCK, access_log, locked_until
from notaspark.streaming.sinks import read_epochs, write_epoch

# ``place`` counts failures since the hour's last success, or since its start (``opening``).
# The row without ``ts`` says how the hour ends.
OF_HOUR = "username string, hour timestamp_ntz, ts timestamp_ntz, place bigint, opening boolean"


def known_attempts(batches: Iterator[pd.DataFrame], state: GroupState) -> tuple[np.ndarray, np.ndarray]:
    """Add attempts to the state; returns times in microseconds and successes of all so far, in order.

    The state is a sorted array of numbers, twice the time plus 1 for a success, so exact
    repeats count once and failures come before successes of the same time.
    """
    known = [np.frombuffer(state.get[0], np.int64)] if state.exists else []
    for batch in batches:
        times = batch["ts"].to_numpy("datetime64[us]").astype(np.int64)
        known.append(times * 2 + batch["success"].to_numpy(bool))
    attempts = np.unique(np.concatenate(known))
    state.update((attempts.tobytes(),))
    return attempts >> 1, (attempts & 1).astype(bool)


def _update_hour(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    times, success = known_attempts(batches, state)
    failures = np.cumsum(~success)
    place = failures - np.maximum.accumulate(np.where(success, failures, 0))
    opening = np.cumsum(success) == 0
    kept = ~success & (opening | (place % FAILURES_PER_LOCK == 0))
    ts = np.append(times[kept].astype("datetime64[us]"), np.datetime64("NaT"))
    yield pd.DataFrame({"username": key[0], "hour": key[1], "ts": ts, "place": np.append(place[kept], place[-1]),
                        "opening": np.append(opening[kept], opening[-1])})


def start_lockouts(attempts: DataFrame, checkpoint_dir: str, out_dir: str) -> StreamingQuery:
    """Follow a stream of login attempts; restarting from the checkpoint continues it.

    Attempts without a user, a time or an outcome do not count.
    """
    log = access_log(attempts).dropna().withColumn("hour", F.date_trunc("hour", "ts").cast("timestamp_ntz"))
    hours = log.groupBy("username", "hour").applyInPandasWithState(
        _update_hour, OF_HOUR, "attempts binary", "update", GroupStateTimeout.NoTimeout)
    return (hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, epoch: write_epoch(df, out_dir, epoch))
            .trigger(availableNow=True).start())


def read_lockouts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current lockouts: username, ts, failures_in_run and locked_until."""
    keys = ["username", "hour"]
    rows = read_epochs(spark, out_dir)
    rows = rows.join(rows.groupBy(*keys).agg(F.max("epoch").alias("epoch")), [*keys, "epoch"], "left_semi")
    before = Window.partitionBy("username").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    # Failures at the end of all earlier hours, less those before the last hour with a success.
    ends = (rows.where("ts is null").withColumn("earlier", F.coalesce(F.sum("place").over(before), zero))
            .withColumn("over", F.max(F.when(~F.col("opening"), F.col("earlier"))).over(before)))
    carried = ends.select(*keys, (F.col("earlier") - F.coalesce("over", zero)).alias("carried"))
    run = F.col("place") + F.when(F.col("opening"), F.col("carried")).otherwise(zero)
    return (rows.where("ts is not null").join(carried, keys)
            .select("username", "ts", run.cast("int").alias("failures_in_run"), locked_until("ts").alias("locked_until"))
            .where(F.col("failures_in_run") % FAILURES_PER_LOCK == 0))
