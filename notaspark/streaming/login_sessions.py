"""Login sessions kept up to date from an access log that arrives in any order.

The stream keeps the distinct attempts of each user and day as state, so a late attempt
touches its own day only and no earlier log is read again. For every day that a
micro-batch touches it writes the day's sessions anew. Sessions that cross midnight are
joined when they are read, from one row per session and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from notaspark.functions import columns as C
from notaspark.operators.access import access_log
from notaspark.operators.windows import previous_value, running_aggregates
from notaspark.streaming.access_streams import known_attempts
from notaspark.streaming.sinks import read_epochs, write_epoch

GAP = dt.timedelta(minutes=30)
OF_DAY = ("username string, day date, started_at timestamp_ntz, ended_at timestamp_ntz, "
          "attempts bigint, failures bigint")


def sessions_of(times: np.ndarray, failed: np.ndarray, gap: dt.timedelta) -> pd.DataFrame:
    """Sessions of attempts in order of time, given in microseconds."""
    starts = np.flatnonzero(np.diff(times, prepend=times[0]) >= gap // dt.timedelta(microseconds=1))
    starts = np.union1d([0], starts)
    ends = np.append(starts[1:], len(times))
    return pd.DataFrame({
        "started_at": times[starts].astype("datetime64[us]"), "ended_at": times[ends - 1].astype("datetime64[us]"),
        "attempts": ends - starts, "failures": np.add.reduceat(failed.astype(np.int64), starts)})


def _update_day(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                gap: dt.timedelta) -> Iterator[pd.DataFrame]:
    """Add attempts to a user's day and return all its sessions."""
    times, success = known_attempts(batches, state)
    found = sessions_of(times, ~success, gap)
    found.insert(0, "username", key[0])
    found.insert(1, "day", key[1])
    yield found


def start_login_sessions(attempts: DataFrame, checkpoint_dir: str, out_dir: str,
                         gap: dt.timedelta = GAP) -> StreamingQuery:
    """Follow a stream of login attempts; restarting from the checkpoint continues it.

    Attempts less than ``gap`` apart belong together; exact repeats count once, and
    attempts without a time or an outcome not at all.
    """
    log = access_log(attempts).where(F.col("ts").isNotNull() & F.col("success").isNotNull())
    days = log.withColumn("day", F.to_date("ts")).groupBy("username", "day").applyInPandasWithState(
        lambda key, batches, state: _update_day(key, batches, state, gap),
        OF_DAY, "attempts binary", "update", GroupStateTimeout.NoTimeout)
    return (days.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, epoch: write_epoch(df, out_dir, epoch))
            .trigger(availableNow=True).start())


def read_login_sessions(spark: SparkSession, out_dir: str, gap: dt.timedelta = GAP) -> DataFrame:
    """Current sessions: username, started_at, ended_at, attempts and failures."""
    rows = read_epochs(spark, out_dir)
    latest = rows.groupBy("username", "day").agg(F.max("epoch").alias("epoch"))
    same_day = [F.col("r.username").eqNullSafe(F.col("l.username")), F.col("r.day") == F.col("l.day"),
                F.col("r.epoch") == F.col("l.epoch")]
    parts = rows.alias("r").join(latest.alias("l"), same_day, "left_semi").withColumns({
        "month": C.month_of("started_at"), "user": F.coalesce(F.concat(F.lit("="), "username"), F.lit(""))})
    order = [F.col("started_at")]
    parts = previous_value(parts, ["user"], order, "month", "ended_at", "before", F.struct("started_at"))
    near = F.col("started_at") - F.col("before") < F.lit(gap)
    parts = parts.withColumn("opens", F.when(near, 0).otherwise(1))
    numbered = running_aggregates(parts, ["user"], order, "month", sums={"session": "opens"})
    return numbered.groupBy("username", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures")).drop("session")
