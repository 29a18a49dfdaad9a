"""Login sessions from a stream whose attempts arrive in any order."""

from __future__ import annotations

import datetime as dt
import random

from helpers import LOGINS
from notaspark.streaming.login_sessions import GAP, read_login_sessions, start_login_sessions
from notaspark.streaming.sinks import file_stream


def plain_sessions(rows):
    found = []
    for user, ts, success in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        if found and found[-1][0] == user and ts - found[-1][2] < GAP:
            found[-1][2:] = [ts, found[-1][3] + 1, found[-1][4] + (not success)]
        else:
            found.append([user, ts, ts, 1, int(not success)])
    return sorted(map(tuple, found), key=str)


def test_sessions_match_a_walk_over_all_attempts(spark, workdir):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 31, 20)
    rows = [(rng.choice(["admin", "admin", "", "Ann", None]), start + dt.timedelta(minutes=10 * rng.randrange(200), microseconds=rng.choice([0, 1])),
             rng.random() < 0.5) for _ in range(260)]
    rows += rows[:20] + [("Bob", dt.datetime(2024, 1, 31, 23, 50), True), ("Bob", dt.datetime(2024, 2, 1, 0, 19, 59), False)]
    rng.shuffle(rows)
    landing = f"{workdir}/landing"
    for i in range(0, len(rows), 70):        # each part restarts the stream from its checkpoint
        spark.createDataFrame(rows[i:i + 70], LOGINS).write.mode("append").parquet(landing)
        stream = file_stream(spark, landing, LOGINS, 100)
        start_login_sessions(stream, f"{workdir}/checkpoint", f"{workdir}/out").awaitTermination()
        got = read_login_sessions(spark, f"{workdir}/out").collect()
        assert sorted(map(tuple, got), key=str) == plain_sessions(rows[:i + 70])
    assert any(r.started_at.date() != r.ended_at.date() for r in got)
