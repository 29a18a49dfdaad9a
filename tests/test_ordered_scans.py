"""Bucketed running aggregates and lockouts against plain Python replays."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import LOGINS
from notaspark.operators import access as A
from notaspark.operators.windows import previous_value, running_aggregates


def test_running_aggregates_match_a_python_scan(spark):
    rng = random.Random(3)
    rows = []
    for key in ["hot"] * 400 + [f"k{i}" for i in range(60)]:
        rows.append((key, rng.randrange(0, 50), rng.randrange(10 ** 6), rng.randint(-5, 9)))
    rows = list({(k, b, o): v for k, b, o, v in rows}.items())
    data = [(k, b, o, v) for (k, b, o), v in rows]
    df = spark.createDataFrame(data, "key string, bucket int, ord int, v long")
    out = running_aggregates(df, ["key"], [F.col("bucket"), F.col("ord")], "bucket",
                             sums={"s": "v"}, maxes={"m": "v"})
    got = {(r["key"], r["bucket"], r["ord"]): (r["s"], r["m"]) for r in out.collect()}
    want = {}
    for key in {d[0] for d in data}:
        s, m = 0, None
        for k, b, o, v in sorted(d for d in data if d[0] == key):
            s += v
            m = v if m is None else max(m, v)
            want[(k, b, o)] = (s, m)
    assert got == want
    prev = previous_value(df, ["key"], [F.col("bucket"), F.col("ord")], "bucket", "v", "p",
                          F.struct("bucket", "ord"))
    got_prev = {(r["key"], r["bucket"], r["ord"]): r["p"] for r in prev.collect()}
    want_prev = {}
    for key in {d[0] for d in data}:
        last = None
        for k, b, o, v in sorted(d for d in data if d[0] == key):
            want_prev[(k, b, o)] = last
            last = v
    assert got_prev == want_prev


def replay_lockouts(attempts):
    """Plain replay of the lockout rule over distinct attempts."""
    out = []
    by_user = {}
    for u, t, s in set(attempts):
        by_user.setdefault(u, []).append((t, s))
    for u, seq in by_user.items():
        run = 0
        for t, s in sorted(seq):
            if s:
                run = 0
                continue
            run += 1
            if run % 3 == 0:
                out.append((u, t, run, t + dt.timedelta(seconds=60)))
    return sorted(out)


def test_lockout_example_and_ties(spark):
    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    seq = [False, False, True, False, False, False]
    rows = [("ana", t0 + dt.timedelta(seconds=i), s) for i, s in enumerate(seq)]
    rows += [("ana", t0 + dt.timedelta(seconds=5), False)]           # exact repeat: once
    rows += [("Ana", t0, False), ("Ana", t0, True), ("Ana", t0 + dt.timedelta(seconds=1), False),
             ("Ana", t0 + dt.timedelta(seconds=2), False)]             # failure sorts first
    rows += [("", t0, False)] * 3
    df = spark.createDataFrame(rows, LOGINS)
    got = sorted(tuple(r) for r in A.failed_login_streaks(df).collect())
    assert got == [("ana", t0 + dt.timedelta(seconds=5), 3, t0 + dt.timedelta(seconds=65))]


def test_lockouts_match_replay_across_many_hours(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(3000):   # one user with most attempts, spread over many hours
        user = "admin" if rng.random() < 0.6 else rng.choice(["u1", "u2", "U1", ""])
        t = t0 + dt.timedelta(seconds=rng.randrange(0, 3 * 24 * 3600))
        rows.append((user, t, rng.random() < 0.3))
    rows += rows[:50]
    df = spark.createDataFrame(rows, LOGINS)
    got = sorted(tuple(r) for r in A.failed_login_streaks(df).collect())
    assert got == replay_lockouts(rows)
    assert len(got) > 100
