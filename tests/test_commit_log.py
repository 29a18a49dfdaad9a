"""The commit log: only marked attempts are visible, the smallest attempt wins."""

from __future__ import annotations

from notaspark.plans.commits import CommitLog


def test_only_marked_attempts_are_read(spark, workdir):
    log = CommitLog(spark, f"{workdir}/log")
    assert log.committed() == {} and log.read("rows") is None
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    log.write("rows", 1, "a1", rows)
    assert log.read("rows") is None                     # written, not marked
    log.mark(1, "a1")
    other = spark.createDataFrame([(2, "b")], "k int, v string")
    log.write("rows", 1, "a0", other)                   # a retry that also got marked
    log.mark(1, "a0")
    log.write("rows", 2, "a5", other)                   # never marked
    assert log.committed() == {1: "a0"}
    assert [(r["k"], r["v"], r["commit"]) for r in log.read("rows").collect()] == [(2, "b", 1)]
    assert log.read("rows", [2]) is None
