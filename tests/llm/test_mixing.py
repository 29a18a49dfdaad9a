"""Source mixing: targets, words taken and repeatable draws."""

from __future__ import annotations

import random

import plain
import pytest
import samples

from notaspark.llm.mixing import mix_sources, source_targets


def rows_of(seed=1):
    rng = random.Random(seed)
    known = samples.vocabulary(rng)
    sources = ["web"] * 6 + ["books", "code", "Wiki", None, ""]
    rows = [(i, samples.prose(rng, known, rng.randint(1, 60)), "xx", rng.choice(sources), 0) for i in range(900)]
    return rows + [(None, None, None, None, None), (5, "", None, "web", None), rows[3], rows[3]]


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 900), (None, 0)], "source string, size long")
    got = {r.source: (r.source_size, r.target) for r in source_targets(sizes).collect()}
    # 3000 words in all; "a" stops at 200 and the null source has nothing to give.
    assert got["a"] == (100, 200) and got[None] == (0, 0)
    assert got["b"][1] == pytest.approx(2800 / 3) or got["b"][1] == pytest.approx(1000)
    assert sum(t for _, t in got.values()) == pytest.approx(3000)


def test_words_taken_come_near_the_targets(spark):
    rows = rows_of()
    got = mix_sources(samples.table(spark, rows, samples.SCHEMA)).collect()
    assert len(got) == len(rows)
    assert sorted(r.size for r in got) == sorted(len(plain.words(r[1])) for r in rows)
    assert all(0 <= r.copies <= 2 and r.taken == r.copies * r.size for r in got)
    for source in {r[3] for r in rows}:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60


def test_the_mix_does_not_depend_on_partitions(spark):
    table = samples.table(spark, rows_of(2), samples.SCHEMA)
    draw = lambda df: sorted((str(r.doc_id), r.copies) for r in mix_sources(df).collect())
    assert draw(table) == draw(table.repartition(7))


def test_no_rows_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], samples.SCHEMA)).count() == 0
    only_null = samples.table(spark, [(1, None, None, "a", None)], samples.SCHEMA)
    assert [r.taken for r in mix_sources(only_null).collect()] == [0]
