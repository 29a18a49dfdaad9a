"""Near-duplicate groups against all pairs of small documents."""

from __future__ import annotations

import numpy as np
import plain
import pytest
import samples

from notaspark.llm import near_duplicates as N


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, width):
    rows = samples.documents()
    got = N.near_duplicate_groups(samples.table(spark, rows), width).collect()
    expected = plain.near_duplicate_groups(rows, width)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len({c for _, c in expected.values()}) < len(rows)


def test_blocks_of_a_large_gathering_meet(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 300)
    rows = samples.documents(seed=8)
    got = N.near_duplicate_groups(samples.table(spark, rows), 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain.near_duplicate_groups(rows, 2)


def test_repeated_and_null_ids(spark):
    text = "one two three four five six"
    rows = [(None, text), (7, text), (7, text), (9, text), (None, "alone in here"), (7, "another text for it")]
    got = N.near_duplicate_groups(samples.table(spark, rows), 2).collect()
    assert len(got) == len(rows)
    assert {r.component_id for r in got if r.n_shingles == 5} == {7}
    assert [r.kept for r in got if r.doc_id is None and r.n_shingles == 5] == [False]


def test_empty_table(spark):
    assert N.near_duplicate_groups(spark.createDataFrame([], samples.SCHEMA)).count() == 0


def test_sketch_agrees_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    agreed = []
    for _ in range(40):
        values = rng.integers(0, 1 << 63, 120, dtype=np.uint64)
        hashes = np.concatenate((values[:110], values[10:]))          # 100 of 120 are shared
        pair = N.sketch(np.repeat([0, 1], 110), hashes, 2, N.ROWS * N.BANDS)
        agreed.append((pair[0] == pair[1]).mean())
        assert (pair < np.iinfo(np.uint64).max).all()
    assert abs(np.mean(agreed) - 100 / 120) < 0.03
