"""Removal of repeated strings against a count of every substring."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import plain
import pytest
import samples

from notaspark.llm import repeats as R
from notaspark.llm.suffix_arrays import common_prefixes, suffix_array


def results(spark, rows, length):
    got = R.remove_repeats(samples.table(spark, rows), length).collect()
    return sorted((r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in got)


@pytest.mark.parametrize("length", [20, 64, 100, 400])
def test_matches_counted_substrings(spark, length):
    rows = samples.documents(seed=length)
    texts = [t for _, t in rows]
    expected = sorted((len((t or "").encode()), *x) for t, x in zip(texts, plain.without_repeats(texts, length)))
    assert results(spark, rows, length) == expected


def test_small_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 600)
    rows = samples.documents(seed=2)
    texts = [t for _, t in rows]
    expected = sorted((len((t or "").encode()), *x) for t, x in zip(texts, plain.without_repeats(texts, 50)))
    assert results(spark, rows, 50) == expected


def test_repeated_rows_and_null_ids_are_repeats(spark):
    text = "0123456789" * 3
    got = results(spark, [(None, text), (1, text), (1, text), (2, "short")], 30)
    assert [r[1] for r in got] == [0, 30, 30, 30]
    assert R.remove_repeats(spark.createDataFrame([], samples.SCHEMA)).count() == 0


def test_suffix_arrays_match_sorted_suffixes():
    rng = random.Random(4)
    for size in [1, 2, 3, 10, 200, 700]:
        for letters in [1, 2, 5, 250]:
            data = bytes(rng.randrange(letters) for _ in range(size))
            text = np.frombuffer(data, np.uint8)
            order = sorted(range(size), key=lambda i: data[i:])
            assert suffix_array(text).tolist() == order
            previous, common = common_prefixes(text, np.array(order))
            for before, at in zip(order, order[1:]):
                same = 0
                while max(before, at) + same < size and data[before + same] == data[at + same]:
                    same += 1
                assert (previous[at], common[at]) == (before, same)
