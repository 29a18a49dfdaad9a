"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from notaspark.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, score string, shard int"


def plain_negatives(rows, every=5, n_positives=5, k=10):
    usable = {(i, label, tuple(v)) for i, label, v in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in usable]
    out = []
    for anchor, own, v in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for i, label, w in whole if len(w) == len(v))
        positives = [(i, -s) for s, i, label in scored if label == own and i != anchor][:n_positives]
        for positive, high in positives:
            fitting = [(i, -s) for s, i, label in scored if label != own and 30 * high <= -100 * s <= 90 * high]
            out += [(anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(fitting[:k], 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "own", 7) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 5 == 0).collect())


@pytest.mark.parametrize("shard,block", [(20_000, 2_000), (40, 7)])
def test_negatives_match_a_search_of_all_pairs(spark, monkeypatch, shard, block):
    monkeypatch.setattr(H, "SHARD_ROWS", shard)
    monkeypatch.setattr(H, "ANCHOR_ROWS", block)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    # Coarse components make many ties; one vector is very common.
    rows = [(i, rng.randrange(4), [round(x + rng.gauss(0, 0.6), 1) for x in rng.choice(centres)]) for i in range(200)]
    rows += [(300 + i, i % 4, [0.5, 0.25, 0.0, -0.5, 0.125, 1.0]) for i in range(60)]
    odd = [(400, None, [1.0] * 6), (405, 1, None), (410, 1, []), (415, 2, [float("nan")] * 6), (420, 2, [None] * 6),
           (None, 1, [1.0] * 6), (425, 1, [0.0] * 6), (430, 1, [1.0, 2.0]), (431, 1, [1.0, 2.5]), (432, 0, [1.0, 1.0]), rows[5]]
    rows += odd
    narrow = lambda v: v and [None if x is None else float(np.float32(x)) for x in v]
    expected = plain_negatives([(i, label, narrow(v)) for i, label, v in rows])
    assert len({r[1] for r in expected}) > 20
    assert mined(spark, rows) == expected


def test_large_components_stay_exact():
    a = np.array([[2.0**40 + 1, 3.0]])
    assert H.inner_products(a, np.array([[2.0**20 + 1, 5.0]]))[0, 0] == (2**40 + 1) * (2**20 + 1) + 15


def test_no_rows(spark):
    assert mined(spark, []) == []
