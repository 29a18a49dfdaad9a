"""Language identification: held-out accuracy on invented languages, and the gradients."""

from __future__ import annotations

import random
import zlib

import numpy as np
import samples

from notaspark.llm import language as L


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    letters = {"aa": "aeioklmn", "bb": "uyprstvz", "cc": "жзиклмно"}
    word = lambda lang: "".join(rng.choices(letters[lang], k=rng.randint(2, 8)))
    truth = {i: rng.choice(list(letters)) for i in range(300)}
    rows = [(i, " ".join(word(lang) for _ in range(20)), lang, "s", 0) for i, lang in truth.items()]
    odd = [(500, None, "aa", "s", 0), (501, "", None, "s", 0), (502, "12 34 !", "bb", "s", 0), (None, "kana", None, None, None)]
    got = L.identify_languages(samples.table(spark, rows + odd, samples.SCHEMA)).collect()
    assert len(got) == len(rows) + len(odd)
    assert {r.lang_pred for r in got if r.doc_id in (500, 501, 502)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.95 * len(held)


def test_no_rows(spark):
    assert L.identify_languages(spark.createDataFrame([], samples.SCHEMA)).count() == 0


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    network = L.Network(["a", "b", "c"])
    network.weights = {k: rng.normal(size=v.shape) * 0.3 for k, v in network.weights.items()}
    batch = rng.integers(97, 105, (5, L.WINDOW)).astype(np.uint8)
    truth, inside = np.array([0, 1, 2, 1, 0]), np.ones((5, L.WINDOW), bool)

    def loss():
        return -np.log(network.label(batch)[:, np.arange(5), truth]).mean()

    grads = network.gradients(batch, truth, inside)
    for name, value in network.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), value.shape)
        kept, step = value[at], 1e-2
        value[at] = kept + step
        above = loss()
        value[at] = kept - step
        below = loss()
        value[at] = kept
        assert abs((above - below) / (2 * step) - grads[name][at]) < 0.02 * abs(grads[name][at]) + 1e-4, name
