"""Quality rules and quality scores."""

from __future__ import annotations

import random
import zlib

import plain
import samples

from notaspark.llm.quality import quality
from notaspark.llm.quality_model import score_quality


def test_measures_match_plain_counts(spark):
    rows = samples.documents(seed=11)
    got = samples.table(spark, rows).select("doc_id", quality("text").alias("q")).select("doc_id", "q.*").collect()
    expected = {i: plain.quality_measures(text) for i, text in rows}
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == expected
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert {r.base_failed for r in got} == {True, False}


def test_one_long_repeat_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(3)
    names = [f"w{i}" for i in range(2000)]
    passage = " ".join(rng.sample(names, 120))
    clean = " ".join(rng.sample(names, 800))
    rows = [(1, clean), (2, f"{clean[:1500]} {passage} x {passage}")]
    got = {r.doc_id: r.q for r in samples.table(spark, rows).select("doc_id", quality("text").alias("q")).collect()}
    assert got[1].kept and got[1].longest_repeat == 0
    assert got[2].longest_repeat == 120 and not got[2].kept


def test_maximal_repeats_reject_texts_that_pass_the_base_rules(spark):
    rng = random.Random(4)
    names = [f"w{i}" for i in range(3000)]
    cases = {1: (40, 1), 2: (15, 8), 3: (15, 2)}     # words of a passage, and how many passages come twice
    rows = []
    for i, (size, times) in cases.items():
        words = rng.sample(names, 1000)
        passages = [" ".join(words[k * size:(k + 1) * size]) for k in range(times)]
        rest = 400 if i == 1 else 1000
        rows.append((i, " ".join(words[:rest]) + " x " + " y ".join(passages)))
    got = {r.doc_id: r.q for r in samples.table(spark, rows).select("doc_id", quality("text").alias("q")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [got[1].longest_repeat, got[2].n_repeat_words, got[2].longest_repeat] == [40, 240, 15]
    assert [got[i].kept for i in cases] == [False, False, True]


def test_scores_of_held_out_rows_follow_the_labels(spark):
    rng = random.Random(6)
    known = samples.vocabulary(rng)
    good = {i: rng.random() < 0.6 for i in range(500)}
    rows = [(i, samples.prose(rng, known, 60) if g else "$$ " + " ".join(rng.choices(["BUY", "now", "!!!", "55"], k=60)))
            for i, g in good.items()]
    odd = [(None, None), (900, ""), (901, None), (3, rows[3][1])]
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()] + [(None, 1), (900, None)],
                                   "doc_id long, quality int")
    got = score_quality(samples.table(spark, rows + odd), labels).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in good]
    assert {r.doc_id for r in held} == {i for i in good if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(good[r.doc_id] == bool(r.predicted) for r in held) >= 0.95 * len(held)


def test_scores_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(samples.table(spark, [(1, "a b"), (2, None)]), none).collect()} == {0.5}
    assert score_quality(spark.createDataFrame([], samples.SCHEMA), none).count() == 0
