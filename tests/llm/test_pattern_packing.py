"""Packing by cutting-stock patterns: whole ids, little padding, few cuts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import samples
from tokenizers import Tokenizer

from notaspark.llm.pattern_packing import cutting_patterns, document_ids, fill, pack_by_patterns

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizers_own_ids(spark):
    tokenizer = Tokenizer.from_file(FILE)
    odd = ["It's U.S.A., don't 3,5.. a.b,", "a   b　　 c  d  \u0085 e", "  two\n\n\n three \t", "<|endoftext|>  <|endoftext|>x",
           "日本語。テスト \x00 \x1f a\x1cb", " ", "x" * 3000]
    rows = samples.documents(n=40) + [(2000 + i, t) for i, t in enumerate(odd)] + [(None, "no id"), (7, None), (7, None)]
    table = spark.createDataFrame([(*r, "mine", 1) for r in rows], "doc_id long, text string, ids string, start int")
    got = pack_by_patterns(document_ids(table.repartition(3), FILE), 100).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].setdefault(r.start, []).append((ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        whole = [x for start in sorted(pieces[i]) for x in pieces[i][start][0][0]]
        assert whole == expected and pieces[i][0][0][1] == len(expected), repr(text)[:80]
    assert len(pieces[7][0]) == 2
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 100


def test_patterns_use_the_fewest_sequences():
    # Seven pieces of 6, seven of 4 and three of 5 fill at best 7 + 1.5 sequences of 10.
    found = cutting_patterns(np.array([4, 5, 6]), np.array([7.0, 3.0, 7.0]), 10)
    assert abs(sum(uses for _, uses in found) - 8.5) < 1e-9
    held = sum(counts * uses for counts, uses in found)
    assert (held >= np.array([7, 3, 7]) - 1e-9).all()
    assert all(counts @ np.array([4, 5, 6]) <= 10 for counts, _ in found)


def test_little_padding_and_few_cuts():
    rng = random.Random(4)
    tokens = [min(9000, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(5000)]
    classes = np.array([-(-(n % 2048) // 16) for n in tokens])
    sizes, wanted = np.unique(classes[classes > 0], return_counts=True)
    patterns = [(np.repeat(sizes * 16, counts.round().astype(int))[::-1].tolist(), int(np.ceil(uses)))
                for counts, uses in cutting_patterns(sizes, wanted.astype(float), 128)]
    pieces = fill(tokens, patterns, 2048, 16)
    filled, of_document = defaultdict(int), defaultdict(int)
    for doc, _, length, sequence, _ in pieces:
        filled[sequence] += length
        of_document[doc] += length
    assert [of_document[i] for i in range(len(tokens))] == tokens
    padding = sum(2048 - n for n in filled.values() if n & (n - 1))
    assert padding < 0.002 * sum(tokens)
    assert len(pieces) - sum(-(-n // 2048) for n in tokens) < 0.1 * len(tokens)


def test_equal_lengths_that_never_fit_together_are_cut():
    pieces = fill([1100] * 100, [([1104], 100)], 2048, 16)
    filled = defaultdict(int)
    for _, _, length, sequence, _ in pieces:
        filled[sequence] += length
    assert all(n == 2048 or n & (n - 1) == 0 for n in filled.values())


def test_no_documents(spark):
    assert pack_by_patterns(document_ids(samples.table(spark, []), FILE)).count() == 0
