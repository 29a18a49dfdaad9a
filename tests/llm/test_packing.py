"""Token pieces against the tokenizer itself, and best-fit packing."""

from __future__ import annotations

import os
import random

import numpy as np
import samples
from tokenizers import Tokenizer

from notaspark.llm.packing import OPEN_BINS, best_fit, pack, pack_with_ids, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_own_ids(spark):
    tokenizer = Tokenizer.from_file(FILE)
    odd = ["It's U.S.A., e.g. 3,5.. a.b,", "ÀÉ İstanbul ǅ ﬁ", "<|endoftext|> <|ENDOFTEXT|>", "tab\x0bfeed\x0c\x85  x",
           "á ́b .,., x., 日本語。テスト", "\x00 \x1f a\x1cb"]
    rows = samples.documents(n=20) + [(2000 + i, t) for i, t in enumerate(odd)]
    got = {}
    for r in token_pieces(samples.table(spark, rows), FILE, 100).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(got.get(r.doc_id, [])) and r.length == len(ids) <= 100
        got.setdefault(r.doc_id, []).extend(ids)
    for i, text in rows:
        assert got[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], repr(text)[:80]


def test_every_sequence_is_filled_without_gaps(spark):
    rng = random.Random(2)
    rows = [(i if i % 50 else None, rng.choice([rng.randint(1, 100), 100])) for i in range(2000)]
    got = pack(spark.createDataFrame(rows, "doc_id long, length long"), 100, pieces_per_task=700).collect()
    assert sorted(r.length for r in got) == sorted(n for _, n in rows)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
    assert len(ends) <= 1.03 * sum(n for _, n in rows) / 100 + 3
    assert pack(spark.createDataFrame([], "length long")).count() == 0


def test_a_piece_goes_where_it_leaves_least_room():
    assert list(best_fit([6, 7, 3, 4, 1], 10)) == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]


def test_the_fullest_sequence_closes_first():
    # With one open sequence, the first one is closed when the second starts.
    assert list(best_fit([6, 7, 4, 3], 10, open_bins=1)) == [(0, 0), (1, 0), (2, 0), (2, 4)]


def test_the_bound_on_open_sequences_closes_some_early():
    rng = random.Random(8)
    lengths = [rng.randint(20, 100) for _ in range(20000)]
    sequences = lambda bins: 1 + max(s for s, _ in best_fit(lengths, 100, bins))
    assert sequences(10**6) < sequences(OPEN_BINS) < sequences(4)


def test_packed_pieces_keep_their_ids(spark):
    rows = samples.documents(n=12) + [(3, "again"), (3, "again")]
    pieces = token_pieces(samples.table(spark, rows), FILE, 100)
    key = lambda r: (r.doc_id, r.piece, r.start, r.length, bytes(r.ids))
    assert sorted(map(key, pack_with_ids(pieces, 100).collect())) == sorted(map(key, pieces.collect()))
