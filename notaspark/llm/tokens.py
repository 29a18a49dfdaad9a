"""Token ids of whole texts, each distinct word tokenised once per worker.

A text's ids are those of its words in a row, because the tokenizers read here
never join a word to the next one. Two kinds of BPE file are known:

* files that drop white space and ignore case: a word is what lies between spaces;
* byte-level files, which keep both: a word takes the white space before it along.

A full stop or comma after a letter or digit is a word of its own. Python workers
keep the ids of up to ``WORDS_KEPT`` words in a hash table, then start afresh.
Texts are read in slabs, so that memory depends on the longest text, not on how
many come at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from notaspark.llm import texts as X

WORDS_KEPT = 1_000_000
_SLOTS = 1 << 21
_IS_ALNUM = np.zeros(256, bool)
_IS_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
# White space beyond ASCII, as Unicode lists it.
_WIDE_SPACES = "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE_SPACE_CODES = {n: [int.from_bytes(s.encode()) for s in _WIDE_SPACES if len(s.encode()) == n] for n in (2, 3)}


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those of the places ``at`` that follow white space beyond ASCII."""
    at = at[data[at - 1] > 127]          # its last byte; at least two bytes come before ``at``
    code = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    wide = np.isin(code, _WIDE_SPACE_CODES[2])
    return at[wide | np.isin(data[np.maximum(at - 3, 0)].astype(np.int64) << 16 | code, _WIDE_SPACE_CODES[3])]


def _spaced_words(slab: X.Slab) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words with the white space before them; they cover every byte."""
    space = X.IS_SPACE[slab.data]
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[:1] = False
    starts[_after_wide_space(slab.data, np.flatnonzero(starts))] = False
    starts[slab.offsets[:-1][np.diff(slab.offsets) > 0]] = True
    at = np.flatnonzero(starts)
    return at, np.append(at, len(slab.data))[1:]


def _last_mark_apart(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same words, a last full stop or comma after a letter or digit as its own word."""
    last = data[ends - 1]
    split = ((last == 46) | (last == 44)) & (ends - starts > 1)
    split[split] = _IS_ALNUM[data[ends[split] - 2]]
    cut, after = ends[split] - 1, np.flatnonzero(split) + 1
    return np.insert(starts, after, cut), np.insert(ends - split, after, cut + 1)


class WordTokenizer:
    """Ids of texts from a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.folds = self.tokenizer.normalizer is not None      # no case, no white space
        self._forget()

    def _forget(self) -> None:
        self.words = 0
        self.keys = np.zeros(_SLOTS, np.uint64)    # word hashes; 0 is a free slot
        self.starts = np.zeros(_SLOTS, np.int32)   # where each word's ids start in ``ids``
        self.lengths = np.zeros(_SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.n_ids = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word: its own, or the free one where its search ends."""
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        held = self.keys[slot]
        going = np.flatnonzero((held != hashes) & (held != 0))
        while len(going):
            slot[going] = (slot[going] + 1) % _SLOTS
            held = self.keys[slot[going]]
            going = going[(held != hashes[going]) & (held != 0)]
        return slot

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Tokenise words whose slots are still free."""
        unseen, first = np.unique(hashes, return_index=True)
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        total = int(lengths.sum())
        while self.n_ids + total > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.n_ids:self.n_ids + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        begins = self.n_ids + np.cumsum(lengths) - lengths
        self.n_ids += total
        self.words += len(unseen)
        left = np.arange(len(unseen))
        while len(left):                 # words that want one slot: the last stays, the others look on
            slot = self._slots(unseen[left])
            self.keys[slot] = unseen[left]
            placed = self.keys[slot] == unseen[left]
            self.starts[slot[placed]] = begins[left[placed]]
            self.lengths[slot[placed]] = lengths[left[placed]]
            left = left[~placed]

    def encode_slab(self, slab: X.Slab, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the slab's texts in a row, ``end`` after each, and where each text starts."""
        if self.words > WORDS_KEPT:
            self._forget()
        data = slab.data
        if self.folds and b"<|" not in data.tobytes():      # names of special tokens do heed case
            data = X.LOWER_ASCII[data]
        starts, ends = slab.word_bounds if self.folds else _spaced_words(slab)
        starts, ends = _last_mark_apart(data, starts, ends)
        hashes = np.maximum(X.substring_hashes(X.prefix_sums(data), starts, ends), np.uint64(1))
        slot = self._slots(hashes)
        new = self.keys[slot] == 0
        if new.any():
            self._learn(data, starts[new], ends[new], hashes[new])
            slot[new] = self._slots(hashes[new])
        lengths = self.lengths[slot]
        offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        row_ends = offsets[np.searchsorted(starts, slab.offsets)]         # ids before each row, without ends
        picked = self.ids[np.repeat(self.starts[slot] - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return (np.insert(picked, row_ends[1:], np.uint32(end)),
                row_ends + np.arange(slab.rows + 1))

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slab by slab: the first row, the ids of its texts in a row, and where each text starts."""
        for slab in X.slabs(texts):
            yield slab.first_row, *self.encode_slab(slab, end)


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
