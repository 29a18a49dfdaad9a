"""Quality rules that reject texts repeating themselves, found with suffix arrays.

For each text, the suffixes that begin with a window of ``WINDOW`` words seen
twice or more are sorted (prefix doubling over word windows); no other suffix can
share that many words with another. Neighbours' longest common prefixes then give
the longest repeat and, for every suffix, the deepest interval it lies in. The
union of these spans is the repeated part of the text.

Two base rules ask for at least ``min_words`` words and for at most
``max_repeat_percent`` of them in repeated windows. Texts that pass must also keep the
stricter limits on their maximal repeats: ``max_covered_percent`` of the words in
repeated spans, and no single repeat longer than ``max_longest_percent`` of the words,
unless it is under ``short_repeat`` words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from notaspark.llm import texts as X
from notaspark.sources.tables import read_table

WINDOW = 8
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def _dense(*keys: np.ndarray) -> np.ndarray:
    """Order-preserving numbers, equal where all keys are equal; the first key leads."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def repeated_words(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text inside repeated windows, and its longest repeat in words.

    ``words`` holds the word hashes of consecutive texts cut at ``offsets``.
    Repeats never cross texts.
    """
    n, n_rows = len(words), len(offsets) - 1
    covered, longest = np.zeros(n_rows, np.int64), np.zeros(n_rows, np.int64)
    if n < WINDOW:
        return covered, longest
    rows = X.row_numbers(offsets)
    window, width = words, 1
    while width < WINDOW:
        window = X.mix(window[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + window[width:])
        width *= 2
    inside = np.flatnonzero(rows[:n - WINDOW + 1] == rows[WINDOW - 1:])
    bits = np.uint64(max(1, int(n_rows - 1).bit_length()))
    keys = (rows[inside].astype(np.uint64) << (np.uint64(64) - bits)) | (window[inside] >> bits)
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated) == 0:
        return covered, longest
    place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    at = inside[repeated[place] == keys]

    # Suffix ranks of the repeated windows, doubled until all differ.
    levels = [np.full(n + 1, -1, np.int64)]
    levels[0][at] = _dense(rows[at], keys[repeated[place] == keys])
    step = WINDOW
    while levels[-1][at].max() < len(at) - 1:
        rank = levels[-1]
        after = np.minimum(at + step, n)
        same_text = np.append(rows, -1)[after] == rows[at]
        following = np.where(same_text & (rank[after] >= 0), rank[after], -1 - after)
        doubled = np.full(n + 1, -1, np.int64)
        doubled[at] = _dense(rank[at], following)
        levels.append(doubled)
        step *= 2
    order = at[np.argsort(levels[-1][at])]

    # Common prefixes of neighbours: whole doubled windows first, then single words.
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        size, rank = WINDOW << level, levels[level]
        equal = (rank[a] >= 0) & (rank[a] == rank[b])
        common += size * equal
        a, b = np.minimum(a + size * equal, n), np.minimum(b + size * equal, n)
    row_of, padded = np.append(rows, -1), np.append(words, np.uint64(0))
    going = common > 0
    for _ in range(WINDOW - 1):
        going &= (padded[a] == padded[b]) & (row_of[a] == rows[order[:-1]]) & (row_of[b] == row_of[a])
        common += going
        a, b = np.minimum(a + going, n), np.minimum(b + going, n)

    deepest = np.zeros(len(order), np.int64)
    deepest[1:] = common
    deepest[:-1] = np.maximum(deepest[:-1], common)
    np.maximum.at(longest, rows[order], deepest)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, order, 1)
    np.add.at(edges, order + deepest, -1)
    total = np.zeros(n + 1, np.int64)
    np.cumsum(np.cumsum(edges[:-1]) > 0, out=total[1:])
    return np.diff(total[offsets]), longest


def duplicate_lines(slab: X.Slab) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(slab.data == 10)
    starts = np.unique(np.concatenate((slab.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(slab.data)]
    ends = np.searchsorted(breaks, starts)
    row = np.searchsorted(slab.offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(slab.data))[ends], slab.offsets[row + 1])
    word_starts = slab.word_bounds[0]
    held = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends, row = starts[held], ends[held], row[held]
    lines = X.substring_hashes(X.prefix_sums(slab.data), starts, ends)
    distinct, _ = X.distinct_per_row(row, lines)
    count = lambda x: np.bincount(x, minlength=slab.rows)
    return count(row) - count(distinct)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measures of each text of an Arrow column."""
    out = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for slab in X.slabs(texts):
        covered, longest = repeated_words(slab.word_hashes(), slab.word_offsets)
        for name, values in (
                ("n_words", np.diff(slab.word_offsets)),
                ("word_chars", slab.count(~X.IS_SPACE[slab.data] & ((slab.data & 0xC0) != 0x80))),
                ("n_symbols", slab.count(_IS_SYMBOL[slab.data])),
                ("n_dup_lines", duplicate_lines(slab)),
                ("n_repeat_words", covered), ("longest_repeat", longest)):
            out[name].append(values)
    return {name: np.concatenate(parts) for name, parts in out.items()}


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    found = measure(texts)
    return pa.StructArray.from_arrays([pa.array(found[name]) for name in MEASURES], list(MEASURES))


def quality(text: Column | str, min_words: int = 20, max_repeat_percent: int = 30,
            max_covered_percent: int = 20, max_longest_percent: int = 8, short_repeat: int = 20) -> Column:
    """The measures of a text with ``base_failed`` and ``kept``, as one struct.

    Null and empty texts have no words and fail.
    """
    found = _measures(text)
    covered = lambda percent: 100 * found.n_repeat_words > percent * found.n_words
    base_failed = (found.n_words < min_words) | covered(max_repeat_percent)
    long = ((found.longest_repeat >= short_repeat)
            & (100 * found.longest_repeat > max_longest_percent * found.n_words))
    return F.struct(*[found[name].alias(name) for name in MEASURES], base_failed.alias("base_failed"),
                    (~(base_failed | covered(max_covered_percent) | long)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", quality("text").alias("found")).select("doc_id", "found.*")
