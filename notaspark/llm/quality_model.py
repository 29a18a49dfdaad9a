"""Quality scores from histogram gradient-boosted trees over document statistics.

Statistics cover the whole text. Training bins them by quantiles and grows
complete trees level by level from gradient histograms. The trees are kept as flat
arrays, one row per tree, so that scoring walks all documents down one level with
a single array lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.llm import texts as X
from notaspark.llm.frames import bounded_sample, map_batches
from notaspark.llm.quality import measure
from notaspark.session import materialize
from notaspark.sources.tables import read_table

TRAINING_ROWS = 20_000      # labelled rows the trees are fitted on, at most
TREES, DEPTH, BINS, RATE, LEAF_WEIGHT = 80, 4, 64, 0.15, 4.0
THRESHOLD = 0.7
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58),
            "stop": b".,;:", "mark": b"!?", "symbol": b"#*$%&|<>", "other": b"\"'()[]{}/\\@=+_~^`-",
            "line": b"\n", "high": range(194, 245)}


def statistics(texts: pa.Array) -> dict[str, pa.Array]:
    """One array of statistics per text: length, word shape, repetition and shares of byte classes."""
    m = measure(texts)
    words = np.maximum(m["n_words"], 1)
    columns = [np.log1p(m["n_words"]), m["word_chars"] / words, m["n_repeat_words"] / words,
               m["n_dup_lines"] / words, m["longest_repeat"] / words]
    shares: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(len(_CLASSES) + 2)]
    for slab in X.slabs(texts):
        size = np.maximum(np.diff(slab.offsets), 1)
        for out, members in zip(shares, _CLASSES.values()):
            flags = np.zeros(256, bool)
            flags[list(members)] = True
            out.append(slab.count(flags[slab.data]) / size)
        rows = X.row_numbers(slab.word_offsets)
        distinct, _ = X.distinct_per_row(rows, slab.word_hashes(lower=True))
        n = np.maximum(np.diff(slab.word_offsets), 1)
        shares[-2].append(np.bincount(distinct, minlength=slab.rows) / n)
        lengths = slab.word_bounds[1] - slab.word_bounds[0]
        shares[-1].append(np.bincount(rows, lengths > 15, slab.rows) / n)
    table = np.stack(columns + [np.concatenate(s) for s in shares], 1)
    offsets = pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32())
    return {"statistics": pa.ListArray.from_arrays(offsets, pa.array(table.reshape(-1)))}


@dataclass
class Trees:
    """Complete binary trees: feature and threshold per inner node, value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    base: float

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(table), self.base), np.arange(len(table))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(table), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (table[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(table: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for log loss; without both labels every score is the labels' mean."""
    n, n_features = table.shape
    mean = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    inner, base = 2**DEPTH - 1, float(np.log(mean / (1 - mean)))
    features, values = np.zeros((TREES, inner), np.int64), np.zeros((TREES, inner + 1))
    thresholds = np.full((TREES, inner), np.inf)
    if n == 0 or labels.min() == labels.max():
        return Trees(features, thresholds, values, base)
    edges = np.quantile(table, np.arange(1, BINS) / BINS, axis=0).T
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, table.T)], 1)
    cells = binned + np.arange(n_features) * BINS
    total = np.full(n, base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            width, first = 2**level, 2**level - 1
            at = ((node - first)[:, None] * (n_features * BINS) + cells).reshape(-1)
            sums = [np.bincount(at, np.repeat(x, n_features), width * n_features * BINS)
                    .reshape(width, n_features, BINS).cumsum(2) for x in (gradient, weight)]
            (g, h), (all_g, all_h) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + LEAF_WEIGHT) + (all_g - g)**2 / (all_h - h + LEAF_WEIGHT)
            best = gain[:, :, :-1].reshape(width, -1).argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            features[tree, first:first + width] = feature
            thresholds[tree, first:first + width] = edges[feature, cut]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(n), feature[own]] > cut[own])
        leaf = node - inner
        values[tree] = RATE * (np.bincount(leaf, gradient, inner + 1)
                               / (np.bincount(leaf, weight, inner + 1) + LEAF_WEIGHT))
        total += values[tree][leaf]
    return Trees(features, thresholds, values, base)


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Each row's ``score`` and ``predicted`` label, with ``held_out``.

    Rows whose crc32(doc_id) leaves 2 when divided by 4 are held out of training.
    ``labels`` has doc_id and quality (0, 1 or null). Null texts count as empty;
    only the text decides a score.
    """
    table = materialize(map_batches(documents.select("doc_id", "text"), lambda b: statistics(b.column(1)),
                                    "statistics array<double>"), "statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = labels.where("quality is not null").select("doc_id", "quality")
    labelled = table.where(~held_out).join(known, "doc_id")
    sample = (bounded_sample(labelled, training_rows, "doc_id", "quality", "statistics")
              .select("statistics", "quality").toPandas())
    width = len(statistics(pa.array([""]))["statistics"].values)
    trees = fit_trees(np.array(sample["statistics"].tolist(), float).reshape(-1, width),
                      sample["quality"].to_numpy(float))

    def score(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {"score": trees.score(batch.column(2).flatten().to_numpy().reshape(-1, width))}

    scored = map_batches(table.select("doc_id", held_out.alias("held_out"), "statistics"), score, "score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels."""
    return score_quality(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))
