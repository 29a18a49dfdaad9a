"""Mining hard negatives: rows of another label that score nearly as high as a positive.

An anchor's positives are the best-scoring rows of its own label. Each positive opens a
window of scores just below its own, and the best rows of other labels in that window
are its hard negatives. An anchor's windows overlap, so they are not searched one by one:

* the windows' upper limits cut the scores into disjoint slots;
* every task keeps only the best ``k`` rows of each slot, and so do later merges;
* a window's answer is the best of its own slot and all lower ones, which hold at most
  ``k`` rows each, down to the window's lower limit.

Anchors are compared with all rows in blocks: shards of rows and blocks of anchors have
fixed sizes, and each pair of them is one task. A score is the inner product of the
vectors in steps of 1/256, as integers, so that it is exact; it must fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notaspark.session import materialize

SHARD_ROWS, ANCHOR_ROWS = 20_000, 2_000
ROWS_AT_ONCE = 64        # anchors whose scores are held at the same time


def steps(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as whole steps of 1/256, rounded down."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return np.floor(flat.astype(np.float64) * 256).reshape(len(vectors), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    longest = np.sqrt((a * a).sum(1).max() * (b * b).sum(1).max())
    if longest < 2.0**53:              # no partial sum is rounded
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def best_per_slot(scores: np.ndarray, ids: np.ndarray, limits: list[int], least: int,
                  k: int) -> Iterator[tuple[int, np.ndarray]]:
    """The best ``k`` places of each slot, ties to smaller ids.

    Slot i holds scores from ``limits[i]`` down to above ``limits[i + 1]``, the last
    one down to ``least``. Limits descend.
    """
    for slot, upper in enumerate(limits):
        inside = scores <= upper
        inside &= scores > limits[slot + 1] if slot + 1 < len(limits) else scores >= least
        at = np.flatnonzero(inside)
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
        yield slot, at[np.lexsort((ids[at], -scores[at]))][:k]


def search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows per anchor and slot: anchor_id, slot, vec_id and score.

    ``anchors`` also have ``limits`` (descending) and ``least``. An anchor meets the
    rows of its own label, itself left out, or those of all others.
    """
    n_shards, n_blocks = -(-rows.count() // SHARD_ROWS) or 1, -(-anchors.count() // ANCHOR_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    shards = rows.withColumn("shard", deal(n_shards)).withColumn("block", each(n_blocks))
    blocks = anchors.withColumn("block", deal(n_blocks)).withColumn("shard", each(n_shards))

    def compare(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if shard.num_rows and block.num_rows:
            ids, labels, vectors = shard["vec_id"].to_numpy(), shard["label"].to_numpy(), steps(shard["embedding"])
            own = steps(block["embedding"])
            asked = list(zip(*(block[c].to_pylist() for c in ("vec_id", "label", "limits", "least"))))
            for first in range(0, len(asked), ROWS_AT_ONCE):
                scores = inner_products(own[first:first + ROWS_AT_ONCE], vectors)
                for (anchor, label, limits, least), of_anchor in zip(asked[first:], scores):
                    meets = np.flatnonzero(ids != anchor if same_label else labels != label)
                    for slot, at in best_per_slot(of_anchor[meets], ids[meets], limits, least, k):
                        found.append((np.full(len(at), anchor), np.full(len(at), slot), ids[meets[at]],
                                      of_anchor[meets[at]]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(("anchor_id", "slot", "vec_id", "score"), columns)))

    by = ["dimensions", "shard", "block"] + ["label"] * same_label
    found = shards.groupBy(*by).cogroup(blocks.groupBy(*by)).applyInArrow(
        compare, "anchor_id long, slot long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, k: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """The hardest ``k`` negatives of every positive of every anchor.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on them.
    Negatives score between the two percentages of the positive's score, bounds
    included; the highest come first, ties to the smaller vec_id. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without a vec_id, a label or a vector, or with a null or non-finite component,
    take no part, and rows that repeat in all three columns count once. Vectors are
    compared with those of their own length. A positive that scores below 0 has no window.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    rows = materialize(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
                       .distinct().withColumn("dimensions", F.size("embedding")), "vectors")
    anchors = materialize(rows.where(is_anchor), "anchors")

    top = (1 << 63) - 1
    everything = {"limits": F.array(F.lit(top)), "least": F.lit(-top)}
    found = search(rows, anchors.withColumns(everything), True, n_positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    window = {"upper": F.expr(f"{high_percent} * positive_score div 100"),
              "lower": F.expr(f"({low_percent} * positive_score + 99) div 100")}
    positives = materialize(found.where("positive_score >= 0").withColumns(window), "positives")

    slots = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("upper"), asc=False).alias("limits"), F.min("lower").alias("least"))
    asked = anchors.join(slots, "vec_id")
    negatives = search(rows, asked, False, k).withColumnRenamed("vec_id", "negative_id")
    # A window's upper limit opens its slot, so every row at or below it counts.
    windows = negatives.join(positives, "anchor_id").where("score between lower and upper")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "negative_id")
    return (windows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    F.col("score").alias("negative_score")))
