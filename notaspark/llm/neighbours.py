"""Approximate nearest neighbours with a permutation index.

A vector is represented by its ``ORDERED`` nearest pivots in order. Each shard of
vectors posts these orders in one inverted file per pivot. A query reads the files
of its own pivots only, which is enough for the footrule distance between the two
orders (absent pivots count as last), and the closest ``CANDIDATES`` share of the
shard is ranked again by the exact cosine.

Pivots are a bounded sample; every vector is indexed. Shards and blocks of queries
have fixed sizes, and each pair of them is one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notaspark.llm.frames import bounded_sample
from notaspark.session import materialize
from notaspark.sources.tables import read_table

PIVOTS, ORDERED = 512, 32        # a query reads a sixteenth of the postings
CANDIDATES, LEAST_CANDIDATES = 0.1, 512
SHARD_ROWS, QUERY_ROWS = 20_000, 2_000


def weights(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per vector and pivot: ``ORDERED`` for the nearest pivot, one less for the next, 0 for the rest."""
    n_ordered = min(ORDERED, len(pivots))
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :n_ordered]
    out = np.zeros((len(vectors), len(pivots)), np.int16)
    np.put_along_axis(out, order, np.arange(n_ordered, 0, -1, dtype=np.int16)[None], 1)
    return out


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one shard for each query, never one of the same id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    norms = np.linalg.norm(vectors, axis=1)
    posted = weights(vectors / norms[:, None], pivots)
    files = [(at := np.flatnonzero(column), column[at]) for column in posted.T]
    n_candidates = min(len(ids), max(LEAST_CANDIDATES, int(CANDIDATES * len(ids))))
    found = []
    for query_id, query, own in zip(query_ids, queries, weights(queries / np.linalg.norm(queries, axis=1)[:, None], pivots)):
        # Footrule distance is a constant less twice the sum of the smaller weights.
        near = np.zeros(len(ids), np.int64)
        for pivot in np.flatnonzero(own):
            at, weight = files[pivot]
            near[at] += np.minimum(weight, own[pivot])
        near = near * len(ids) - np.arange(len(ids))        # ties go to the smaller id
        near[ids == query_id] = np.iinfo(np.int64).min
        at = np.argpartition(-near, n_candidates - 1)[:n_candidates]
        at = at[ids[at] != query_id]
        score = (vectors[at] * query).sum(1) / (norms[at] * np.linalg.norm(query))
        best = np.lexsort((ids[at], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine of each one whose vec_id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.
    Vectors that are null, zero, hold a null or non-finite component or differ in
    length from most pivots take no part, nor do rows without a vec_id. Of rows
    that repeat a vec_id and vector one counts.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", value.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()
    sample = bounded_sample(usable, PIVOTS, "vec_id").toPandas()["embedding"]
    length = int(sample.map(len).mode().max()) if len(sample) else 0
    pivots = np.array([v for v in sample if len(v) == length], float).reshape(-1, max(length, 1))
    pivots /= np.linalg.norm(pivots, axis=1)[:, None]
    usable = materialize(usable.where(F.size("embedding") == length), "vectors")
    queries = usable.where(F.col("vec_id") % every == 0)
    n_shards, n_blocks = -(-usable.count() // SHARD_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    shards = usable.withColumn("shard", deal(n_shards)).withColumn("block", all_of(n_blocks))
    blocks = queries.withColumn("block", deal(n_blocks)).withColumn("shard", all_of(n_shards))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        table = lambda frame: np.stack(frame["embedding"].to_numpy())
        return search_shard(shard["vec_id"].to_numpy(), table(shard), block["vec_id"].to_numpy(), table(block), pivots, k)

    found = (shards.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"))
