"""Mixing sources to target weights by systematic sampling.

Sources weigh 3, 1, 2, repeating in code-point order with null last, and share a
total of ``share`` times all words. A source gives at most ``max_repeats`` times
its own words; what it cannot give goes to the others by weight.

Every document of a source expects the same number of copies, target over size.
Walking the source's documents and summing expected copies from a random start,
a document is taken once for each whole number its part of the sum crosses. The
walk goes from small texts to large ones, so that the words taken miss the target by
little more than the largest text. The sum is a rank times a rate, and ranks come
from per-bucket counts, so no task holds a whole source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.llm import texts as X
from notaspark.llm.frames import map_batches, text_column
from notaspark.operators.windows import running_aggregates
from notaspark.session import materialize
from notaspark.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0


def word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Number of words of each text; null has none."""
    counts = [np.zeros(0, np.int64), *(np.diff(slab.word_offsets) for slab in X.slabs(texts))]
    return {"size": np.concatenate(counts)}


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and the words to take, ``target``.

    ``share`` must not exceed ``max_repeats``. The loop moves one row per round:
    a source above its limit is held there, and the rest is shared again.
    """
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("_key", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")))
                 .withColumn("_first", F.substring("_key", 1, 3)).withColumn("_one", F.lit(1)))
    ranked = running_aggregates(by_source, [], [F.col("_key")], "_first", sums={"_rank": "_one"})
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    table = materialize(ranked.select("source", "source_size", weight.alias("weight")), "sources")
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, held_before = 0.0, -1
    while True:
        held = F.col("weight") * rate >= limit
        n_held, words, open_weight = table.agg(
            F.count(F.when(held, 1)), F.coalesce(F.sum(F.when(held, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0.0))).first()
        if n_held == held_before or open_weight == 0:
            break
        held_before, rate = n_held, (total - words) / open_weight
    return table.select("source", "source_size", F.least(F.col("weight") * rate, limit).alias("target"))


def mix_sources(documents: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """doc_id, source, size, source_size, target, taken, copies and version of every row.

    One row out per row in, repeated rows included; ``copies`` says how often the
    mix holds the document, ``taken`` how many words that makes, and ``version``
    is a hash of the text. The same rows and seed give the same mix, however they
    are partitioned; rows that repeat a doc_id and text may swap copies.
    """
    version = F.xxhash64(text_column(documents)).alias("version")
    sized = materialize(map_batches(documents.select("doc_id", "source", version, "text"),
                                    lambda b: word_counts(b.column(3)), "size long"), "sizes")
    place = F.xxhash64(F.lit(seed), "doc_id", "version")
    size_class = (F.log(F.col("size") + 1.0) * 16).cast("long")
    walk = (sized.withColumn("_place", place)
            .withColumn("_bucket", size_class * 64 + F.pmod("_place", F.lit(64)))
            .withColumn("_one", F.lit(1)).withColumn("_named", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    ranked = running_aggregates(walk, ["_named"], [F.col("_place"), F.col("doc_id")], "_bucket", sums={"_rank": "_one"})
    targets = source_targets(sized, weights, share, max_repeats)
    out = ranked.join(targets.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.lit(seed), "_named"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("_rank") * rate + start) - F.floor((F.col("_rank") - 1) * rate + start)
    return (out.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "copies", "version"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents at the standard weights."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
