"""Near-duplicate groups by fast similarity sketching.

A text's set holds its distinct shingles of ``width`` words, A to Z lower-cased.
Each set gets a sketch of ``BANDS * ROWS`` coordinates: in every round each
shingle is hashed into one bin and the smallest value stays; rounds go on until
all bins are full (later rounds deal every shingle to one bin each, so that they
always fill). Two sets agree on a coordinate with a probability equal to their
similarity, closely concentrated. Sets that agree on a whole band are candidates:
at similarity 0.8, one pair in 100,000 shares no band.

Equal sets are joined first, so copies cost nothing more. The sets of a bucket
gather under its leader, one leader serving many buckets, and are compared there
on full sets through an inverted list of their shingles. A set is looked up only
while it is outside the largest group found so far, and only links that join two
groups are returned, never all pairs. Gatherings above ``BLOCK`` shingles are
dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.llm import texts as X
from notaspark.llm.frames import in_blocks, keyed_texts, map_batches
from notaspark.operators.components import connected_components
from notaspark.session import materialize
from notaspark.sources.tables import read_table

ROWS, BANDS = 5, 30
PERCENT = 80
BLOCK = 1 << 22
_ROUND_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, 2 * ROWS * BANDS, dtype=np.uint64)


def shingle_sets(slab: X.Slab, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as (row, hash), by row; a text of fewer words is one shingle."""
    words, offsets = slab.word_hashes(lower=True), slab.word_offsets
    rows = X.row_numbers(offsets)
    n_words = np.diff(offsets)
    hashes = np.zeros(len(words), np.uint64)
    whole = n_words[rows] >= width
    for k in range(width):
        part = np.zeros(len(words), np.uint64)
        part[:len(words) - k] = words[k:]
        # Words past the end of a short text do not count.
        part[np.arange(len(words)) + k >= offsets[1:][rows]] = 0
        hashes = X.mix(hashes * np.uint64(0x9E3779B97F4A7C15) + part)
    position = np.arange(len(words)) - offsets[:-1][rows]
    starts = np.where(whole, position <= n_words[rows] - width, position == 0)
    return X.distinct_per_row(rows[starts], hashes[starts])


def sketch(rows: np.ndarray, hashes: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``size`` values per set; empty sets stay full of ones."""
    out = np.full((n_rows, size), np.iinfo(np.uint64).max)
    flat = out.reshape(-1)
    for round_ in range(2 * size):
        if len(rows) == 0:
            break
        h = X.mix(hashes ^ _ROUND_SEEDS[round_])
        bins = (h % np.uint64(size)).astype(np.int64) if round_ < size else round_ - size
        np.minimum.at(flat, rows * size + bins, (np.uint64(round_) << np.uint64(54)) | (h >> np.uint64(10)))
        open_ = (out == np.iinfo(np.uint64).max).any(1)[rows]
        rows, hashes = rows[open_], hashes[open_]
    return out


def _sketch_batch(batch: pa.RecordBatch, width: int) -> dict[str, pa.Array | np.ndarray]:
    sizes, names, keys = [], [], []
    for slab in X.slabs(batch.column(batch.num_columns - 1)):
        rows, hashes = shingle_sets(slab, width)
        n = np.bincount(rows, minlength=slab.rows)
        first = np.cumsum(n) - n
        total = lambda values: np.where(n > 0, np.add.reduceat(
            np.append(values, np.uint64(0)), np.minimum(first, len(values))), 0).astype(np.uint64)
        names.append(np.stack((total(X.mix(hashes)), total(X.mix(hashes ^ np.uint64(0x5555)))), 1))
        bands = sketch(rows, hashes, slab.rows, ROWS * BANDS).reshape(slab.rows, BANDS, ROWS)
        key = np.full((slab.rows, BANDS), 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(ROWS):
            key = X.mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
        sizes.append(n)
        keys.append(key)
    n, names = np.concatenate(sizes), np.concatenate(names).view(np.int64)
    keys = np.concatenate(keys).view(np.int64)[n > 0].reshape(-1)
    offsets = np.concatenate(([0], np.cumsum(np.where(n > 0, BANDS, 0))))
    return {"n_shingles": n, "set_a": names[:, 0], "set_b": names[:, 1],
            "bands": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys))}


def joining_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar ones of some distinct sets, as few as needed."""
    n_sets, sizes = len(sets), np.array([len(x) for x in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(n_sets), sizes)
    order = np.argsort(elements, kind="stable")
    ordered, owner = elements[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    list_sizes = np.diff(np.append(first, len(ordered)))
    which = np.empty(len(order), np.int64)
    which[order] = np.repeat(np.arange(len(first)), list_sizes)
    starts = np.cumsum(sizes) - sizes
    group, links, todo = np.arange(n_sets), [], np.ones(n_sets, bool)
    while True:
        largest = np.bincount(group).argmax()
        waiting = np.flatnonzero(todo & (group != largest))
        if len(waiting) == 0:
            return links
        for x in waiting[:32]:
            todo[x] = False
            lists = which[starts[x]:starts[x] + sizes[x]]
            n = list_sizes[lists]
            at = np.arange(n.sum()) + np.repeat(first[lists] - (np.cumsum(n) - n), n)
            shared = np.bincount(owner[at], minlength=n_sets)
            similar = np.flatnonzero(100 * shared >= PERCENT * (sizes + sizes[x] - shared))
            for other in np.unique(group[similar], return_index=True)[1]:
                y = similar[other]
                if group[y] != group[x]:
                    links.append((x, y))
                    group[group == group[y]] = group[x]


def _compare(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Links within each gathering; rows (leader, part, id, text) come sorted."""
    key, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = np.array(joining_links(sets) if len(sets) > 1 else [], np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(np.array(ids, np.int64)[found[:, i]]) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        for slab in X.slabs(batch.column(3)):
            rows, hashes = shingle_sets(slab, width)
            cuts = np.searchsorted(rows, np.arange(slab.rows + 1))
            for i, (leader, part, id_) in enumerate(keys[slab.first_row:slab.first_row + slab.rows]):
                if (leader, part) != key:
                    yield links()
                    key, ids, sets = (leader, part), [], []
                if not ids or ids[-1] != id_:      # repeated rows of one document
                    ids.append(id_)
                    sets.append(hashes[cuts[i]:cuts[i + 1]].copy())
    yield links()


def gather(bands: DataFrame) -> DataFrame:
    """Rows (leader, part, id) from rows (band, id, n): sets that share a band share a part."""
    leaders = (bands.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("m"))
               .where("m > 1").select("band", "leader"))
    members = materialize(bands.join(leaders, "band").select("leader", "id", "n").distinct(), "members")
    return in_blocks(members, "leader", "id", "n", BLOCK).select("leader", "part", "id")


def near_duplicate_groups(documents: DataFrame, width: int = 5) -> DataFrame:
    """Each row's set size, group and whether it stays.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links), version (a hash of the text), kept (the row has that doc_id) and leads
    (the row has the group's smallest doc_id and version, so that one text leads even
    where ids are null or repeat); one row out per row in. Texts without words link
    with nothing and lead. Rows that repeat a doc_id share its links if their texts
    are equal; null doc_ids lead only groups without any other.
    """
    source = keyed_texts(documents)
    sets = materialize(map_batches(source, lambda b: _sketch_batch(b, width),
                                   "n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    filled = sets.where("n_shingles > 0")
    distinct = materialize(filled.groupBy("set_a", "set_b").agg(
        F.min(F.struct("number", "version", "n_shingles", "bands")).alias("s"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("first"))
        .select("set_a", "set_b", "first", "s.*").withColumn("id", F.xxhash64("set_a", "set_b")), "sets")
    bands = distinct.select(F.explode("bands").alias("band"), "id", F.col("n_shingles").alias("n"))
    gathered = (gather(bands).join(distinct.select("id", "number", "version"), "id")
                .join(source, ["number", "version"]).select("leader", "part", "id", "text")
                .repartition("leader", "part").sortWithinPartitions("leader", "part", "id"))
    links = materialize(gathered.mapInArrow(lambda it: _compare(it, width), "a long, b long"), "links")
    groups = connected_components(links)
    members = distinct.select("set_a", "set_b", "id", "first")
    members = (members.join(groups.toDF("id", "component"), "id", "left")
               .withColumn("id", F.coalesce("component", "id")))
    smallest = members.groupBy("id").agg(F.min("first").alias("first")).select(
        "id", F.col("first.doc_id").alias("component_id"), F.col("first.version").alias("leader"))
    named = members.select("set_a", "set_b", "id").join(smallest, "id").drop("id")
    columns = ["doc_id", "n_shingles", "component_id", "version", "leader"]
    out = sets.where("n_shingles = 0").withColumns(
        {"component_id": F.col("doc_id"), "leader": F.col("version")}).select(*columns)
    out = out.union(filled.join(named, ["set_a", "set_b"]).select(*columns))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return out.withColumns({"kept": kept, "leads": kept & (F.col("version") == F.col("leader"))}).drop("leader")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
