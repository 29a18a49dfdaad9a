"""Removal of long strings that occur more than once in a corpus, by suffix arrays.

Every string of ``length`` bytes is assigned to its anchor: the smallest hash of
any 64-byte substring in it. Equal strings have equal anchors, and consecutive
strings mostly share one, so a text falls into short stretches with one anchor
each. Anchors seen once hold nothing repeated. Stretches that share an anchor meet
in one shard, equal ones once with their number, and a suffix array of the shard
with its permuted common prefixes shows which strings start in two places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.llm import texts as X
from notaspark.llm.frames import in_blocks, keyed_texts
from notaspark.llm.suffix_arrays import common_prefixes, suffix_array
from notaspark.session import materialize
from notaspark.sources.tables import read_table

LENGTH = 400
CONTEXT = 64
SHARD_BYTES = 1 << 22
BLOCK = 1 << 24
_BREAK = 255       # never part of UTF-8 text


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def stretches(slab: X.Slab, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of starts of ``length``-byte strings with one anchor: row, start, n, anchor, content, again.

    ``again`` says that the anchor comes back within the run, so that the run can
    hold a repeat of its own: the smallest hash then stays after its place is passed.
    """
    n = len(slab.data)
    if n < length:
        return {name: np.zeros(0, np.int64) for name in ("row", "start", "n", "anchor", "content", "again")}
    context = min(CONTEXT, length)
    sums = X.prefix_sums(slab.data)
    at = np.arange(n - context + 1)
    hashes = X.substring_hashes(sums, at, at + context)
    anchors = sliding_minimum(hashes, length - context + 1)
    row = np.searchsorted(slab.offsets, np.arange(len(anchors)), "right") - 1
    whole = np.arange(len(anchors)) + length <= slab.offsets[1:][row]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(anchors)))
    passed = np.zeros(len(anchors), np.int64)
    passed[:-1] = (hashes[:len(anchors) - 1] == anchors[:-1]) & ~new[1:]
    again = np.add.reduceat(passed, starts)[whole[starts]]
    starts, sizes = starts[whole[starts]], sizes[whole[starts]]
    content = X.substring_hashes(sums, starts, starts + sizes - 1 + length)
    return {"row": row[starts], "start": starts - slab.offsets[row[starts]], "n": sizes,
            "anchor": anchors[starts].view(np.int64), "content": content.view(np.int64),
            "again": np.minimum(again, 1)}


def _stretch_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slab in X.slabs(batch.column(2)):
            found = stretches(slab, length)
            rows = pa.array(found.pop("row") + slab.first_row)
            yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows),
                                   *map(pa.array, found.values())], names=["number", "version", *found])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted stretches: rows (wanted, text) to (anchor, content, copies, part, bytes)."""
    for batch in batches:
        data, offsets = X.flat_bytes(batch.column(1))
        wanted = batch.column(0)
        fields = wanted.flatten()
        row = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
        starts = offsets[row] + fields.field("start").to_numpy()
        ends = starts + fields.field("n").to_numpy() - 1 + length
        raw = data.tobytes()
        for i in range(0, len(row), 10_000):
            cut = [raw[a:b] for a, b in zip(starts[i:i + 10_000].tolist(), ends[i:i + 10_000].tolist())]
            yield pa.record_batch([fields.field(c)[i:i + 10_000] for c in ("anchor", "content", "copies", "part")]
                                  + [pa.array(cut, pa.binary())],
                                  names=["anchor", "content", "copies", "part", "bytes"])


def repeated_starts(pieces: list[bytes], copies: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Ranges (piece, first, last) of starts of strings that also start elsewhere in the pieces."""
    text = np.frombuffer(bytes([_BREAK]).join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    previous, common = common_prefixes(text, suffix_array(text))
    repeated = common >= length
    repeated[previous[repeated]] = True
    piece = np.repeat(np.arange(len(pieces)), np.append(sizes[:-1] + 1, sizes[-1]))
    position = np.arange(len(text)) - begins[piece]
    repeated = (repeated | (copies[piece] > 1)) & (position <= sizes[piece] - length)
    edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    return list(zip(piece[first].tolist(), position[first].tolist(), position[last].tolist()))


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Shards of whole anchor groups, as they come sorted, to rows (anchor, content, first, last)."""
    keys, pieces, copies, held = [], [], [], 0

    def found() -> pa.RecordBatch:
        ranges = repeated_starts(pieces, np.array(copies), length) if pieces else []
        return pa.record_batch([pa.array([keys[p][0] for p, _, _ in ranges], pa.int64()),
                                pa.array([keys[p][1] for p, _, _ in ranges], pa.int64()),
                                pa.array([a for _, a, _ in ranges], pa.int64()),
                                pa.array([b for _, _, b in ranges], pa.int64())],
                               names=["anchor", "content", "first", "last"])

    for batch in batches:
        for anchor, content, n, part, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if held > SHARD_BYTES and (anchor, part) != (keys[-1][0], keys[-1][2]):
                yield found()
                keys, pieces, copies, held = [], [], [], 0
            keys.append((anchor, content, part))
            pieces.append(piece)
            copies.append(n)
            held += len(piece)
    yield found()


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = X.flat_bytes(batch.column(1))
        kept, spans = [], []
        for i, ranges in enumerate(batch.column(2).to_pylist()):
            text = data[offsets[i]:offsets[i + 1]]
            joined: list[list[int]] = []
            for r in sorted(ranges or [], key=lambda r: r["first"]):
                end = r["last"] + length
                if joined and r["first"] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], end)
                else:
                    joined.append([r["first"], end])
            cuts = [0, *(x for span in joined for x in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])))
            spans.append([{"start": a, "end": b} for a, b in joined])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([batch.column(0), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
                               pa.array(spans, kind)], names=["doc_id", "n_bytes", "kept", "removed"])


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that starts in two places.

    Returns doc_id, n_bytes, kept (bytes: a cut can split a character) and
    removed (spans start, end), one row per row. Strings are judged on the input
    and never cross texts; null texts are empty, and repeated rows are repeats.
    """
    source = keyed_texts(documents)
    runs = materialize(source.select("number", "version", "text").mapInArrow(
        lambda it: _stretch_batches(it, length),
        "number long, version long, start long, n long, anchor long, content long, again long"), "stretches")
    seen = (runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("number", "version", "start", "n")).alias("at")))
    shared = seen.groupBy("anchor").agg(F.sum(F.col("copies") + F.col("again")).alias("total")).where("total > 1").select("anchor")
    distinct = materialize(seen.join(shared, "anchor").select("anchor", "content", "copies", "at.*"), "shared")
    wanted = (in_blocks(distinct.withColumn("size", F.col("n") + length), "anchor", "content", "size", BLOCK)
              .groupBy("number", "version")
              .agg(F.collect_list(F.struct("start", "n", "anchor", "content", "copies", "part")).alias("wanted")))
    pieces = (wanted.join(source.dropDuplicates(["number", "version"]), ["number", "version"]).select("wanted", "text")
              .mapInArrow(lambda it: _cut(it, length),
                          "anchor long, content long, copies long, part long, bytes binary")
              .repartition("anchor", "part").sortWithinPartitions("anchor", "part"))
    found = materialize(pieces.mapInArrow(lambda it: _search(it, length),
                                          "anchor long, content long, first long, last long"), "repeats")
    ranges = (runs.join(found, ["anchor", "content"]).groupBy("number", "version")
              .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"),
                                          (F.col("start") + F.col("last")).alias("last"))).alias("ranges")))
    return (source.join(ranges, ["number", "version"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(lambda it: _remove(it, length),
                        "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once strings of 400 bytes found twice are removed."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")
