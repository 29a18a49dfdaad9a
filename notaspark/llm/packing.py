"""Best-fit packing of documents into training sequences of a fixed length.

Documents become token ids plus an end id; only documents longer than a sequence
are cut. Pieces are dealt at random to packing tasks of a fixed number of pieces,
and each packs them online, in the order they come, with bounded space:
``OPEN_BINS`` sequences stay open, in a bitset keyed by free space. A piece goes
where it leaves the least room, else into a new sequence; when there are too many,
the fullest closes first. Packing moves lengths only; token ids stay where they are
until each piece has its place.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from notaspark.llm.tokens import word_tokenizer
from notaspark.session import materialize
from notaspark.sources.tables import read_table

SEQUENCE_LENGTH = 2048
OPEN_BINS = 32
PIECES_PER_TASK = 50_000
END_ID = 0


def best_fit(lengths: Iterable[int], capacity: int, open_bins: int = OPEN_BINS) -> Iterator[tuple[int, int]]:
    """The sequence and offset of each piece, in the order given; 1 <= length <= capacity."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]   # sequences by free space
    sizes = 0          # bit f is set while some open sequence has f free
    n_open = n_bins = 0
    for length in lengths:
        fitting = sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[free].pop()
            if not with_room[free]:
                sizes ^= 1 << free
            n_open -= 1
        else:
            free, bin_ = capacity, n_bins
            n_bins += 1
            if n_open >= open_bins:
                fullest = (sizes & -sizes).bit_length() - 1
                with_room[fullest].pop()
                if not with_room[fullest]:
                    sizes ^= 1 << fullest
                n_open -= 1
        yield bin_, capacity - free
        left = free - length
        if left:
            with_room[left].append(bin_)
            sizes |= 1 << left
            n_open += 1


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token pieces of every row: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text is
    its end id alone.
    """
    schema = StructType([documents.schema["doc_id"]]
                        + StructType.fromDDL("piece int, start long, length long, ids binary").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for first, ids, offsets in word_tokenizer(tokenizer_file).encode(batch.column(1), END_ID):
                sizes = np.diff(offsets)
                n_pieces = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                start = piece * length
                ends = np.minimum(start + length, sizes[row])
                data = ids.astype("<u4").tobytes()
                cuts = np.stack((offsets[row] + start, offsets[row] + ends), 1) * 4
                yield pa.record_batch([batch.column(0).take(pa.array(first + row)), pa.array(piece, pa.int32()),
                                       pa.array(start), pa.array(ends - start),
                                       pa.array([data[a:b] for a, b in cuts.tolist()], pa.binary())],
                                      names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, open_bins: int = OPEN_BINS,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs a long column ``length``.

    ``pieces`` should be a stored table of narrow rows, as it is counted first and a
    task reads all its pieces before it returns any. Every sequence is filled from 0
    without gaps and holds at most ``capacity`` tokens.
    """
    tasks = -(-pieces.count() // pieces_per_task) or 1
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        lengths = (n for batch in batches for n in batch.column(columns.index("length")).to_pylist())
        placed = best_fit(lengths, capacity, open_bins)
        for batch in batches:
            places = np.array(list(islice(placed, batch.num_rows)), np.int64)
            task = batch.column(len(columns))[0].as_py()
            yield pa.record_batch([*batch.columns[:-1], pa.array(places[:, 0] + (task << 40)),
                                   pa.array(places[:, 1])], names=schema.names)

    order = F.xxhash64(*columns)
    dealt = (pieces.repartition(tasks, order).withColumn("_task", F.spark_partition_id())
             .sortWithinPartitions(order, *columns))
    return dealt.mapInArrow(run, schema)


def pack_with_ids(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` of :func:`token_pieces` with ``sequence_id`` and ``offset``, their ids kept.

    Only a key and the length of each piece go through the packing tasks.
    """
    stored = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    places = pack(stored.select("_piece", "length"), capacity).drop("length")
    return stored.join(places, "_piece").drop("_piece")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces, with the checksum of their ids and their place."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), path)
    return pack(materialize(pieces.select("doc_id", "piece", "start", "length",
                                          F.crc32("ids").alias("ids_crc32")), "pieces"))
