"""Packing documents into training sequences by cutting-stock patterns.

A pattern says which document lengths fill one sequence together. The histogram of
all lengths, in at most 128 classes, gives a linear program: the fewest
sequences whose patterns hold every document. It is solved by column generation: the
program's prices go to a knapsack over the length of a sequence, which returns the
pattern that would help most, until none helps.

Documents are then dealt at random to tasks of a fixed number of documents. Each task
ranks its own by length and fills every pattern, rounded up, with the longest ones
that fit, the last place exactly. What the patterns leave over is laid end to end and
cut, the very last part at powers of two, so no sequence is left half empty.
Otherwise only documents longer than a sequence are cut.

The driver sees the histogram alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notaspark.llm.tokens import word_tokenizer
from notaspark.session import materialize
from notaspark.sources.tables import read_table

SEQUENCE_LENGTH = 2048
CLASSES = 128            # a pattern's sequence may stay as many tokens short as a class is wide
DOCUMENTS_PER_TASK = 50_000
MAX_COLUMNS = 10_000     # the program's solution is usable after any of them
END_ID = 1


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room``: its value and counts."""
    value, chosen = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fitting = np.searchsorted(sizes, space, "right")
        worth = prices[:fitting] + value[space - sizes[:fitting]]
        best = int(worth.argmax()) if fitting else -1
        value[space] = value[space - 1]
        if fitting and worth[best] > value[space] + 1e-12:
            value[space], chosen[space] = worth[best], best
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if chosen[space] < 0:
            space -= 1
        else:
            counts[chosen[space]] += 1
            space -= sizes[chosen[space]]
    return value[room], counts


def cutting_patterns(sizes: np.ndarray, wanted: np.ndarray, room: int) -> list[tuple[np.ndarray, float]]:
    """Patterns (count per size) and how often each is used, to hold ``wanted`` pieces of each size.

    ``sizes`` ascend. The uses are fractions whose sum is the least possible.
    """
    n = len(sizes)
    columns = np.diag((room // sizes).astype(float))
    costs, uses = np.ones(n), wanted / (room // sizes)
    inverse = np.diag(1 / (room // sizes))
    for _ in range(MAX_COLUMNS):
        prices = costs @ inverse
        worst = int(prices.argmin())
        if prices[worst] < -1e-9:          # more pieces than wanted of this size cost nothing
            column, cost = -np.eye(n)[worst], 0.0
        else:
            value, column = best_pattern(prices, sizes, room)
            cost = 1.0
            if value <= 1 + 1e-9:
                break
        change = inverse @ column
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        uses -= step * change
        uses[leaves] = step
        columns[:, leaves], costs[leaves] = column, cost
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    return [(columns[:, i], float(uses[i])) for i in range(n) if costs[i] and uses[i] > 1e-9]


def fill(tokens: list[int], patterns: list[tuple[list[int], int]], capacity: int,
         max_gap: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with ``tokens`` tokens.

    ``patterns`` are lists of lengths, longest first, and how many sequences to fill with each.
    """
    pieces, sequences = [], count()
    ranked: list[list[int]] = [[] for _ in range(capacity + 1)]      # documents by what is left of them
    held = 0                                                         # bit n is set while ranked[n] has some
    for doc, n in enumerate(tokens):
        pieces += [(doc, start, capacity, next(sequences), 0) for start in range(0, n - capacity + 1, capacity)]
        ranked[n % capacity].append(doc)
        held |= 1 << n % capacity
    held &= ~1

    for lengths, times in patterns:
        for _ in range(times):
            taken, free = [], capacity
            slots = [*lengths[:-1], capacity]
            while free:
                limit = min(slots[len(taken)] if len(taken) < len(slots) else capacity, free)
                size = (held & ((2 << limit) - 1)).bit_length() - 1
                if size < 0:
                    break
                taken.append((ranked[size].pop(), size))
                free -= size
                if not ranked[size]:
                    held ^= 1 << size
            if free > max_gap:             # what this pattern needs has run out
                for doc, size in taken:
                    ranked[size].append(doc)
                    held |= 1 << size
                break
            sequence, offset = next(sequences), 0
            for doc, size in taken:
                pieces.append((doc, tokens[doc] - size, size, sequence, offset))
                offset += size

    rest = [(doc, size) for size in range(capacity - 1, 0, -1) for doc in ranked[size]]
    total = sum(size for _, size in rest)
    last = total % capacity
    rooms = [capacity] * (total // capacity) + [1 << b for b in range(last.bit_length() - 1, -1, -1) if last >> b & 1]
    room, offset = 0, 0
    sequence = next(sequences)
    for doc, size in rest:
        while size:
            if offset == rooms[room]:
                room, offset, sequence = room + 1, 0, next(sequences)
            part = min(size, rooms[room] - offset)
            pieces.append((doc, tokens[doc] - size, part, sequence, offset))
            size, offset = size - part, offset + part
    return pieces


def document_ids(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and doc_tokens of every row.

    ``end_id`` closes every text; a null or empty text is that id alone.
    """
    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL("ids binary, doc_tokens long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for first, ids, offsets in word_tokenizer(tokenizer_file).encode(batch.column(1), end_id):
                data = ids.astype("<u4").tobytes()
                cuts = (offsets * 4).tolist()
                yield pa.record_batch([batch.column(0).slice(first, len(offsets) - 1),
                                       pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                                       pa.array(np.diff(offsets))], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack_by_patterns(documents: DataFrame, capacity: int = SEQUENCE_LENGTH,
                     documents_per_task: int = DOCUMENTS_PER_TASK) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``capacity`` tokens.

    Takes rows of :func:`document_ids`; returns doc_id, start, length, ids, doc_tokens,
    sequence_id and offset. Every id lies in one piece, and every sequence is filled from
    0 without gaps. Sequences a few tokens short of ``capacity`` are to be padded; those
    whose length is a power of two need not be. Rows that repeat are packed each for itself.
    """
    stored = materialize(documents.withColumn("row", F.monotonically_increasing_id()), "token-ids")
    width = -(-capacity // CLASSES)
    classes = (stored.select(F.ceil(F.col("doc_tokens") % capacity / width).alias("class"))
               .groupBy("class").count().orderBy("class").collect())
    total = sum(r["count"] for r in classes)
    classes = [r for r in classes if r["class"]]
    sizes = np.array([r["class"] for r in classes], np.int64)
    found = cutting_patterns(sizes, np.array([r["count"] for r in classes], float), -(-capacity // width)) if classes else []
    patterns = [(np.repeat(sizes * width, counts.round().astype(int))[::-1].tolist(), uses / total)
                for counts, uses in sorted(found, key=lambda p: -p[1])]
    tasks = -(-total // documents_per_task) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        own = [(lengths, int(np.ceil(share * table.num_rows))) for lengths, share in patterns]
        pieces = np.array(fill(table["doc_tokens"].to_pylist(), own, capacity, width), np.int64)
        rows, task = table["row"].to_numpy()[pieces[:, 0]], table["task"][0].as_py()
        columns = [rows, pieces[:, 1], pieces[:, 2], pieces[:, 3] + (task << 40), pieces[:, 4]]
        yield pa.record_batch([pa.array(c) for c in columns], names=["row", "start", "length", "sequence_id", "offset"])

    places = (stored.select("row", "doc_tokens").repartition(tasks, F.xxhash64("row"))
              .withColumn("task", F.spark_partition_id()).sortWithinPartitions("row")
              .mapInArrow(run, "row long, start long, length long, sequence_id long, offset long"))
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return stored.join(places, "row").select("doc_id", "start", "length", ids.alias("ids"), "doc_tokens",
                                             "sequence_id", "offset")


def documents_packed_by_patterns(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces, with the checksum of their ids and their place."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_by_patterns(document_ids(read_table(spark, tables_dir, "documents"), path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
