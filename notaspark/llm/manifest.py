"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf, the digest of its fields. The rows of a language form a binary tree
in the order of their doc_id, and the roots of these trees, in the order of the languages,
form one more. A node is the digest of its one or two children. Whoever holds the final
root can check any row with the siblings on its way up.

Leaves are numbered over the whole table and cut into aligned chunks of ``2**HEIGHT``.
All proofs of a chunk are made together, as one multiproof: the chunk works out which
nodes its proofs miss, which is one sibling per level above it, fetches those once,
derives the nodes they share from its own leaves, and expands them into one proof per
leaf. So no task holds a whole language, and what is fetched grows with the number of
chunks only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from notaspark.session import materialize

HEIGHT = 12              # levels of one chunk
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values, each as its UTF-8 length, a colon and its text; null is a hyphen."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(
        F.coalesce(step.left, F.lit("")), node, F.coalesce(step.right, F.lit(""))), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of the siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.coalesce(s.left, s.right, F.lit(""))), ""), 256)


def numbered(leaves: DataFrame, order: list[str], height: int) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` in the given order, its ``size`` and their ``chunk``.

    Rows are sorted over all tasks at once, so a tree with most of them is split.
    """
    rows = materialize(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return (rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
            .withColumn("chunk", F.shiftright("place", height)).drop("row", "part", "shift"))


def climb(digests: list[str], size: int, height: int) -> list[list[str]]:
    """All nodes over one chunk of a level with ``size`` nodes, level by level, up to ``height`` more."""
    levels = [digests]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
        size = -(-size // 2)
    return levels


def _chunk_top(chunk: pa.Table, height: int) -> pa.Table:
    """The node over all leaves of a chunk; a tree that ends inside its chunk has its root there."""
    chunk = chunk.sort_by("place")
    size = chunk["size"][0].as_py()
    top = climb(chunk["digest"].to_pylist(), size, height)[-1][0]
    return pa.table({"tree": chunk["tree"][:1], "level": pa.array([height], pa.int32()), "place": chunk["chunk"][:1],
                     "digest": [top], "size": [-(-size // (1 << height))]})


def _nodes_above(chunk: pa.Table, height: int) -> pa.Table:
    """All nodes over the nodes of a chunk."""
    chunk = chunk.sort_by("place")
    tree, level, first, size = (chunk[c][0].as_py() for c in ("tree", "level", "place", "size"))
    nodes = [(tree, level + up, (first >> up) + i, digest, -(-size // (1 << up)))
             for up, digests in enumerate(climb(chunk["digest"].to_pylist(), size, height)) if up
             for i, digest in enumerate(digests)]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64()]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*nodes), kinds)],
                    names=["tree", "level", "place", "digest", "size"])


def upper_nodes(leaves: DataFrame, height: int) -> DataFrame:
    """Nodes at the tops of chunks and above: tree, level, place, digest and the size of the level.

    Each pass leaves one node in ``2**height``; two passes are enough for 16 million leaves.
    """
    schema = "tree string, level int, place long, digest string, size long"
    top = materialize(leaves.select("tree", "chunk", "place", "digest", "size")
                      .groupBy("tree", "chunk").applyInArrow(lambda chunk: _chunk_top(chunk, height), schema), "nodes")
    nodes, level = top, height
    while not (open_ := top.where("size > 1")).isEmpty():
        above = materialize(open_.withColumn("chunk", F.shiftright("place", height))
                            .groupBy("tree", "chunk").applyInArrow(lambda chunk: _nodes_above(chunk, height), schema), "nodes")
        nodes, level = nodes.unionByName(above), level + height
        top = above.where(F.col("level") == level)
    return nodes


def fetched(leaves: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """What each chunk's proofs miss: tree, chunk and ``path``, the siblings above it in order.

    A step without a sibling, where a node is alone, is there with two nulls.
    """
    chunks = leaves.select("tree", "chunk", "size").distinct()
    root = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    levels = F.when(root > height, F.sequence(F.lit(height), root - 1)).otherwise(F.array().cast("array<int>"))
    own = F.expr(f"shiftright(chunk, level - {height})")
    missing = (chunks.withColumn("level", F.explode(levels)).withColumn("own", own)
               .withColumn("place", F.col("own").bitwiseXOR(F.lit(1))))
    found = missing.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"], "left")
    left = F.col("place") < F.col("own")
    steps = found.groupBy("tree", "chunk").agg(F.sort_array(F.collect_list(F.struct(
        "level", F.when(left, F.col("digest")).alias("left"), F.when(~left, F.col("digest")).alias("right")))).alias("steps"))
    path = F.transform("steps", lambda s: F.struct(s.left.alias("left"), s.right.alias("right")))
    return chunks.join(steps, ["tree", "chunk"], "left").select(
        "tree", "chunk", F.coalesce(path, F.array().cast(PROOF)).alias("path"))


def _expand(chunk: pa.Table, shared: pa.Table, height: int) -> pa.Table:
    """One proof per leaf from the chunk's own nodes and the path that all of them share."""
    chunk = chunk.sort_by("place")
    levels = climb(chunk["digest"].to_pylist(), chunk["size"][0].as_py(), height)[:-1]
    path = shared["path"][0].as_py()
    pool = [digest for nodes in levels for digest in nodes] + [s["left"] or s["right"] for s in path]
    n, own = chunk.num_rows, len(levels)
    left, right = np.full((2, n, own + len(path)), -1)        # places in the pool; -1 is none
    place, begin = np.arange(n), 0
    for up, nodes in enumerate(levels):
        sibling = place ^ 1
        left[:, up] = np.where(sibling < place, begin + sibling, -1)
        right[:, up] = np.where((sibling > place) & (sibling < len(nodes)), begin + sibling, -1)
        place, begin = place >> 1, begin + len(nodes)
    for i, step in enumerate(path):
        left[:, own + i] = begin + i if step["left"] else -1
        right[:, own + i] = begin + i if step["right"] else -1
    digests = pa.array(pool, pa.string())
    sides = [digests.take(pa.array(side.ravel(), mask=side.ravel() < 0)) for side in (left, right)]
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * left.shape[1], pa.int32()),
                                      pa.StructArray.from_arrays(sides, ["left", "right"]))
    kept = chunk.drop_columns(["place", "size", "chunk"])
    for name in shared.column_names[3:]:
        kept = kept.append_column(name, pa.array(shared[name].to_pylist() * n, shared.schema.field(name).type))
    return kept.append_column("proof", proofs)


def proofs(leaves: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """``leaves`` with their ``proof``, a list of steps with a sibling to the left or right.

    Further columns of ``paths`` are handed to every leaf of a chunk.
    """
    kept = [f for f in leaves.schema.fields if f.name not in ("place", "size", "chunk")]
    schema = StructType([*kept, *paths.schema.fields[3:], *StructType.fromDDL(f"proof {PROOF}").fields])
    return leaves.groupBy("tree", "chunk").cogroup(paths.groupBy("tree", "chunk")).applyInArrow(
        lambda chunk, path: _expand(chunk, path, height), schema)


def manifest(leaves: DataFrame, order: list[str], height: int = HEIGHT) -> tuple[DataFrame, str | None]:
    """Proofs of all leaves, and the root they lead to.

    ``leaves`` has ``tree``, a name that is never null and orders the trees, ``digest``,
    the columns of ``order`` and any others of use. They come back with ``subroot``,
    the root of their own tree, and ``proof``. Without rows there is no root.
    """
    rows = numbered(leaves, [*order, "digest"], height)
    nodes = upper_nodes(rows, height)
    subroots = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    trees = numbered(subroots, ["name"], height)
    top_nodes = upper_nodes(trees, height)
    top = top_nodes.where("size = 1").first()
    above = proofs(trees, materialize(fetched(trees, top_nodes, height), "paths"), height).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    # Joined to chunks, not to leaves: a tree may hold most of them.
    paths = materialize(fetched(rows, nodes, height).join(above, "tree").select(
        "tree", "chunk", F.concat("path", "above").alias("path"), "subroot"), "paths")
    proved = proofs(rows, paths, height)
    return proved, top and top.digest


def audit(documents: DataFrame, received: dict[str, str], height: int = HEIGHT) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``received`` names, for fields that may have changed on the way, the column with the
    value that arrived. Returns per row doc_id, leaf, subroot, root, proof (the siblings
    up to the root), folded_root (where the received row leads with them) and verified.
    Null fields count as such; rows that repeat are leaves of their own; rows without a
    doc_id come first; other columns take no part.
    """
    leaf = leaf_digest(*[F.col(c) for c in FIELDS])
    arrived = leaf_digest(*[F.col(received.get(c, c)) for c in FIELDS])
    same = F.lit(True)
    for field, column in received.items():
        same &= F.col(field).eqNullSafe(F.col(column))
    leaves = documents.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
                              leaf.alias("digest"), F.when(~same, arrived).alias("arrived"))
    proved, root = manifest(leaves, ["doc_id"], height)
    out = proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).cast("string").alias("root"), "proof",
                        folded(F.coalesce("arrived", "digest"), F.col("proof")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
