"""Connected components of a link table, without collecting links or groups.

Alternating star operations (large star, small star): each round, every node
points its larger, then its smaller neighbours at the smallest node it knows.
Chains halve, so rounds grow with the logarithm of the longest chain. Every step
is a map-side combining minimum and an equi-join, which Spark can split where
one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("parent", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (links.join(least, "node").where(F.col("parent") != F.col("least"))
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return moved.union(least.toDF("node", "parent")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type; direction, repeats and
    links from a node to itself do not matter, rows with a null are ignored.
    Returns ``node`` and ``component``, one row per node that has a link to
    another node.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = (links.where(a != b)
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    before = None
    while True:
        links = materialize(_small_star(_large_star(links)), "components")
        after = links.agg(F.count("node"), F.sum(F.xxhash64("node", "parent").cast("decimal(20)"))).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
