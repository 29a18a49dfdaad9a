"""Corporate families of counterparties, as connected components.

Two counterparties are linked when both tax ids are CNPJs (14 digits once
punctuation is removed) sharing the 8-digit company root, or when their ledger
names are exactly equal. Families are the connected components of these links.

Links are never materialised as pairs: each entity points at its link keys
(``root:<8 digits>`` and ``name:<name>``), a bipartite graph with at most two
edges per entity. Each entity is then linked to the smallest entity of each of
its keys, and ``connected_components`` joins these links up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.operators.components import connected_components
from notaspark.session import materialize


def link_keys(entities: DataFrame) -> DataFrame:
    """(entity_id, key) edges of the bipartite entity/key graph; no empty tax ids."""
    nodes = entities.where(F.col("tax_id") != "")
    digits = F.regexp_replace("tax_id", "[^0-9]", "")
    root = F.when(F.length(digits) == 14, F.concat(F.lit("root:"), F.substring(digits, 1, 8)))
    name = F.concat(F.lit("name:"), F.col("name"))
    edges = nodes.select("entity_id", F.explode(F.array(root, name)).alias("key"))
    return edges.where(F.col("key").isNotNull())


def corporate_groups(entities: DataFrame) -> DataFrame:
    """One row per non-empty-tax-id entity: entity_id, group_id (smallest id), group_size."""
    edges = materialize(link_keys(entities))
    first = edges.groupBy("key").agg(F.min("entity_id").alias("first"))
    groups = connected_components(edges.join(first, "key").select("entity_id", "first"))
    labels = (edges.select("entity_id").distinct()
              .join(groups.toDF("entity_id", "component"), "entity_id", "left")
              .select("entity_id", F.coalesce("component", "entity_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("entity_id", "group_id", "group_size")
