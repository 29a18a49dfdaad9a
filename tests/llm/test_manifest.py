"""The dataset manifest against a tree built in one place."""

from __future__ import annotations

import hashlib

import pytest
import samples
from pyspark.sql import functions as F

from notaspark.llm import manifest as M

SCHEMA = samples.SCHEMA + ", received long, digest string, place int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each node's siblings from its own level up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += [nodes[place ^ 1]] if place ^ 1 < len(nodes) else []
            at[i] = place // 2
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def plain_manifest(rows) -> tuple[str, dict[str, list[str]]]:
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r[0] is not None, r[0] or 0, leaf_of(r)) for r in rows if r[2] == lang)
        trees.append(([leaf for *_, leaf in own], *plain_tree([leaf for *_, leaf in own])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return root, {leaf: siblings + up for (leaves, _, own), up in zip(trees, above) for leaf, siblings in zip(leaves, own)}


@pytest.mark.parametrize("height", [2, 3, 12])
def test_proofs_match_a_tree_built_in_one_place(spark, height):
    langs = ["en"] * 6 + ["fr", "é", "zz", "", None]
    rows = [(i * 3, text, langs[i % 11], "s", i, i + (i % 7 == 0), "mine", 1) for i, (_, text) in enumerate(samples.documents(n=90))]
    rows += [(7, None, "one", None, None, None, None, None), (None, "x", "en", "s", 1, 1, "", 0)]
    root, siblings = plain_manifest(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = M.audit(table, {"n_chars": "received"}, height).withColumn("siblings", M.proof_digest(F.col("proof"))).collect()
    assert len(got) == len(rows) and {r.root for r in got} == {root}
    assert {r.leaf: r.siblings for r in got} == {leaf: sha("".join(steps)) for leaf, steps in siblings.items()}
    changed = {r[0] for r in rows if r[4] != r[5]}
    assert {r.doc_id for r in got if not r.verified} == changed and len(changed) > 9
    assert all((r.folded_root == root) == r.verified for r in got)


def test_few_rows(spark):
    assert M.audit(spark.createDataFrame([], SCHEMA), {"n_chars": "received"}).count() == 0
    row = (1, "a", "en", "s", 1, 1, "", 0)
    alone = M.audit(spark.createDataFrame([row], SCHEMA), {"n_chars": "received"}).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root == leaf_of(row) and alone.proof == []
    twice = M.audit(spark.createDataFrame([row, row], SCHEMA), {"n_chars": "received"}).collect()
    assert [r.verified for r in twice] == [True, True] and len(twice[0].proof) == 1
