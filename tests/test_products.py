"""Product pairs and descriptions against plain Python over all pairs."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from helpers import D, invoice, invoices_df, item
from notaspark.operators import baskets, descriptions


def test_pairs_match_a_count_of_every_basket(spark):
    rng = random.Random(2)
    codes = ["hot"] * 6 + [f"p{i}" for i in range(12)]
    rows, sales = [], []
    for i in range(300):
        bought = [rng.choice(codes) for _ in range(rng.randint(0, 6))]
        if "p1" in bought:
            bought.append("p2")
        lines = [item(n, code, "x", 1, 1, 1) for n, code in enumerate(bought)] + [(99, None, "x", None, None, None)] * (i % 2)
        rows.append(invoice(f"k{i}", "2024-01-01", "entrada" if i % 10 == 0 else "saida", "N", "1", 0, lines))
        if i % 10 and bought:
            sales.append(set(bought))
    single = Counter(code for sale in sales for code in sale)
    double = Counter(pair for sale in sales for pair in combinations(sorted(sale), 2))
    expected = {(a, b): (n, single[a], single[b], n * len(sales) / (single[a] * single[b]))
                for (a, b), n in double.items() if n >= 8 and n * len(sales) > single[a] * single[b]}
    got = baskets.products_sold_together(invoices_df(spark, rows), 8).collect()
    assert {(r[0], r[1]): r[2:5] for r in got} == {pair: v[:3] for pair, v in expected.items()} and ("p1", "p2") in expected
    assert all(r.lift == pytest.approx(expected[r[0], r[1]][3]) for r in got)


def plain_key(text: str) -> str:
    letters = [c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c)]
    return re.sub(r"[ \t\n\r\f\v]+", " ", "".join(letters)).strip(" ")


NAMES = ["Açúcar  União 1kg", "AÇÚCAR uniao\t1KG ", "açucar uniao 2kg", "Café\nPilão", "cafe pilao", "CAFE PILAOO",
         "Ñandú ÀÉÎÕÜ ýÿ", "ab", " ", "", "Parafuso M8 x 20", "Parafusos M8 x 20", "Parafuso M20 x 8", "Parafuso M8 x 200",
         "ỗ ǭ ẛ", "Straße", "İstanbul 3", "istanbul 3", None]


def test_keys_ignore_case_accents_and_spacing(spark):
    got = spark.createDataFrame([(n,) for n in NAMES], "name string").select("name", descriptions.description_key("name")).collect()
    assert {r[0]: r[1] for r in got} == {n: None if n is None else plain_key(n) for n in NAMES}


def test_products_with_one_description_are_grouped(spark):
    rows = [(f"c{i}", name, D(i - 4)) for i, name in enumerate(NAMES)]
    inventory = spark.createDataFrame(rows, "product_code string, description string, stock_quantity decimal(38,4)")
    got = {r.description_key: r for r in descriptions.split_stock_products(inventory).collect()}
    assert {key: r.product_codes for key, r in got.items()} == {
        "acucar uniao 1kg": ["c0", "c1"], "cafe pilao": ["c3", "c4"], "istanbul 3": ["c16", "c17"]}
    assert (got["cafe pilao"].codes, got["cafe pilao"].negative_codes, got["cafe pilao"].net_quantity) == (2, 1, -1)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_misspelt_pairs_match_all_pairs(spark, threshold):
    rng = random.Random(5)
    words = ["parafuso", "porca", "arruela", "sextavado", "inox", "latão", "20mm", "8mm", "cx 100"]
    names = list(NAMES)
    for _ in range(120):
        name = " ".join(rng.sample(words, 3))
        at = rng.randrange(len(name))
        names += [name, name[:at] + rng.choice(["", "x", name[at] * 2]) + name[at + 1:]]
    products = [(f"c{i:03}", name) for i, name in enumerate(names)]
    forms = {}
    for code, name in products:
        if name is not None and len(plain_key(name)) >= 3:
            forms.setdefault(plain_key(name), []).append(code)
    grams = {f: {f[i:i + 3] for i in range(len(f) - 2)} for f in forms}
    expected = set()
    for a, b in combinations(sorted(forms, key=str.encode), 2):
        similarity = len(grams[a] & grams[b]) / len(grams[a] | grams[b])
        if similarity >= threshold and sorted(re.findall("[0-9]+", a)) == sorted(re.findall("[0-9]+", b)):
            expected.add((a, b, round(similarity, 9), len(forms[a]), len(forms[b]), min(forms[a]), min(forms[b])))
    table = spark.createDataFrame(products, "product_code string, description string").repartition(4)
    got = {(r[0], r[1], round(r[2], 9), *r[3:]) for r in descriptions.misspelt_descriptions(table, threshold).collect()}
    assert got == expected and (expected or threshold == 1.0)


def test_unlike_descriptions_are_told_apart_within_the_join(spark):
    """Descriptions made of the same few pieces are no pairs to store, however many there are."""
    rng = random.Random(3)
    parts = ["bra", "ter", "lin", "val", "som", "que", "dro", "pen", "zan", "mi"]
    names = ["".join(rng.choices(parts, k=20)) for _ in range(300)]
    table = spark.createDataFrame([(f"c{i}", name) for i, name in enumerate(names)], "product_code string, description string")
    plan = descriptions.misspelt_descriptions(table)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "(gram#" in line]
    assert joins and all("bit_count" in line for line in joins)
