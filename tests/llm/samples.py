"""Small documents that the tests build: invented prose, copies, repeats and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ko", "ri", "Tu", "né", "sol", "mir", "va", "den", "lu", "qua", "pe"]


def vocabulary(rng: random.Random, n: int = 400) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, known: list[str], n: int) -> str:
    return "".join(rng.choice(known) + rng.choice([" ", " ", " ", ", ", ". ", "\n", "\t"]) for _ in range(n))


def documents(seed: int = 5, n: int = 60) -> list[tuple[int, str | None]]:
    """Prose of 1 to 300 words; some are copies, near copies or share passages; then odd rows."""
    rng = random.Random(seed)
    known = vocabulary(rng)
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        text = prose(rng, known, rng.randint(1, 300))
        if rows and i % 4 == 1:
            text = rows[rng.randrange(len(rows))][1]
        elif rows and i % 4 == 2:
            changed = rows[rng.randrange(len(rows))][1].split(" ")
            for _ in range(rng.randint(1, 8)):
                changed[rng.randrange(len(changed))] = rng.choice(known)
            text = " ".join(changed)
        elif rows and i % 4 == 3:
            text += rows[rng.randrange(len(rows))][1][:500] + prose(rng, known, 5)
        rows.append((i * 3, text))
    line = prose(rng, known, 12).replace("\n", " ")
    odd = [None, "", " \t\n ", "word", "Two words", "é" * 500, "a" * 900, f"{line}\n" * 6,
           "\n\n" + line + "\n \n" + line, "# $ % & | < > *", "x y   z", "\U0001f600 " * 30]
    return rows + [(1000 + i, text) for i, text in enumerate(odd)]


def table(spark, rows, schema: str = "doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)
