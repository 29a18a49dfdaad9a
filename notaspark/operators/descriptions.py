"""Products that share a description, or nearly do.

Descriptions are compared by their key: lower case, no accents, single spaces.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notaspark.functions import columns as C
from notaspark.session import materialize

GRAM = 3


def _accented() -> dict[str, str]:
    """Letters that Unicode splits into one letter and marks, with that letter."""
    split = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x2000)}
    return {whole: parts[0] for whole, parts in split.items()
            if len(parts) > 1 and all(map(unicodedata.combining, parts[1:]))}


_ACCENTED = _accented()


def description_key(text: Column | str) -> Column:
    """A description in lower case, without accents, each run of white space as one space."""
    plain = F.translate(F.lower(C.col_of(text)), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.trim(F.regexp_replace(F.regexp_replace(plain, r"\p{M}+", ""), r"\s+", " "))


def split_stock_products(inventory: DataFrame) -> DataFrame:
    """Descriptions shared by several product codes, with their codes and joint stock.

    ``inventory`` is the inventory report.
    """
    keyed = inventory.withColumn("description_key", description_key("description")).where("description_key != ''")
    return (keyed.groupBy("description_key").agg(
        F.count("*").alias("codes"), F.sort_array(F.collect_list("product_code")).alias("product_codes"),
        F.count_if(F.col("stock_quantity") < 0).alias("negative_codes"),
        F.sum("stock_quantity").cast(C.QUANTITY_SUM).alias("net_quantity")).where("codes > 1"))


def _hash_bits(pieces: str, word: int) -> Column:
    """A number with the bits that the hashes of ``pieces`` set in one of two 64-bit words."""
    place = lambda piece: F.pmod(F.xxhash64(piece), F.lit(128)).cast("int")
    bit = lambda piece: F.when(F.floor(place(piece) / 64) == word, F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), place(piece) % 64)).otherwise(F.lit(0).cast("bigint"))
    return F.aggregate(pieces, F.lit(0).cast("bigint"), lambda bits, piece: bits.bitwiseOR(bit(piece)))


def misspelt_descriptions(products: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of descriptions that share most of their three-letter pieces and all their numbers.

    ``products`` is the catalogue. similarity is the number of pieces in both
    descriptions over the number in either. Returns description_a, description_b,
    similarity, and for each the number of product codes and the smallest one.

    Two sets this similar share a piece among the few rarest ones of each, so only
    descriptions that do are compared. Pieces are ranked by how many descriptions hold them.
    Most of these pairs differ too much nevertheless. A bit for each piece's hash tells it
    within the join, so they are never stored, however many descriptions share their pieces.
    """
    key = description_key("description")
    forms = (products.select(key.alias("form"), "product_code").where(F.length("form") >= GRAM)
             .groupBy("form").agg(F.count("*").alias("codes"), F.min("product_code").alias("code")))
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("form") - GRAM + 1),
                                         lambda i: F.substring("form", i, F.lit(GRAM))))
    numbers = F.array_join(F.sort_array(F.regexp_extract_all("form", F.lit("([0-9]+)"))), " ")
    forms = materialize(forms.withColumns({"grams": grams, "numbers": numbers, "id": F.monotonically_increasing_id()})
                        .withColumns({"low": _hash_bits("grams", 0), "high": _hash_bits("grams", 1)}), "descriptions")

    known = ["id", "numbers", "n", "low", "high"]
    pieces = forms.withColumn("n", F.size("grams")).select(*known, F.explode("grams").alias("gram"))
    counts = pieces.groupBy("gram").agg(F.count("*").alias("held"))
    # At least this many pieces are shared, so one of the n - least + 1 rarest is.
    least = F.ceil(F.col("n") * threshold - 1e-9)
    ranked = pieces.join(counts, "gram").groupBy(*known).agg(
        F.sort_array(F.collect_list(F.struct("held", "gram"))).alias("ranked"))
    rare = materialize(ranked.select(*known, F.explode(
        F.slice("ranked", F.lit(1), (F.col("n") - least + 1).cast("int"))).alias("piece"))
        .select(*known, F.col("piece.gram").alias("gram")), "rare-pieces")
    other = rare.select("numbers", "gram", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "low", "high")])
    # Each bit that only one side has stands for at least one piece that only this side has.
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in ("low", "high"))
    near = (rare.join(other, ["numbers", "gram"]).where(
        (F.col("id") < F.col("id_b")) & (F.least("n", "n_b") >= F.greatest("n", "n_b") * threshold - 1e-9)
        & (apart * (1 + threshold) <= (F.col("n") + F.col("n_b")) * (1 - threshold) + 1e-6))
        .select("id", "id_b").distinct())

    side = lambda id, s: forms.select(F.col("id").alias(id), F.struct("form", "grams", "codes", "code").alias(s))
    sides = near.join(side("id", "x"), "id").join(side("id_b", "y"), "id_b").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    pairs = sides.select(*[F.col(f"{s}.{c}").alias(f"{name}_{s}") for s in "ab" for c, name in (
        ("form", "description"), ("grams", "grams"), ("codes", "codes"), ("code", "code"))])
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = shared / (F.size("grams_a") + F.size("grams_b") - shared)
    return (pairs.withColumn("similarity", similarity).where(F.col("similarity") >= threshold)
            .select("description_a", "description_b", "similarity", "codes_a", "codes_b", "code_a", "code_b"))
