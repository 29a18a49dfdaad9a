"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read back as the next one's input:
quality rules drop texts that are short or repeat themselves, one document of each
near-duplicate group stays, secrets are masked, sources are mixed to their target
weights by leaving out or repeating documents, and the mix is packed into sequences.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.llm.frames import clean_name
from notaspark.llm.mixing import mix_sources
from notaspark.llm.near_duplicates import near_duplicate_groups
from notaspark.llm.packing import pack_with_ids, token_pieces
from notaspark.llm.quality import quality
from notaspark.llm.secrets import scan_versions
from notaspark.session import materialize
from notaspark.sources.tables import read_table


def _keys(docs: DataFrame) -> list[str]:
    """Names for a row's number and text version that no column of ``docs`` has."""
    return [clean_name("_number", docs.columns), clean_name("_version", docs.columns)]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a row's key, which joins match even where doc_id is null or repeats."""
    number, version = _keys(docs)
    return docs.withColumns({number: F.coalesce("doc_id", F.lit(-1)),
                             version: F.xxhash64(F.coalesce("text", F.lit("")))})


def _decide(docs: DataFrame, decisions: DataFrame, column: str, how: str = "inner") -> tuple[DataFrame, str]:
    """``docs`` with their key and one column of ``decisions``, and that column's name."""
    number, version = _keys(docs)
    name = clean_name("_made", docs.columns)
    made = decisions.select(F.coalesce("doc_id", F.lit(-1)).alias(number), F.col("version").alias(version),
                            F.col(column).alias(name)).dropDuplicates([number, version])
    return _keyed(docs).join(made, [number, version], how), name


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality("text").kept)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    leaders = near_duplicate_groups(docs).where("leads")
    chosen, _ = _decide(docs, leaders, "leads")
    return chosen.dropDuplicates(_keys(docs)).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by the name of its kind."""
    found, _ = scan_versions(_keyed(docs).select("doc_id", F.col(_keys(docs)[1]).alias("version"), "text"))
    masked, spans = _decide(docs, materialize(found.where(F.size("spans") > 0), "masks"), "spans", "left")
    upto = lambda done, end: F.concat(done.text, F.substring("text", done.at + 1, end - done.at))
    text = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.when(s.start >= done.at, F.struct(
            F.concat(upto(done, s.start), F.lit("<"), s.kind, F.lit(">")).alias("text"), s.end.alias("at")))
        .otherwise(F.struct(done.text.alias("text"), F.greatest(done.at, s.end).alias("at"))),
        lambda done: upto(done, F.length("text")))
    masked = masked.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(text))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    taken, copies = _decide(docs, mix_sources(docs).where("copies > 0"), "copies")
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, with their ids and their place in training sequences."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_with_ids(pieces)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
