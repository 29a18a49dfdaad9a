"""Small helpers to run array code over the texts of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def clean_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column of ``taken`` has it."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name += "_"
    return name


def map_batches(df: DataFrame, compute: Callable[[pa.RecordBatch], dict], added: str) -> DataFrame:
    """``df`` with the columns of ``added`` in place of its last column.

    ``compute`` gets each Arrow batch and returns the added columns as arrays
    with one value per row. The last column (usually the text) is only input.
    """
    kept = df.columns[:-1]
    fields = StructType.fromDDL(added)
    schema = StructType([df.schema[c] for c in kept] + fields.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            new = compute(batch)
            columns = [batch.column(i) for i in range(len(kept))]
            columns += [new[f.name] for f in fields.fields]
            yield pa.record_batch([c if isinstance(c, pa.Array) and c.type == t else
                                   pa.array(c, t) if not isinstance(c, pa.Array) else c.cast(t)
                                   for c, t in zip(columns, arrow.types)], schema=arrow)

    return df.mapInArrow(run, schema)


def text_column(df: DataFrame, name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(df[name], F.lit(""))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """doc_id and text (null as empty) with a key, ``number`` and ``version``, that is never null.

    Rows that repeat a doc_id share a key only if their texts are equal too.
    """
    text = text_column(documents)
    return documents.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("number"),
                            F.xxhash64(text).alias("version"), text.alias("text"))


def in_blocks(members: DataFrame, group: str, member: str, size: str, block: int) -> DataFrame:
    """Deal the members of each group out so that any two of them meet in some ``part``.

    A group whose sizes add up to no more than ``block`` is one part. A larger
    one is cut into blocks, and each pair of blocks is a part.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.sum(size) / block).alias("_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (members.join(blocks, group).withColumn("_own", own).withColumn("_other", other)
            .withColumn("part", F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other"))


def bounded_sample(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of the first of ``by`` and ordered by that and ``by``.

    Rows are thinned by their hash first, so that tasks do not each send ``rows``
    rows to the driver.
    """
    share = min(1.0, 1.5 * rows / max(1, df.count()))
    place = F.xxhash64(by[0])
    return (df.where(F.pmod(place, F.lit(1 << 30)) <= int(share * (1 << 30)))
            .orderBy(place, *by).limit(rows))
