"""Running totals and previous-row lookups that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When one product or user holds a large share of all rows, that task
becomes the whole job. These helpers cut each key's ordered rows into
*buckets* (for example the month of the row) whose order agrees with the row
order, and compute in two levels:

1. the running value inside each (key, bucket), a window whose largest unit of
   work is one bucket of one key, not one key;
2. a per-bucket summary of that windowed data (no new shuffle: it is already
   partitioned by key and bucket), and the running value over the summary per
   key in bucket order -- a small table;
3. each row adds the carry of all earlier buckets of its key. The join keeps
   the windowed rows where they are; only the small carry table moves.

The raw rows are shuffled once, and every step is a built-in aggregate or window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_UNBOUNDED = Window.unboundedPreceding


def _by(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def running_aggregates(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                       bucket: str, sums: dict[str, str] | None = None,
                       maxes: dict[str, str] | None = None) -> DataFrame:
    """Add running sums / maxima over ``order_by`` within ``partition_by``.

    ``bucket`` names a column that is non-decreasing along ``order_by`` within
    each partition. ``sums`` and ``maxes`` map output names to input columns;
    each output is the aggregate over all rows up to and including the row.
    ``order_by`` must order rows of a partition totally.
    """
    sums, maxes = dict(sums or {}), dict(maxes or {})
    keys = list(partition_by)
    bucket_keys = keys + [bucket]
    within = Window.partitionBy(*bucket_keys).orderBy(*order_by).rowsBetween(_UNBOUNDED, 0)
    local = df
    for out, src in sums.items():
        local = local.withColumn(f"_ls_{out}", F.sum(src).over(within))
    for out, src in maxes.items():
        local = local.withColumn(f"_lm_{out}", F.max(src).over(within))
    summary = local.groupBy(*bucket_keys).agg(
        *[F.sum(src).alias(f"_bs_{out}") for out, src in sums.items()],
        *[F.max(src).alias(f"_bm_{out}") for out, src in maxes.items()])
    before = _by(keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
    carries = summary.select(
        *bucket_keys,
        *[F.sum(f"_bs_{out}").over(before).alias(f"_cs_{out}") for out in sums],
        *[F.max(f"_bm_{out}").over(before).alias(f"_cm_{out}") for out in maxes])
    out_df = local.join(carries, bucket_keys, "inner")
    for out, src in sums.items():
        zero = F.lit(0).cast(df.schema[src].dataType)
        out_df = out_df.withColumn(out, F.col(f"_ls_{out}") + F.coalesce(f"_cs_{out}", zero))
    for out in maxes:
        out_df = out_df.withColumn(out, F.greatest(f"_lm_{out}", f"_cm_{out}"))
    helpers = [c for c in out_df.columns if c[:4] in ("_ls_", "_lm_", "_cs_", "_cm_")]
    return out_df.drop(*helpers)


def previous_value(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                   bucket: str, value: str, out: str, order_key: Column) -> DataFrame:
    """Add ``out`` = ``value`` of the preceding row within ``partition_by``.

    ``order_key`` is a struct column that sorts like ``order_by``; it picks the
    last row of each bucket, which becomes the previous value of the first row
    of the next non-empty bucket.
    """
    keys = list(partition_by)
    bucket_keys = keys + [bucket]
    within = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    local = (df.withColumn("_first", F.row_number().over(within) == 1)
             .withColumn("_lag", F.lag(value).over(within)))
    last = local.groupBy(*bucket_keys).agg(F.max_by(value, order_key).alias("_last"))
    carries = last.select(*bucket_keys, F.lag("_last").over(_by(keys).orderBy(bucket))
                          .alias("_carry"))
    return (local.join(carries, bucket_keys, "inner")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_first", "_lag", "_carry"))
