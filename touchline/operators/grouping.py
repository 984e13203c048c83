"""Skew-safe building blocks: ordinal numbering, running maxima and per-group top-n.

Each helper avoids sending one whole group (a file, a topic partition, a
team) through a single task.  Work is split into bounded buckets, partial
results are combined over a small table of per-bucket summaries, and only
that small table is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 20


def ordinal_within(
    df: DataFrame,
    group: list[str],
    order_col: str,
    out: str = "ordinal",
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order_col`` (unique per group).

    ``order_col`` is an integral column.  Rows are cut into buckets of at
    most ``bucket_size`` consecutive values; each bucket is numbered on its
    own (a bounded sort), and a bucket's start is the running sum of the
    sizes of the group's earlier buckets, taken over the small table of
    bucket counts.  A group holding a third of the data is therefore spread
    over many tasks.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")
    keyed = df.withColumn("_bucket", b)
    sizes = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    local = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    numbered = keyed.withColumn("_local", F.row_number().over(local))
    joined = numbered.join(starts, [*group, "_bucket"], "inner") if group else numbered.join(starts, ["_bucket"])
    return joined.withColumn(out, (F.col("_start") + F.col("_local")).cast("long")).drop("_bucket", "_start", "_local")


def prior_max(
    df: DataFrame,
    group: list[str],
    order_col: str,
    value_col: str,
    out: str = "prior_max",
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows of its group with a smaller ``order_col``.

    Null for the first row of a group.  Same bucketing as :func:`ordinal_within`:
    the maximum of earlier buckets comes from the small per-bucket table, the
    maximum of earlier rows in the same bucket from a bounded window.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")
    keyed = df.withColumn("_bucket", b)
    per_bucket = keyed.groupBy(*group, "_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_carry", F.max("_bmax").over(earlier)).drop("_bmax")
    inside = Window.partitionBy(*group, "_bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max(value_col).over(inside))
    joined = local.join(carried, [*group, "_bucket"])
    best = F.when(F.col("_carry").isNull(), F.col("_local")).when(
        F.col("_local").isNull(), F.col("_carry")
    ).otherwise(F.greatest("_carry", "_local"))
    return joined.withColumn(out, best).drop("_bucket", "_carry", "_local")


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    salt_of: list[str],
    salts: int = 32,
    out: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order), ranked from 1.

    Two stages: every group is first cut into ``salts`` slices by a hash of
    ``salt_of`` and each slice keeps its own best ``n``; then at most
    ``n * salts`` rows per group are ranked.  A hot group never goes through
    one task whole.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_of), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    kept = first.where(F.col("_r") <= n).drop("_r", "_salt")
    final = kept.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return final.where(F.col(out) <= n)
