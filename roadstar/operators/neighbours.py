"""Previous and next values within a group, computed without one task per group.

A window partitioned by the group key alone sends a whole group to one
task; one authority can send a tenth of all weather reports.  Here the
window is partitioned by (group, bucket), where the bucket is a coarse
prefix of the sort order (the day of an hour key), and the first and last
row of each bucket learn their neighbours from a small per-bucket summary.

Identical rows are first collapsed into one row with a number of copies
(salted by input partition, so no single row stands for an unbounded
number of copies) and expanded again at the end, which keeps repeated
rows as repeats while shrinking the sorted data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, columns: Sequence[str], copies: str = "copies") -> DataFrame:
    """One row per distinct ``columns`` value and input partition, with its number of copies."""
    return (
        df.select(*columns, F.spark_partition_id().alias("_salt"))
        .groupBy(*columns, "_salt")
        .agg(F.count(F.lit(1)).alias(copies))
        .drop("_salt")
    )


def neighbours_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    prev: str = "prev",
    next_: str = "next",
) -> DataFrame:
    """Add ``prev``/``next``: ``value`` of the neighbouring rows in ``order`` within ``group``.

    ``order`` sorts ascending with NULLs first.  ``bucket`` must be a string
    expression that never decreases along that order (a prefix of the
    leading order column, with NULL mapped to the empty string, qualifies).
    Ties on every order column must agree on ``value``.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    staged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*group, "_bucket").orderBy(*keys)
    staged = (
        staged.withColumn("_lag", F.lag(value).over(inner))
        .withColumn("_lead", F.lead(value).over(inner))
        .withColumn("_first", F.lag(F.lit(1)).over(inner).isNull())
        .withColumn("_last", F.lead(F.lit(1)).over(inner).isNull())
    )
    ordered = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    summary = (
        df.withColumn("_bucket", bucket)
        .groupBy(*group, "_bucket")
        .agg(F.min(ordered)["_v"].alias("_bfirst"), F.max(ordered)["_v"].alias("_blast"))
    )
    across = Window.partitionBy(*group).orderBy("_bucket")
    summary = summary.select(
        *group,
        "_bucket",
        F.lag("_blast").over(across).alias("_prev_bucket_last"),
        F.lead("_bfirst").over(across).alias("_next_bucket_first"),
    )
    return (
        staged.join(summary, [*group, "_bucket"])
        .withColumn(prev, F.when(F.col("_first"), F.col("_prev_bucket_last")).otherwise(F.col("_lag")))
        .withColumn(next_, F.when(F.col("_last"), F.col("_next_bucket_first")).otherwise(F.col("_lead")))
        .drop("_bucket", "_lag", "_lead", "_first", "_last", "_prev_bucket_last", "_next_bucket_first")
    )


def expand_copies(
    df: DataFrame, value: str, copies: str = "copies", prev: str = "prev", next_: str = "next"
) -> DataFrame:
    """Expand collapsed rows back to one row per copy, with per-copy neighbours.

    Among ``n`` identical copies the first keeps the previous value, the
    last keeps the next value, and every other neighbour is a copy itself.
    """
    own = F.col(value)
    n = F.col(copies)
    parts = F.when(
        n == 1,
        F.array(F.struct(F.col(prev).alias("_p"), F.col(next_).alias("_n"), F.lit(1).cast("long").alias("_k"))),
    ).otherwise(
        F.array(
            F.struct(F.col(prev).alias("_p"), own.alias("_n"), F.lit(1).cast("long").alias("_k")),
            F.struct(own.alias("_p"), own.alias("_n"), (n - 2).alias("_k")),
            F.struct(own.alias("_p"), F.col(next_).alias("_n"), F.lit(1).cast("long").alias("_k")),
        )
    )
    exploded = df.withColumn("_part", F.explode(parts)).where(F.col("_part._k") > 0)
    return (
        exploded.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_part._k").cast("int"))))
        .withColumn(prev, F.col("_part._p"))
        .withColumn(next_, F.col("_part._n"))
        .drop("_part", "_copy", copies)
    )
