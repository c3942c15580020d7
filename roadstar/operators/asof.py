"""Nearest-in-time match within a group (a two-sided as-of join), in one pass.

Every left row gets the right-hand row of the same group whose time is
closest to its own, at any distance, the earlier one on a tie.

The left rows and the right-hand times are unioned and sorted per (group,
day): ``last``/``first`` ignoring NULLs over that window give the nearest
right-hand time before and after each left row on the same day.  Other days
come from a calendar of the group's right-hand days, one row per day from
its first to its last right-hand day (carrying the last time of the
previous right-hand day and the first time of the next).  Windows and the
calendar are sized by the calendar span of a group, never by its number of
rows, so a group holding a third of all rows still spreads over its days.
The left side is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def _calendar(times: DataFrame, group: list[str]) -> DataFrame:
    """Per (group, day): last right-hand time before the day and first after it."""
    days = times.groupBy(*group, "_day").agg(F.min("_hit").alias("_first"), F.max("_hit").alias("_last"))
    w = Window.partitionBy(*group).orderBy("_day")
    days = days.select(
        *group,
        "_day",
        "_last",
        F.lag("_last").over(w).alias("_prev_last"),
        F.lead("_first").over(w).alias("_next_first"),
        F.lead("_day").over(w).alias("_next_day"),
    )
    own = days.select(
        *group, "_day", F.col("_prev_last").alias("_before_day"), F.col("_next_first").alias("_after_day")
    )
    gap_days = F.when(
        F.datediff("_next_day", "_day") > 1,
        F.sequence(F.date_add("_day", 1), F.date_sub("_next_day", 1)),
    )
    gaps = days.select(
        *group,
        F.explode(gap_days).alias("_day"),
        F.col("_last").alias("_before_day"),
        F.col("_next_first").alias("_after_day"),
    )
    return own.unionByName(gaps)


def attach_nearest(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    left_time: str,
    right_time: str,
    right_value: str,
    out: str,
) -> DataFrame:
    """``left`` with ``out``: the ``right_value`` of the same group nearest in time.

    Right-hand rows sharing a group and time count once, with their
    smallest ``right_value``.  Left rows with a NULL time, or whose group
    has no right-hand time, get NULL.
    """
    group = list(group)
    # One struct per right-hand time: (time, value); structs compare by time first.
    times = (
        right.where(F.col(right_time).isNotNull())
        .groupBy(*group, F.col(right_time).alias("_rt"))
        .agg(F.min(right_value).alias("_rv"))
        .select(*group, F.struct("_rt", "_rv").alias("_hit"), F.to_date("_rt").alias("_day"))
    )
    bounds = times.groupBy(*group).agg(F.min("_hit").alias("_group_first"), F.max("_hit").alias("_group_last"))
    left_cols = left.columns

    tagged_left = left.select(
        *[F.col(c) for c in left_cols],
        F.lit(1).alias("_side"),
        F.col(left_time).alias("_t"),
        F.lit(None).cast(times.schema["_hit"].dataType).alias("_hit"),
    )
    tagged_right = times.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols if c not in group],
        *group,
        F.lit(0).alias("_side"),
        F.col("_hit._rt").alias("_t"),
        "_hit",
    ).select(*left_cols, "_side", "_t", "_hit")
    both = tagged_left.unionByName(tagged_right).withColumn("_day", F.to_date("_t"))

    # Same-day neighbours.  A right-hand time equal to the left time sorts first, so it counts as "before".
    w = Window.partitionBy(*group, "_day").orderBy("_t", "_side")
    near = (
        both.withColumn("_before", F.last("_hit", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_after", F.first("_hit", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)))
        .where(F.col("_side") == 1)
    )

    joined = near.join(_calendar(times, group), [*group, "_day"], "left").join(bounds, group, "left")
    before = F.coalesce(
        "_before", "_before_day", F.when(F.col("_day") > F.to_date(F.col("_group_last._rt")), F.col("_group_last"))
    )
    after = F.coalesce(
        "_after", "_after_day", F.when(F.col("_day") < F.to_date(F.col("_group_first._rt")), F.col("_group_first"))
    )
    t = F.col(left_time)
    chosen = (
        F.when(t.isNull(), F.lit(None))
        .when(after.isNull(), before)
        .when(before.isNull(), after)
        .when(_seconds_between(before["_rt"], t) <= _seconds_between(t, after["_rt"]), before)
        .otherwise(after)
    )
    return joined.select(*left_cols, chosen["_rv"].alias(out))
