"""The five dimensions of the warehouse, plus the reduced weather dimension.

* ``dim_regions``: authority -> region hierarchy, flattened.
* ``dim_road``: distinct (road_category, road_type) pairs, numbered from 0.
* ``dim_directions``: distinct direction codes (case kept), numbered from 1.
* ``dim_time``: one row per hour key that has counts.
* ``dim_weather``: one row per observation of a known authority, with a
  validity span reaching halfway (in whole days) to its neighbours.
* ``dim_weather_nearest``: one row per weather id and authority, for
  matching each count to its nearest observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import parsing as P
from roadstar.operators.neighbours import collapse_copies, expand_copies, neighbours_in_group
from roadstar.operators.numbering import number_in_order


def dim_regions(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per authority whose region code names a region (exact text; NULL never matches)."""
    a = authorities.select(
        F.trim("local_authority_id").try_cast("int").alias("region_auth_id"),
        "local_authority_name",
        "local_authority_ons_code",
        "region_ons_code",
    )
    r = regions.select(F.trim("region_id").try_cast("int").alias("region_id"), "region_name", "region_ons_code")
    return a.join(r, "region_ons_code").select(
        "region_auth_id", "region_id", "region_name", "local_authority_name", "local_authority_ons_code"
    )


def dim_road(counts: DataFrame) -> DataFrame:
    """Distinct road pairs, ``road_id`` from 0 in (category, type) order, NULLs first."""
    pairs = counts.select("road_category", "road_type").distinct()
    return number_in_order(pairs, ["road_category", "road_type"], "road_id", start=0).select(
        "road_category", "road_type", "road_id"
    )


def dim_directions(counts: DataFrame) -> DataFrame:
    """Distinct direction codes (``E`` and ``e`` apart), ``direction_id`` from 1, NULL first."""
    codes = counts.select("direction_of_travel").distinct()
    return number_in_order(codes, ["direction_of_travel"], "direction_id", start=1).select(
        "direction_of_travel", "direction_id"
    )


def dim_time(counts: DataFrame) -> DataFrame:
    """One row per distinct hour key; the NULL key has all columns NULL."""
    known = F.col("timestamp_id").isNotNull()
    return counts.select(
        "timestamp_id",
        F.when(known, F.year("count_date")).alias("year"),
        F.when(known, F.month("count_date")).alias("month"),
        F.when(known, F.dayofmonth("count_date")).alias("day"),
        F.when(known, F.col("hour")).alias("hour"),
    ).distinct()


def known_observations(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Observations of authorities in ``dim_regions``: one row per observation and authority."""
    return observations.join(
        regions.select("local_authority_ons_code", "region_auth_id"), "local_authority_ons_code"
    )


def dim_weather(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Weather dimension with validity spans from neighbouring observations.

    Within an authority, rows are ordered by hour key, time and condition
    (NULLs first).  A span starts at midnight of the previous observation's
    date plus half the whole-day gap to this one, and ends at midnight of
    this date plus half the gap to the next; an end of the chain, or a row
    without a time, keeps its own time.  Only an authority's first start
    and last end therefore keep a time of day, and a span can end before it
    starts.  ``weather_id`` is the hour key followed by the authority id, so
    two reports in one authority-hour share it.
    """
    order = ["hour_key", "obs_time", "condition"]
    known = known_observations(observations, regions)
    compact = collapse_copies(known, ["region_auth_id", *order])
    day = F.coalesce(F.substring("hour_key", 1, 8), F.lit(""))
    linked = neighbours_in_group(compact, ["region_auth_id"], order, "obs_time", day)
    rows = expand_copies(linked, "obs_time")
    obs = F.col("obs_time")
    prev, nxt = F.col("prev"), F.col("next")
    from_date = F.when(prev.isNull() | obs.isNull(), obs).otherwise(
        P.midnight_plus_days(prev, P.half_day_gap(obs, prev))
    )
    to_date = F.when(nxt.isNull() | obs.isNull(), obs).otherwise(P.midnight_plus_days(obs, P.half_day_gap(nxt, obs)))
    return rows.select(
        F.concat("hour_key", F.col("region_auth_id").cast("string")).alias("weather_id"),
        "condition",
        from_date.alias("from_date"),
        to_date.alias("to_date"),
    )


def _dominant(grouped: DataFrame, keys: list[str], extra: list = ()) -> tuple[DataFrame, Column]:
    """Most frequent non-NULL condition per key (ties to the smallest text)."""
    tally = grouped.groupBy(*keys, "condition").agg(F.count(F.lit(1)).alias("_n"), *extra)
    best = F.min(F.when(F.col("condition").isNotNull(), F.struct((-F.col("_n")).alias("_neg"), F.col("condition"))))
    return tally, best


def dominant_weather(weather: DataFrame) -> DataFrame:
    """One condition per weather id: the one on most of its rows; ``reports`` counts its rows."""
    rows = weather.where(F.col("weather_id").isNotNull())
    tally, best = _dominant(rows, ["weather_id"])
    return tally.groupBy("weather_id").agg(
        best["condition"].alias("condition"), F.sum("_n").cast("bigint").alias("reports")
    )


def dim_weather_nearest(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per (weather_id, authority): dominant condition and earliest observation time."""
    known = known_observations(observations, regions).withColumn(
        "weather_id", F.concat("hour_key", F.col("region_auth_id").cast("string"))
    )
    rows = known.where(F.col("weather_id").isNotNull())
    tally, best = _dominant(rows, ["weather_id", "region_auth_id"], [F.min("obs_time").alias("_t")])
    return tally.groupBy("weather_id", "region_auth_id").agg(
        best["condition"].alias("condition"), F.min("_t").alias("obs_time")
    )
