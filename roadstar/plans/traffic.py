"""What the counted sites say about traffic: the effect of weather, growth, and flow along roads.

Sites are not counted all the time or everywhere, so plain totals mostly show where
and when people counted.  Each job here compares a site with itself, or weighs it by
the length of its road.  Deliveries repeat rows; here a repeated row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions import parsing as P
from roadstar.functions.sums import total
from roadstar.operators.asof import attach_nearest
from roadstar.plans.diagnostics import accepted_counts
from roadstar.sources.readers import counts_typed

# One site at one hour of day, in one direction; an authority's code can belong to two regions' rows.
SITE_HOUR = ["region_name", "region_auth_id", "count_point_id", "direction_of_travel", "hour"]


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Typed counts with road name and link length, rows that are equal in every raw column taken once.

    Only two hashes of each raw row are compared, 128 bits in all, so later steps
    shuffle no column that they don't use.
    """
    hashes = {f"_row{n}": F.xxhash64(F.lit(n), *raw.columns) for n in range(2)}
    typed = counts_typed(raw.withColumns(hashes), keep=("road_name", "link_length_km", *hashes))
    return typed.dropDuplicates(list(hashes)).drop(*hashes)


def _with_region_names(counts: DataFrame, regions: DataFrame) -> DataFrame:
    return counts.join(regions.select("region_auth_id", "region_name").distinct(), "region_auth_id")


def weather_effect(counts: DataFrame, regions: DataFrame, weather: DataFrame) -> DataFrame:
    """How much traffic each weather condition brings or keeps away, per region.

    ``weather`` is the reduced weather dimension; each count has the condition of
    its authority's nearest observation.  A site-hour's usual traffic is the mean of
    all its counts.  ``expected`` sums what is usual for the counts of a condition,
    and ``effect`` is ``observed`` by ``expected``: 1 means no change.  Site-hours
    that were counted under one condition alone say nothing and stay out, so within a
    region observed and expected have the same total.
    """
    known = accepted_counts(counts, regions).where(F.col("all_motor_vehicles").isNotNull())
    # An authority has far fewer hours than counts, so the nearest observation is looked up per hour.
    hours = known.select("region_auth_id", "event_time").distinct()
    hours = attach_nearest(hours, weather, ["region_auth_id"], "event_time", "obs_time", "weather_id", "weather_id")
    conditions = hours.join(weather.select("region_auth_id", "weather_id", "condition"), ["region_auth_id", "weather_id"])
    conditions = conditions.where(F.col("condition").isNotNull()).drop("weather_id")
    placed = _with_region_names(known.join(conditions, ["region_auth_id", "event_time"]), regions)
    per_condition = placed.groupBy(*SITE_HOUR, "condition").agg(
        F.count(F.lit(1)).alias("counts"), total("all_motor_vehicles").alias("observed")
    )
    site_hour = Window.partitionBy(*SITE_HOUR)
    usual = F.sum(F.col("observed").cast("double")).over(site_hour) / F.sum("counts").over(site_hour)
    compared = per_condition.withColumn("expected", F.col("counts") * usual).withColumn("_conditions", F.count(F.lit(1)).over(site_hour))
    sums = compared.where(F.col("_conditions") > 1).groupBy("region_name", "condition").agg(
        F.sum("counts").alias("counts"), total("observed").alias("observed"), F.sum("expected").alias("expected")
    )
    return sums.withColumn("effect", F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")))


def growth_at_same_sites(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Motor traffic of each year against the year before, where the same site-hours were counted in both.

    A site-hour's value in a year is the mean of its counts.  No value is carried over
    a year without counts.  ``growth`` of 1 means no change; it is NULL if there was
    no traffic before.
    """
    known = _with_region_names(accepted_counts(counts, regions).where(F.col("all_motor_vehicles").isNotNull()), regions)
    yearly = known.groupBy(*SITE_HOUR, F.year("count_date").alias("year")).agg(F.avg("all_motor_vehicles").alias("vehicles"))
    years = Window.partitionBy(*SITE_HOUR).orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("vehicles").over(years))
    sums = (
        yearly.withColumn("before", before)
        .where(F.col("before").isNotNull())
        .groupBy("region_name", "year")
        .agg(F.count(F.lit(1)).alias("site_hours"), F.sum("vehicles").alias("vehicles"), F.sum("before").alias("vehicles_before"))
    )
    return sums.withColumn("growth", F.when(F.col("vehicles_before") != 0, F.col("vehicles") / F.col("vehicles_before")))


def road_traffic(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Daily vehicle-kilometres and mean flow of each road per region and year.

    ``counts`` is what ``distinct_counts`` returns.  A link is a site with its road
    name and length.  Its flow is the mean over its counted days of the day's motor
    vehicles, in all hours and directions.  A road's ``mean_flow`` weighs its links
    by their length.  Counts without a date, a motor total or a length stay out.
    """
    length = P.parse_length("link_length_km")
    rows = counts.withColumn("length", length).where(
        F.col("count_date").isNotNull() & F.col("all_motor_vehicles").isNotNull() & F.col("length").isNotNull()
    )
    rows = rows.join(regions.select("local_authority_ons_code", "region_auth_id", "region_name"), "local_authority_ons_code")
    link = ["region_name", "region_auth_id", "count_point_id", "road_name", "length"]
    daily = rows.groupBy(*link, "count_date").agg(total("all_motor_vehicles").alias("vehicles"))
    flows = daily.groupBy(*link, F.year("count_date").alias("year")).agg(F.avg("vehicles").alias("flow"))
    roads = flows.groupBy("region_name", "road_name", "year").agg(
        F.count(F.lit(1)).alias("links"), F.sum("length").alias("link_km"), F.sum(F.col("flow") * F.col("length")).alias("vehicle_km")
    )
    return roads.withColumn("mean_flow", F.col("vehicle_km") / F.col("link_km"))
