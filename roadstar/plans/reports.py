"""Reports over the star schema: cross-tabs, long forms, slices, charts, trends.

Three star joins feed every report:

* weather: fact x dim_time x dim_weather (every row of the id) x dim_regions;
  facts without weather drop, and NULL labels become ``"No value"``;
* road: fact x dim_time x dim_road x dim_regions;
* direction: fact x dim_regions x dim_time x dim_directions.

Road and direction reports read the fact summed over its weather, but for
chosen months, which the fact keeps in folders of their own.

The dimension sides are small and filtered first (a month, an hour, a
region), so the fact is pruned by the join before anything is shuffled.
On the weather side the fact is first summed per weather id, authority and
period, and each id is joined once with the number of its dimension rows,
which multiplies the sums exactly as the row-by-row join would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.parsing import month_label, year_month_label
from roadstar.functions.sums import times, total
from roadstar.operators import crosstab as X
from roadstar.plans.warehouse import Tables
from roadstar.schemas import FACT_MEASURES

# Weather conditions of the vehicles-by-weather report, in column order,
# with the label given to a missing condition.
CONDITIONS = (
    "Fine with high winds",
    "Fine without high winds",
    "No value",
    "Other",
    "Raining with high winds",
    "Raining without high winds",
    "Snowing with high winds",
    "Unknown",
)
CONDITION_COLUMNS = tuple(X.snake_name(c) for c in CONDITIONS)
NO_VALUE = "No value"

# Road categories of the trucks-by-road-category report, in column order.
ROAD_CATEGORIES = ("MB", "MCU", "PA", "PM", "TA", "TM")

# Direction codes of the vehicles-by-direction report, in column order;
# lower-case codes get a suffix so that their column names stay distinct.
DIRECTIONS = ("C", "E", "J", "N", "S", "W", "e", "n", "s", "w")
DIRECTION_COLUMNS = tuple(X.case_suffixed_names(DIRECTIONS))

# Road types of the truck trend report.
ROAD_TYPES = ("Major", "Minor")

MONTH_KEYS = ("particular_month", "region_name")
HOUR_KEYS = ("hour", "region_name")


def _time_keys(fact: DataFrame) -> list[str]:
    """Join keys of fact and dim_time; with a month-partitioned fact also ``year_month``,
    so a filter on the time dimension prunes fact folders at run time."""
    return ["timestamp_id", "year_month"] if "year_month" in fact.columns else ["timestamp_id"]


def _among(column: str, chosen: object) -> Column:
    """Whether ``column`` is the chosen value, or one of several."""
    return F.col(column).isin(list(chosen) if isinstance(chosen, (list, tuple)) else [chosen])


def _times(t: Tables, month: str | Sequence[str] | None = None, hour: int | Sequence[int] | None = None) -> DataFrame:
    hours = t.time.withColumn("particular_month", month_label("year", "month"))
    hours = hours.withColumn("year_month", year_month_label("year", "month"))
    if month is not None:
        hours = hours.where(_among("particular_month", month))
    if hour is not None:
        hours = hours.where(_among("hour", hour))
    return hours


def _regions(t: Tables, region: str | Sequence[str] | None = None) -> DataFrame:
    regions = t.regions.select("region_auth_id", "region_name")
    if region is not None:
        regions = regions.where(_among("region_name", region))
    return regions


def weather_star(
    t: Tables,
    grain: Sequence[str] = ("particular_month",),
    measures: Sequence[str] = ("sum_all_vehicles",),
    month: str | Sequence[str] | None = None,
    region: str | Sequence[str] | None = None,
    nearest: bool = False,
) -> DataFrame:
    """Fact rows with weather, summed per (grain, region_name, condition) input rows.

    ``nearest`` joins a reduced weather dimension on (weather_id,
    region_auth_id), one row per id, instead of every row of the id.
    """
    hours = _times(t, month).select(*_time_keys(t.fact), *grain)
    facts = t.fact.where(F.col("weather_id").isNotNull()).join(hours, _time_keys(t.fact))
    facts = facts.join(_regions(t, region), "region_auth_id")
    per_id = facts.groupBy("weather_id", "region_auth_id", "region_name", *grain).agg(
        *[total(m).alias(m) for m in measures]
    )
    if nearest:
        weather = t.weather.select("weather_id", "region_auth_id", "condition").withColumn("_k", F.lit(1))
        joined = per_id.join(weather, ["weather_id", "region_auth_id"])
    else:
        weather = t.weather.groupBy("weather_id", "condition").agg(F.count(F.lit(1)).alias("_k"))
        joined = per_id.join(weather, "weather_id")
    return joined.select(
        *grain,
        F.coalesce("region_name", F.lit(NO_VALUE)).alias("region_name"),
        F.coalesce("condition", F.lit(NO_VALUE)).alias("condition"),
        *[times(m, "_k").alias(m) for m in measures],
    )


def road_star(
    t: Tables,
    grain: Sequence[str] = ("particular_month",),
    month: str | Sequence[str] | None = None,
    region: str | Sequence[str] | None = None,
) -> DataFrame:
    fact = t.traffic if month is None else t.fact
    hours = _times(t, month).select(*_time_keys(fact), *grain)
    return (
        fact.join(hours, _time_keys(fact))
        .join(t.road.select("road_id", "road_category", "road_type"), "road_id")
        .join(_regions(t, region), "region_auth_id")
    )


def direction_star(t: Tables, hour: int | Sequence[int] | None = None) -> DataFrame:
    hours = _times(t, hour=hour).select(*_time_keys(t.traffic), "hour")
    return (
        t.traffic.join(_regions(t), "region_auth_id")
        .join(hours, _time_keys(t.traffic))
        .join(t.directions.select("direction_id", "direction_of_travel"), "direction_id")
    )


def fact_with_codes(t: Tables) -> DataFrame:
    """The fact with road and direction codes in place of their ids, which depend on the order of arrival."""
    named = t.fact.join(t.road, "road_id").join(t.directions, "direction_id")
    keys = ("region_auth_id", "road_category", "road_type", "weather_id", "direction_of_travel", "timestamp_id")
    return named.select(*keys, *FACT_MEASURES)


def vehicles_by_weather(t: Tables, month: str | Sequence[str] | None = None, nearest: bool = False) -> DataFrame:
    """All vehicles per month and region, one zero-filled column per weather condition."""
    star = weather_star(t, month=month, nearest=nearest)
    return X.crosstab(star, MONTH_KEYS, "condition", CONDITIONS, "sum_all_vehicles", CONDITION_COLUMNS)


def vehicles_by_weather_long(t: Tables) -> DataFrame:
    star = weather_star(t)
    return X.long_form(star, MONTH_KEYS, "condition", "sum_all_vehicles", "vehicles")


def trucks_by_road_category(t: Tables, month: str | Sequence[str] | None = None) -> DataFrame:
    """Trucks per month and region, one zero-filled column per road category."""
    star = road_star(t, month=month)
    return X.crosstab(star, MONTH_KEYS, "road_category", ROAD_CATEGORIES, "sum_hgvs")


def trucks_by_road_category_long(t: Tables) -> DataFrame:
    return X.long_form(road_star(t), MONTH_KEYS, "road_category", "sum_hgvs", "trucks")


def vehicles_by_direction(t: Tables, hour: int | Sequence[int] | None = None) -> DataFrame:
    """All vehicles per hour of day and region, one column per direction code, case kept."""
    star = direction_star(t, hour=hour)
    return X.crosstab(star, HOUR_KEYS, "direction_of_travel", DIRECTIONS, "sum_all_vehicles", DIRECTION_COLUMNS)


def vehicles_by_direction_long(t: Tables) -> DataFrame:
    return X.long_form(direction_star(t), HOUR_KEYS, "direction_of_travel", "sum_all_vehicles", "vehicles")


def month_slice(spark: SparkSession, report: DataFrame, month: str, view: str) -> DataFrame:
    """Rows of a monthly report whose label equals ``month`` exactly, published as a view."""
    return X.publish_slice(spark, report, F.col("particular_month") == F.lit(month), view)


def hour_slice(spark: SparkSession, report: DataFrame, hour: str | int, view: str) -> DataFrame:
    """Rows of an hourly report whose hour equals ``hour`` (text compared as a number)."""
    value = F.lit(str(hour)).try_cast("int")
    return X.publish_slice(spark, report, F.col("hour") == value, view)


def _period(period: str) -> tuple[list[str], list[Column]]:
    if period == "month":
        return ["year", "month"], [F.col("year"), F.col("month")]
    if period == "day":
        return ["year", "month", "day"], [F.make_date("year", "month", "day").alias("count_day")]
    raise ValueError("period is 'month' or 'day'")


def _trend_rows(region: str | Sequence[str], rows: list[Column]) -> list[str | Column]:
    """The row keys of a trend: its period, and the region if there are several."""
    return rows if isinstance(region, str) else ["region_name", *rows]


def motor_trend_by_weather(
    t: Tables, region: str | Sequence[str], period: str = "month", nearest: bool = False
) -> DataFrame:
    """Motor vehicles per period and weather condition for one region, or for each of several."""
    grain, rows = _period(period)
    rows = _trend_rows(region, rows)
    star = weather_star(t, grain=grain, measures=("sum_all_motor_vehicles",), region=region, nearest=nearest)
    return X.crosstab(star, rows, "condition", CONDITIONS, "sum_all_motor_vehicles", CONDITION_COLUMNS)


def truck_trend_by_road_type(t: Tables, region: str | Sequence[str], period: str = "month") -> DataFrame:
    """Trucks per period and road type for one region, or for each of several."""
    grain, rows = _period(period)
    rows = _trend_rows(region, rows)
    star = road_star(t, grain=grain, region=region)
    return X.crosstab(star, rows, "road_type", ROAD_TYPES, "sum_hgvs")


def vehicle_mix_by_region_month(t: Tables) -> DataFrame:
    """All eight fact measures per region and month, fan-out included as stored."""
    hours = _times(t).select(*_time_keys(t.traffic), "year", "month")
    star = t.traffic.join(hours, _time_keys(t.traffic)).join(_regions(t), "region_auth_id")
    return star.groupBy("year", "month", "region_name").agg(*[total(m).alias(m) for m in FACT_MEASURES])


# Attributes of the star schema that can serve as row keys, pivot or slice.
STAR_ATTRIBUTES = {
    "time": ("year", "month", "day", "hour", "particular_month"),
    "regions": ("region_id", "region_name", "local_authority_name", "local_authority_ons_code"),
    "road": ("road_category", "road_type"),
    "directions": ("direction_of_travel",),
    "weather": ("condition",),
}


def star(t: Tables, with_weather: bool = False, nearest: bool = False) -> DataFrame:
    """The fact joined to every dimension; with weather, facts without weather drop and
    measures are multiplied by the number of weather rows of their id."""
    fact = t.fact if with_weather else t.traffic
    joined = (
        fact.join(_times(t), _time_keys(fact))
        .join(t.regions, "region_auth_id")
        .join(t.road, "road_id")
        .join(t.directions, "direction_id")
    )
    if not with_weather:
        return joined
    if nearest:
        weather = t.weather.select("weather_id", "region_auth_id", "condition").withColumn("_k", F.lit(1))
        joined = joined.join(weather, ["weather_id", "region_auth_id"])
    else:
        weather = t.weather.groupBy("weather_id", "condition").agg(F.count(F.lit(1)).alias("_k"))
        joined = joined.join(weather, "weather_id")
    return joined.select(
        *[c for c in joined.columns if c not in FACT_MEASURES and c != "_k"],
        *[times(m, "_k").alias(m) for m in FACT_MEASURES],
    )


def star_crosstab(
    t: Tables,
    measure: str,
    rows: Sequence[str],
    pivot: str,
    values: Sequence[object] | None = None,
    names: Sequence[str] | None = None,
    where: Column | None = None,
    with_weather: bool | None = None,
) -> DataFrame:
    """Ad hoc cross-tab: sum of any fact measure by any dimension attributes, pivoted on one.

    Without ``values`` the pivot columns are the sorted distinct values found
    in the joined data before ``where`` applies, so a slice keeps all-zero
    columns.  The weather dimension is joined only when ``condition`` is a
    row key or the pivot, unless ``with_weather`` says otherwise.
    """
    if measure not in FACT_MEASURES:
        raise ValueError(f"measure must be one of {FACT_MEASURES}")
    known = {a for attrs in STAR_ATTRIBUTES.values() for a in attrs}
    unknown = [c for c in (*rows, pivot) if c not in known]
    if unknown:
        raise ValueError(f"unknown attributes {unknown}; choose from {sorted(known)}")
    if with_weather is None:
        with_weather = "condition" in (*rows, pivot)
    joined = star(t, with_weather)
    if values is None:
        values = X.discover_values(joined, pivot)
    if names is None:
        names = X.case_suffixed_names(["null" if v is None else str(v) for v in values])
    if where is not None:
        joined = joined.where(where)
    return X.crosstab(joined, rows, pivot, values, measure, names)
