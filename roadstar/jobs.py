"""Named jobs: one function of ``(spark, source_dir)`` per query.

``source_dir`` holds the four raw inputs as ``traffic_counts``,
``traffic_authorities``, ``traffic_regions`` and ``weather_reports``
Parquet files.  Jobs that need warehouse tables build them from exactly
those inputs: each table once per Spark application and state of the
inputs, together with the tables it is made from and no others, under the
session's shared ``spark.checkpoint.dir``.  Later jobs read the stored
tables.  Each function returns a lazy DataFrame.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.plans import diagnostics as Q
from roadstar.plans import dimensions as D
from roadstar.plans import reports as R
from roadstar.plans import requests, sites, traffic
from roadstar.plans.facts import fact_traffic as build_fact
from roadstar.plans.warehouse import Refresh, Tables, Warehouse
from roadstar.sources.readers import (
    SourcePaths,
    Sources,
    counts_typed as type_counts,
    read_table,
    weather_observations as parse_weather,
)

# Parameters of the published report slices and trends.
SLICE_WEATHER_MONTH = "2006-4"
SLICE_TRUCK_MONTH = "2011-10"
SLICE_HOUR = "17"
TREND_REGION = "Lowmere"
PREVIEW_ROWS = 100
REQUESTS = (
    ("vehicles_by_weather", "2013-7"),
    ("trucks_by_road_category", "2013-7"),
    ("vehicles_by_direction", "8"),
    ("motor_trend_by_weather_monthly", "Southdown Vale"),
    ("truck_trend_by_road_type_daily", "Ynys Môrwen"),
)

RAW_TABLES = ("traffic_counts", "traffic_authorities", "traffic_regions", "weather_reports")

# Warehouse variants: (road match, weather match, fact stored in year_month folders, counts repaired first).
# Month folders let month slices prune the fact at run time.
VARIANTS = {
    "standard": ("category", "end_hour", True, False),
    "corrected": ("category_type", "nearest", True, False),
    "repaired": ("category_type", "nearest", True, True),
}

_REFRESHES: dict[tuple[str, str, str], Refresh] = {}
_LOCK = threading.RLock()


def scratch_root(spark: SparkSession) -> str:
    """The folder for warehouse tables under the cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for warehouse tables")
    return f"{base.rstrip('/')}/roadstar"


def sources(spark: SparkSession, source_dir: str, every_column: bool = False) -> Sources:
    return Sources.read(spark, SourcePaths.in_folder(source_dir, "parquet"), every_column)


def _inputs_version(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a raw input's files do: a digest of their paths, sizes and times of change."""
    folder = source_dir.rstrip("/")
    paths = [f"{folder}/{name}.parquet" for name in RAW_TABLES]
    files = spark.read.format("binaryFile").load(paths).coalesce(1)
    digests = [F.xxhash64(F.lit(n), "path", "length", "modificationTime").cast("decimal(38, 0)") for n in range(2)]
    return "-".join(map(str, files.agg(*map(F.sum, digests), F.count(F.lit(1))).first()))


def _new_refresh(spark: SparkSession, source_dir: str, version: str, variant: str, shared: Refresh | None = None) -> Refresh:
    road_match, weather_match, by_month, repair = VARIANTS[variant]
    root = f"{scratch_root(spark)}/{uuid.uuid5(uuid.NAMESPACE_URL, version).hex[:12]}/{variant}"
    stored = Warehouse(root, nearest_weather=weather_match == "nearest", fact_by_month=by_month)
    return Refresh(spark, sources(spark, source_dir, repair), stored, road_match, shared, repair)


def refresh(spark: SparkSession, source_dir: str, variant: str = "standard") -> DataFrame:
    """Rebuild the whole warehouse of ``variant`` from ``source_dir``; (table_name, rows) as stored."""
    version = _inputs_version(spark, source_dir)
    new = _new_refresh(spark, source_dir, version, variant)
    result = new.publish()
    with _LOCK:
        _REFRESHES[spark.sparkContext.applicationId, version, variant] = new
    return result


def tables(spark: SparkSession, source_dir: str, variant: str = "standard") -> Tables:
    """The warehouse tables of ``variant`` for ``source_dir``.

    Each is built on first use, and anew whenever the inputs changed.
    """
    version = _inputs_version(spark, source_dir)
    application = spark.sparkContext.applicationId
    with _LOCK:
        for name in ("standard", variant):
            if (application, version, name) not in _REFRESHES:
                shared = None if name == "standard" else _REFRESHES[application, version, "standard"]
                _REFRESHES[application, version, name] = _new_refresh(spark, source_dir, version, name, shared)
        return Tables(_REFRESHES[application, version, variant].table)


# Raw inputs, typed -------------------------------------------------------


def counts_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw counts typed (authority code, date, hour, hour key, event time, seven measures), one row per raw row."""
    return type_counts(sources(spark, source_dir).counts)


def weather_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather lines parsed into code, date, time text, condition, hour key and time, one row per line."""
    return parse_weather(sources(spark, source_dir).weather)


# Warehouse tables as stored ---------------------------------------------


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the standard warehouse; one row per stored table with its row count."""
    return refresh(spark, source_dir, "standard")


def warehouse_refresh_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the corrected warehouse (reduced weather dimension, corrected fact); rows per stored table."""
    return refresh(spark, source_dir, "corrected")


def dim_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension as stored: one row per authority whose region code names a region."""
    return tables(spark, source_dir).regions


def dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather dimension as stored: one row per observation of a known authority, with its validity span."""
    return tables(spark, source_dir).weather


def dim_road(spark: SparkSession, source_dir: str) -> DataFrame:
    """Road dimension as stored: distinct (category, type) pairs numbered from 0."""
    return tables(spark, source_dir).road


def dim_directions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction dimension as stored: distinct direction codes, case kept, numbered from 1."""
    return tables(spark, source_dir).directions


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension as stored: one row per hour key that has counts."""
    return tables(spark, source_dir).time


def fact_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard fact as stored (roads by category, weather by end hour), without its folder column."""
    return tables(spark, source_dir).fact.select(*schemas.FACT.names)


def dim_weather_nearest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reduced weather dimension as stored by the corrected warehouse: one row per weather id and authority."""
    return tables(spark, source_dir, "corrected").weather


def fact_traffic_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected fact as stored: each accepted count once per authority row, with its nearest weather."""
    return tables(spark, source_dir, "corrected").fact.select(*schemas.FACT.names)


def fact_traffic_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard fact as stored in year_month folders, with its year_month column."""
    return tables(spark, source_dir).fact


def _fact_variant(spark: SparkSession, source_dir: str, road_match: str, weather_match: str) -> DataFrame:
    """A fact with one correction, built from stored dimensions without being stored itself."""
    t = tables(spark, source_dir)
    weather = t.weather if weather_match == "end_hour" else tables(spark, source_dir, "corrected").weather
    return build_fact(t.typed_counts, t.regions, t.road, weather, t.directions, road_match, weather_match)


def fact_traffic_road_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with roads matched on category and type; weather still by end hour."""
    return _fact_variant(spark, source_dir, "category_type", "end_hour")


def fact_traffic_nearest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with each count's nearest observation of its own authority; roads still by category."""
    return _fact_variant(spark, source_dir, "category", "nearest")


def dominant_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most reported condition of each weather id, with the id's number of dimension rows."""
    return D.dominant_weather(tables(spark, source_dir).weather)


# Reports -----------------------------------------------------------------


def vehicles_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vehicles per month and region, one column per weather condition."""
    return R.vehicles_by_weather(tables(spark, source_dir))


def trucks_by_road_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trucks per month and region, one column per road category."""
    return R.trucks_by_road_category(tables(spark, source_dir))


def vehicles_by_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vehicles per hour of day and region, one column per direction code (case kept)."""
    return R.vehicles_by_direction(tables(spark, source_dir))


def vehicles_by_weather_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles by weather in long form: one row per month, region and condition present."""
    return R.vehicles_by_weather_long(tables(spark, source_dir))


def trucks_by_road_category_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trucks by road category in long form: one row per month, region and category present."""
    return R.trucks_by_road_category_long(tables(spark, source_dir))


def vehicles_by_direction_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles by direction in long form: one row per hour, region and direction code present."""
    return R.vehicles_by_direction_long(tables(spark, source_dir))


def vehicles_by_weather_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicles-by-weather rows of one month, published as a SQL view."""
    report = R.vehicles_by_weather(tables(spark, source_dir), month=SLICE_WEATHER_MONTH)
    return R.month_slice(spark, report, SLICE_WEATHER_MONTH, "vehicles_by_weather_month")


def trucks_by_road_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trucks-by-road-category rows of one month, published as a SQL view."""
    report = R.trucks_by_road_category(tables(spark, source_dir), month=SLICE_TRUCK_MONTH)
    return R.month_slice(spark, report, SLICE_TRUCK_MONTH, "trucks_by_road_category_month")


def vehicles_by_direction_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vehicles-by-direction rows of one hour of day, published as a SQL view."""
    report = R.vehicles_by_direction(tables(spark, source_dir), hour=int(SLICE_HOUR))
    return R.hour_slice(spark, report, SLICE_HOUR, "vehicles_by_direction_hour")


def weather_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data of the weather month slice: each condition's total per region."""
    return R.X.series_totals(vehicles_by_weather_month(spark, source_dir), "region_name", R.CONDITION_COLUMNS)


def road_category_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data of the truck month slice: each road category's total per region."""
    return R.X.series_totals(trucks_by_road_category_month(spark, source_dir), "region_name", R.ROAD_CATEGORIES)


def direction_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data of the direction hour slice: each direction column's total per region."""
    return R.X.series_totals(vehicles_by_direction_hour(spark, source_dir), "region_name", R.DIRECTION_COLUMNS)


def vehicles_by_weather_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of vehicles by weather, by month label and region."""
    return R.X.preview(vehicles_by_weather(spark, source_dir), R.MONTH_KEYS, PREVIEW_ROWS)


def trucks_by_road_category_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of trucks by road category, by month label and region."""
    return R.X.preview(trucks_by_road_category(spark, source_dir), R.MONTH_KEYS, PREVIEW_ROWS)


def vehicles_by_direction_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of vehicles by direction, by hour and region."""
    return R.X.preview(vehicles_by_direction(spark, source_dir), R.HOUR_KEYS, PREVIEW_ROWS)


def motor_trend_by_weather_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Motor vehicles per month and weather condition for one region."""
    return R.motor_trend_by_weather(tables(spark, source_dir), TREND_REGION, "month")


def motor_trend_by_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Motor vehicles per day and weather condition for one region."""
    return R.motor_trend_by_weather(tables(spark, source_dir), TREND_REGION, "day")


def truck_trend_by_road_type_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trucks per month and road type for one region (category-only road matching)."""
    return R.truck_trend_by_road_type(tables(spark, source_dir), TREND_REGION, "month")


def truck_trend_by_road_type_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trucks per day and road type for one region (category-only road matching)."""
    return R.truck_trend_by_road_type(tables(spark, source_dir), TREND_REGION, "day")


def vehicle_mix_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight fact measures per region and month."""
    return R.vehicle_mix_by_region_month(tables(spark, source_dir))


def vehicles_by_weather_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles by weather over the corrected fact: one weather condition per count."""
    return R.vehicles_by_weather(tables(spark, source_dir, "corrected"), nearest=True)


def trucks_by_road_category_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trucks by road category over the corrected fact."""
    return R.trucks_by_road_category(tables(spark, source_dir, "corrected"))


def vehicles_by_direction_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles by direction over the corrected fact."""
    return R.vehicles_by_direction(tables(spark, source_dir, "corrected"))


def truck_trend_by_road_type_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trucks per month and road type for one region, each count under its own road type."""
    return R.truck_trend_by_road_type(tables(spark, source_dir, "corrected"), TREND_REGION, "month")


def parameterised_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """An ad hoc cross-tab: light vans by year and region, pivoted on road type, morning peak only."""
    return R.star_crosstab(
        tables(spark, source_dir),
        measure="sum_lgvs",
        rows=["year", "region_name"],
        pivot="road_type",
        where=F.col("hour").between(7, 9),
    )


def requested_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The answers to a list of report requests, each for a month, an hour or a region, one row per cell."""
    return requests.answer(spark, tables(spark, source_dir), REQUESTS)


# Traffic at the counted sites ---------------------------------------------


def _distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = SourcePaths.in_folder(source_dir, "parquet")
    return traffic.distinct_counts(read_table(spark, paths.counts, schemas.COUNTS_FILE, paths.table_format))


def weather_effect_on_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Motor traffic under each weather condition against what the same sites usually carry at the same hour."""
    t = tables(spark, source_dir, "corrected")
    return traffic.weather_effect(_distinct_counts(spark, source_dir), t.regions, t.weather)


def traffic_growth_same_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly growth of motor traffic per region, where the same sites were counted in both years."""
    return traffic.growth_at_same_sites(_distinct_counts(spark, source_dir), tables(spark, source_dir).regions)


def road_traffic_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily vehicle-kilometres and mean flow of each road per region and year."""
    return traffic.road_traffic(_distinct_counts(spark, source_dir), tables(spark, source_dir).regions)


def dim_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site dimension as stored: the road, link length, authority and span of dates of each count point."""
    return tables(spark, source_dir, "repaired").sites


def counts_repaired(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered counts with lost codes taken from their sites and lost measures worked out from their sums."""
    t = tables(spark, source_dir, "repaired")
    return sites.counts_repaired(sources(spark, source_dir, every_column=True).counts, t.regions, t.sites)


# Data-quality checks -----------------------------------------------------


def _typed_and_regions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, source_dir)
    return t.typed_counts, t.regions


def _observations_and_regions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, source_dir)
    return t.observations, t.regions


def counts_coverage_by_authority_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sites, days and hourly rows counted per authority and year."""
    return Q.counts_coverage_by_authority_year(*_typed_and_regions(spark, source_dir))


def counts_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw count rows delivered more than once, with their number of copies."""
    paths = SourcePaths.in_folder(source_dir, "parquet")
    return Q.counts_duplicate_rows(read_table(spark, paths.counts, schemas.COUNTS_FILE, paths.table_format))


def counts_measure_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, junk, padded, negative and oversized values per raw measure column."""
    return Q.counts_measure_quality(sources(spark, source_dir).counts)


def counts_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts the fact drops, by first failing test."""
    return Q.counts_rejected(*_typed_and_regions(spark, source_dir))


def weather_lines_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather lines that give no usable observation, by first failing test."""
    return Q.weather_lines_rejected(*_observations_and_regions(spark, source_dir))


def weather_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather ids shared by several dimension rows."""
    return Q.weather_id_collisions(tables(spark, source_dir).weather)


def road_category_type_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Road categories seen with several road types, and their counts."""
    t = tables(spark, source_dir)
    return Q.road_category_type_conflicts(t.road, t.typed_counts)


def direction_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction codes differing only by letter case, and their counts."""
    t = tables(spark, source_dir)
    return Q.direction_case_collisions(t.directions, t.typed_counts)


def lookup_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authorities without a known region, regions without authorities, and shared authority codes."""
    s = sources(spark, source_dir)
    return Q.lookup_orphans(s.authorities, s.regions)


def weather_span_inversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather spans that end before they start."""
    return Q.weather_span_inversions(tables(spark, source_dir).weather)


def weather_match_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many weather rows each accepted count matches by end hour, midnight apart."""
    t = tables(spark, source_dir)
    return Q.weather_match_fanout(t.typed_counts, t.regions, t.weather)


def motor_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts whose motor total differs from the sum of the five motor classes."""
    return Q.motor_total_mismatches(tables(spark, source_dir).typed_counts)


def hourly_profile_by_road_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-of-day counts, motor vehicles and trucks per road category and type."""
    return Q.hourly_profile_by_road_category(*_typed_and_regions(spark, source_dir))


def observations_by_condition_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather reports per condition, region and month among known authorities."""
    return Q.observations_by_condition_region_month(*_observations_and_regions(spark, source_dir))


def fact_totals_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure totals of accepted counts against the standard and the corrected fact."""
    t = tables(spark, source_dir)
    return Q.fact_totals_reconciliation(t.typed_counts, t.regions, t.fact, tables(spark, source_dir, "corrected").fact)


def fact_inflation_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, trucks and motor vehicles in accepted counts against the standard fact."""
    t = tables(spark, source_dir)
    return Q.fact_inflation_by_month(t.typed_counts, t.regions, t.fact, t.time)


def weather_coverage_by_authority_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports per known authority and month, zero for silent months inside its span."""
    return Q.weather_coverage_by_authority_month(*_observations_and_regions(spark, source_dir))
