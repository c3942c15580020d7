"""Declared schemas of the raw sources and of the warehouse tables.

Raw sources are all text: counts and lookups arrive as header CSV extracts,
weather as plain lines.  Readers select the declared columns by name, so
files may carry extra columns in any order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Measure columns of the counts that the warehouse types and sums, in order.
MEASURES = (
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "all_hgvs",
    "all_motor_vehicles",
)

# The five motor classes whose sum should equal all_motor_vehicles.
MOTOR_CLASSES = ("two_wheeled_motor_vehicles", "cars_and_taxis", "buses_and_coaches", "lgvs", "all_hgvs")

# The six classes of trucks by axles whose sum should equal all_hgvs.
AXLE_CLASSES = (
    "hgvs_2_rigid_axle",
    "hgvs_3_rigid_axle",
    "hgvs_4_or_more_rigid_axle",
    "hgvs_3_or_4_articulated_axle",
    "hgvs_5_articulated_axle",
    "hgvs_6_articulated_axle",
)

# Columns of the counts extract that the warehouse reads.  The authority
# column keeps the misspelling of the delivered header.
COUNTS_COLUMNS = (
    "count_point_id",
    "count_date",
    "hour",
    "local_authoirty_ons_code",
    "direction_of_travel",
    "road_category",
    "road_type",
) + MEASURES

COUNTS_RAW = _text(*COUNTS_COLUMNS)

# Full header of a counts extract as delivered, for streaming file sources,
# which need the complete file schema up front.
COUNTS_FILE = _text(
    "count_point_id",
    "count_date",
    "hour",
    "local_authoirty_ons_code",
    "direction_of_travel",
    "road_name",
    "road_category",
    "road_type",
    "link_length_km",
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    *AXLE_CLASSES,
    "all_hgvs",
    "all_motor_vehicles",
)

AUTHORITIES_RAW = _text("local_authority_id", "local_authority_name", "local_authority_ons_code", "region_ons_code")
REGIONS_RAW = _text("region_id", "region_name", "region_ons_code")
WEATHER_RAW = _text("value")

COUNTS_TYPED = StructType(
    [
        StructField("count_point_id", StringType()),
        StructField("local_authority_ons_code", StringType()),
        StructField("count_date", DateType()),
        StructField("hour", IntegerType()),
        StructField("timestamp_id", LongType()),
        StructField("event_time", TimestampNTZType()),
        StructField("direction_of_travel", StringType()),
        StructField("road_category", StringType()),
        StructField("road_type", StringType()),
    ]
    + [StructField(m, LongType()) for m in MEASURES]
)

WEATHER_OBSERVATIONS = StructType(
    [
        StructField("local_authority_ons_code", StringType()),
        StructField("obs_date", DateType()),
        StructField("time_text", StringType()),
        StructField("condition", StringType()),
        StructField("hour_key", StringType()),
        StructField("obs_time", TimestampNTZType()),
    ]
)

DIM_REGIONS = StructType(
    [
        StructField("region_auth_id", IntegerType()),
        StructField("region_id", IntegerType()),
        StructField("region_name", StringType()),
        StructField("local_authority_name", StringType()),
        StructField("local_authority_ons_code", StringType()),
    ]
)

DIM_WEATHER = StructType(
    [
        StructField("weather_id", StringType()),
        StructField("condition", StringType()),
        StructField("from_date", TimestampNTZType()),
        StructField("to_date", TimestampNTZType()),
    ]
)

DIM_WEATHER_NEAREST = StructType(
    [
        StructField("weather_id", StringType()),
        StructField("region_auth_id", IntegerType()),
        StructField("condition", StringType()),
        StructField("obs_time", TimestampNTZType()),
    ]
)

DIM_ROAD = StructType(
    [
        StructField("road_category", StringType()),
        StructField("road_type", StringType()),
        StructField("road_id", IntegerType()),
    ]
)

DIM_DIRECTIONS = StructType(
    [StructField("direction_of_travel", StringType()), StructField("direction_id", IntegerType())]
)

DIM_TIME = StructType(
    [
        StructField("timestamp_id", LongType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
    ]
)

DIM_SITES = StructType(
    [
        StructField("count_point_id", StringType()),
        StructField("road_name", StringType()),
        StructField("road_category", StringType()),
        StructField("road_type", StringType()),
        StructField("link_length_km", DoubleType()),
        StructField("local_authority_ons_code", StringType()),
        StructField("first_date", DateType()),
        StructField("last_date", DateType()),
    ]
)

FACT_KEYS = ("region_auth_id", "road_id", "weather_id", "direction_id", "timestamp_id")

FACT_MEASURES = (
    "sum_pedal_cycles",
    "sum_two_wheeled_motor_vehicles",
    "sum_cars_and_taxis",
    "sum_buses_and_coaches",
    "sum_lgvs",
    "sum_hgvs",
    "sum_all_motor_vehicles",
    "sum_all_vehicles",
)

# Fact measure fed by each typed count measure.
FACT_MEASURE_OF = {
    "pedal_cycles": "sum_pedal_cycles",
    "two_wheeled_motor_vehicles": "sum_two_wheeled_motor_vehicles",
    "cars_and_taxis": "sum_cars_and_taxis",
    "buses_and_coaches": "sum_buses_and_coaches",
    "lgvs": "sum_lgvs",
    "all_hgvs": "sum_hgvs",
    "all_motor_vehicles": "sum_all_motor_vehicles",
}

FACT = StructType(
    [
        StructField("region_auth_id", IntegerType()),
        StructField("road_id", IntegerType()),
        StructField("weather_id", StringType()),
        StructField("direction_id", IntegerType()),
        StructField("timestamp_id", LongType()),
    ]
    + [StructField(m, LongType()) for m in FACT_MEASURES]
)

# The fact as stored in year_month folders.
FACT_BY_MONTH = StructType([*FACT.fields, StructField("year_month", StringType())])

# The fact summed over its weather: one row per authority, road, direction and hour.
TRAFFIC = StructType([field for field in FACT.fields if field.name != "weather_id"])

# What became of delivered counts: rows per month and reason; the reason is NULL for rows that the fact holds.
ACCOUNTS = StructType([StructField("year_month", StringType()), StructField("reason", StringType()), StructField("rows", LongType())])

REFRESH_RESULT = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])

__all__ = [
    "ACCOUNTS",
    "AUTHORITIES_RAW",
    "AXLE_CLASSES",
    "COUNTS_COLUMNS",
    "COUNTS_FILE",
    "COUNTS_RAW",
    "COUNTS_TYPED",
    "DIM_DIRECTIONS",
    "DIM_REGIONS",
    "DIM_ROAD",
    "DIM_SITES",
    "DIM_TIME",
    "DIM_WEATHER",
    "DIM_WEATHER_NEAREST",
    "FACT",
    "FACT_BY_MONTH",
    "FACT_KEYS",
    "FACT_MEASURES",
    "FACT_MEASURE_OF",
    "MEASURES",
    "MOTOR_CLASSES",
    "REFRESH_RESULT",
    "REGIONS_RAW",
    "TRAFFIC",
    "WEATHER_OBSERVATIONS",
    "WEATHER_RAW",
]
