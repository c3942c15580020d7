"""Readers for the four raw inputs and the typed views built on them.

Counts and lookups are header CSV extracts in production; the weather is a
plain text file, one report per line.  The same readers accept Parquet
copies of those files.  Columns are always selected by name against the
declared schemas in :mod:`roadstar.schemas`, so extra columns and a
different column order are tolerated, while a missing column fails fast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadstar import schemas
from roadstar.functions import parsing as P


def select_declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto the declared text columns, by name."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}; it has {df.columns}")
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read a header CSV extract (every field text) or a Parquet copy, then select by name."""
    if fmt == "csv":
        # No inference: every field stays text until typed explicitly.  Every
        # file's header is checked against the first one, so a file with its
        # columns in another order fails instead of being read by position.
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return select_declared(df, schema)


def read_counts(spark: SparkSession, path: str, fmt: str = "csv", every_column: bool = False) -> DataFrame:
    return read_table(spark, path, schemas.COUNTS_FILE if every_column else schemas.COUNTS_RAW, fmt)


def read_authorities(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    return read_table(spark, path, schemas.AUTHORITIES_RAW, fmt)


def read_regions(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    return read_table(spark, path, schemas.REGIONS_RAW, fmt)


def read_weather_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """One row per line of the weather file, in column ``value``."""
    if fmt == "text":
        return spark.read.text(path)
    return select_declared(spark.read.format(fmt).load(path), schemas.WEATHER_RAW)


@dataclass(frozen=True)
class SourcePaths:
    """Where the four raw inputs live and in which format."""

    counts: str
    authorities: str
    regions: str
    weather: str
    table_format: str = "csv"
    weather_format: str = "text"

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> SourcePaths:
        """The four inputs as ``traffic_counts``, ``traffic_authorities``,
        ``traffic_regions`` and ``weather_reports`` files of one format in one folder."""
        ext = {"parquet": "parquet", "csv": "csv", "orc": "orc"}.get(fmt, fmt)
        folder = folder.rstrip("/")
        return cls(
            counts=f"{folder}/traffic_counts.{ext}",
            authorities=f"{folder}/traffic_authorities.{ext}",
            regions=f"{folder}/traffic_regions.{ext}",
            weather=f"{folder}/weather_reports.{ext if fmt != 'csv' else 'txt'}",
            table_format=fmt,
            weather_format=fmt if fmt != "csv" else "text",
        )


@dataclass(frozen=True)
class Sources:
    """The four raw inputs as text DataFrames."""

    counts: DataFrame
    authorities: DataFrame
    regions: DataFrame
    weather: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: SourcePaths, every_column: bool = False) -> Sources:
        """The inputs; the counts with ``every_column`` of a full extract, or with those that a plain refresh reads."""
        return cls(
            counts=read_counts(spark, paths.counts, paths.table_format, every_column),
            authorities=read_authorities(spark, paths.authorities, paths.table_format),
            regions=read_regions(spark, paths.regions, paths.table_format),
            weather=read_weather_lines(spark, paths.weather, paths.weather_format),
        )


def counts_typed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type raw counts: authority code, date, hour, hour key, event time, measures.

    One output row per input row, repeats kept.  ``timestamp_id`` is the
    unpadded hour key (see :func:`roadstar.functions.parsing.hour_key_id`);
    ``event_time`` is the wall-clock hour, NULL past hour 23.  The delivered
    ``all_motor_vehicles`` is kept as given.  Columns of ``raw`` named in
    ``keep`` follow unchanged.
    """
    date = P.parse_count_date("count_date")
    hour = P.parse_hour("hour")
    staged = raw.select(
        "count_point_id",
        F.col("local_authoirty_ons_code").alias("local_authority_ons_code"),
        date.alias("count_date"),
        hour.alias("hour"),
        "direction_of_travel",
        "road_category",
        "road_type",
        *[P.parse_measure(m).alias(m) for m in schemas.MEASURES],
        *keep,
    )
    return staged.select(
        "count_point_id",
        "local_authority_ons_code",
        "count_date",
        "hour",
        P.hour_key_id("count_date", "hour").alias("timestamp_id"),
        F.when(F.col("hour") <= 23, P.wall_clock("count_date", "hour")).alias("event_time"),
        "direction_of_travel",
        "road_category",
        "road_type",
        *schemas.MEASURES,
        *keep,
    )


def weather_observations(lines: DataFrame) -> DataFrame:
    """Parse weather sentences into code, date, time, condition, hour key and time.

    One row per line, junk and repeats included.  Fields are cut from the
    line independently; a field that is absent or empty is NULL.
    """
    v = F.col("value")
    staged = lines.select(
        P.extract_field(v, P.WEATHER_AUTHORITY_PATTERN).alias("local_authority_ons_code"),
        P.parse_weather_date(P.extract_field(v, P.WEATHER_DATE_TEXT_PATTERN)).alias("obs_date"),
        P.extract_field(v, P.WEATHER_TIME_TEXT_PATTERN).alias("time_text"),
        P.extract_field(v, P.WEATHER_CONDITION_PATTERN).alias("condition"),
    )
    return staged.select(
        "local_authority_ons_code",
        "obs_date",
        "time_text",
        "condition",
        P.weather_hour_key("obs_date", "time_text").alias("hour_key"),
        P.weather_obs_time("obs_date", "time_text").alias("obs_time"),
    )
