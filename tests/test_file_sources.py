"""Raw CSV extracts and a weather text file give the same warehouse as the Parquet copies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from roadstar import schemas
from roadstar.plans.warehouse import Warehouse, build_warehouse
from roadstar.sources.readers import SourcePaths, Sources, read_counts

CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_csv_and_text_round_trip(spark, small, tmp_path):
    parquet = Sources.read(spark, SourcePaths.in_folder(small))
    raw = os.path.join(str(tmp_path), "raw")
    full = spark.read.parquet(f"{small}/traffic_counts.parquet")
    # Columns in another order than declared, and an extra one: read by name.
    full.select(*reversed(full.columns)).withColumn("extra", F.lit("x")).write.options(**CSV).csv(f"{raw}/counts")
    for name, df in (("authorities", parquet.authorities), ("regions", parquet.regions)):
        df.write.options(**CSV).csv(f"{raw}/{name}")
    parquet.weather.write.text(f"{raw}/weather")
    paths = SourcePaths(f"{raw}/counts", f"{raw}/authorities", f"{raw}/regions", f"{raw}/weather")
    from_files = Warehouse(os.path.join(str(tmp_path), "a"))
    from_parquet = Warehouse(os.path.join(str(tmp_path), "b"))
    build_warehouse(spark, Sources.read(spark, paths), from_files).collect()
    build_warehouse(spark, parquet, from_parquet).collect()
    for table in ("dim_weather", "dim_time", "fact"):
        assert spark_rows(from_files.read(spark, table)) == spark_rows(from_parquet.read(spark, table)), table


def test_csv_file_with_reordered_header_fails(spark, tmp_path):
    base = {c: "1" for c in schemas.COUNTS_COLUMNS}
    df = spark.createDataFrame([base], schemas.COUNTS_RAW)
    folder = os.path.join(str(tmp_path), "counts")
    df.write.options(**CSV).csv(folder)
    df.select(*reversed(df.columns)).write.mode("append").options(**CSV).csv(folder)
    with pytest.raises(Exception):
        read_counts(spark, folder).collect()


def test_empty_inputs_give_empty_warehouse(spark, tmp_path):
    empty = Sources(
        counts=spark.createDataFrame([], schemas.COUNTS_RAW),
        authorities=spark.createDataFrame([], schemas.AUTHORITIES_RAW),
        regions=spark.createDataFrame([], schemas.REGIONS_RAW),
        weather=spark.createDataFrame([], schemas.WEATHER_RAW),
    )
    stored = {r["table_name"]: r["rows"] for r in build_warehouse(spark, empty, Warehouse(str(tmp_path))).collect()}
    assert stored == {t: 0 for t in ("dim_regions", "dim_weather", "dim_road", "dim_directions", "dim_time", "fact")}
