"""The command line refreshes a warehouse from Parquet inputs and writes a report."""

from __future__ import annotations

import os

from compare import spark_rows
from roadstar import cli, jobs


def test_refresh_and_report(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    root, out = str(tmp_path / "wh"), str(tmp_path / "report")
    cli.main([
        "refresh", "--input-format", "parquet", "--warehouse", root,
        "--counts", f"{folder}/traffic_counts.parquet", "--authorities", f"{folder}/traffic_authorities.parquet",
        "--regions", f"{folder}/traffic_regions.parquet", "--weather", f"{folder}/weather_reports.parquet",
    ])
    cli.main(["report", "trucks_by_road_category", "--warehouse", root, "--out", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(jobs.trucks_by_road_category(spark, folder))


def test_ingest_weather_once(spark, tmp_path):
    # Made-up report lines for the test.
    lines = spark.createDataFrame(
        [("Region of W01 on 01/04/2006 at 08:15 the weather was reported: Other",), ("junk",)], "value string"
    )
    landing, table, ckpt = (str(tmp_path / p) for p in ("in", "table", "ckpt"))
    lines.write.text(landing)
    cli.main(["ingest-weather", "--landing", landing, "--table", table, "--checkpoint", ckpt, "--once"])
    cli.main(["ingest-weather", "--landing", landing, "--table", table, "--checkpoint", ckpt, "--once"])
    assert spark.read.parquet(table).count() == 2
