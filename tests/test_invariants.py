"""Laws the warehouse must keep whatever the data, partitioning or session time zone."""

from __future__ import annotations

import os

import pytest

from compare import spark_rows
from roadstar import jobs
from roadstar.plans.warehouse import Warehouse, build_warehouse
from roadstar.sources.readers import SourcePaths, Sources


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_corrected_fact_keeps_every_accepted_count(spark, small):
    for r in jobs.fact_totals_reconciliation(spark, small).collect():
        assert r["corrected_total"] == r["accepted_total"], r
        assert r["reference_total"] >= r["accepted_total"], r


def test_long_form_equals_crosstab_cells(spark, small):
    wide = {tuple(r)[:2]: r.asDict() for r in jobs.trucks_by_road_category(spark, small).collect()}
    for r in jobs.trucks_by_road_category_long(spark, small).collect():
        if r["road_category"] in ("MB", "MCU", "PA", "PM", "TA", "TM"):
            assert (r["trucks"] or 0) == wide[(r["particular_month"], r["region_name"])][r["road_category"]]


def test_reference_fact_inflates_monthly_totals(spark, small):
    for r in jobs.fact_inflation_by_month(spark, small).collect():
        assert r["reference_hgvs"] >= r["accepted_hgvs"]
        assert r["reference_motor_vehicles"] >= r["accepted_motor_vehicles"]


def test_rejections_account_for_every_row(spark, small):
    rejected = sum(r["rows"] for r in jobs.counts_rejected(spark, small).collect())
    typed = jobs.counts_typed(spark, small)
    regions = jobs.dim_regions(spark, small).select("local_authority_ons_code").distinct()
    passing = (
        typed.where("timestamp_id IS NOT NULL AND road_category IS NOT NULL AND direction_of_travel IS NOT NULL")
        .join(regions, "local_authority_ons_code", "left_semi")
        .count()
    )
    assert rejected + passing == typed.count()


def test_same_fact_under_other_time_zone_and_partitions(spark, small, scratch):
    expected = spark_rows(jobs.fact_traffic(spark, small))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        wh = Warehouse(os.path.join(scratch, "wh"))
        build_warehouse(spark, Sources.read(spark, SourcePaths.in_folder(small)), wh).collect()
        assert spark_rows(wh.read(spark, "fact")) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
