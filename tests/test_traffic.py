"""Site comparisons and answered requests worked out by hand; all sites, counts and reports are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from roadstar import cli, schemas
from roadstar.plans import requests, traffic
from roadstar.plans.warehouse import Warehouse, build_warehouse
from roadstar.sources.readers import Sources


def raw_counts(spark, rows):
    """Rows of (site, date, hour, motor vehicles) with any further columns."""
    fixed = dict(local_authoirty_ons_code="W01", direction_of_travel="N", road_category="PA", road_type="Major", road_name="A1", link_length_km="2")
    return spark.createDataFrame(
        [fixed | dict(count_point_id=site, count_date=date, hour=hour, all_motor_vehicles=n) | more for site, date, hour, n, more in rows], schemas.COUNTS_FILE
    )


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([(1, 1, "Wales", "Cardiff", "W01"), (2, 2, "London", "Camden", "E01")], schemas.DIM_REGIONS)


def found(df) -> dict:
    return {tuple(row)[:-1]: row[-1] for row in df.collect()}


def test_growth_skips_gap_years_and_changed_sites(spark, regions):
    rows = [
        ("1", "2001-05-01", "8", "10", {}), ("1", "2001-06-01", "8", "20", {}),
        ("1", "2002-05-01", "8", "30", {}), ("1", "2002-05-01", "8", "30", {}),
        ("1", "2004-05-01", "8", "99", {}),  # 2003 is missing, so 2004 has nothing to compare with
        ("2", "2002-05-01", "8", "500", {}), ("1", "2002-05-01", "9", "500", {}),  # new in 2002
        ("3", "2001-05-01", "8", "0", {"local_authoirty_ons_code": "E01"}), ("3", "2002-05-01", "8", "5", {"local_authoirty_ons_code": "E01"}),
        ("1", "2003-05-01", "8", "n/a", {}),
    ]
    growth = traffic.growth_at_same_sites(traffic.distinct_counts(raw_counts(spark, rows)), regions)
    assert found(growth) == {("Wales", 2002, 1, 30.0, 15.0): 2.0, ("London", 2002, 1, 5.0, 0.0): None}


def test_road_flow_weighs_links_by_length(spark, regions):
    rows = [
        ("1", "2001-05-01", "8", "100", {}), ("1", "2001-05-01", "9", "50", {}), ("1", "2001-05-01", "9", "50", {}),
        ("1", "2001-05-01 00:00:00", "9", "50", {}),  # the same hour written otherwise is another row
        ("1", "2001-05-02", "8", "100", {}),
        ("2", "2001-05-01", "8", "600", {"link_length_km": " 0.50 "}),
        ("2", "2001-05-01", "8", "600", {"link_length_km": "0"}), ("2", "2001-05-01", "8", "600", {"link_length_km": "1km"}),
        ("2", "unknown", "8", "600", {}), ("4", "2001-05-01", "8", "7", {"road_name": None, "hour": None}),
    ]
    roads = traffic.road_traffic(traffic.distinct_counts(raw_counts(spark, rows)), regions)
    # Link 1: (200 + 100) / 2 over 2 km; link 2: 600 over half a kilometre.
    assert found(roads) == {("Wales", "A1", 2001, 2, 2.5, 600.0): 240.0, ("Wales", None, 2001, 1, 2.0, 14.0): 7.0}


def test_weather_is_compared_at_the_same_site_and_hour(spark, regions):
    at = dt.datetime
    weather = [("d1", 1, "Dry", at(2001, 5, 1, 8)), ("d2", 1, "Wet", at(2001, 5, 2, 8)), ("d3", 1, None, at(2001, 5, 9, 8))]
    rows = [
        ("1", "2001-05-01", "8", "30", {}), ("1", "2001-05-02", "8", "10", {}), ("1", "2001-05-03", "8", "20", {}),
        ("2", "2001-05-01", "8", "999", {}),  # one condition alone
        ("1", "2001-05-09", "8", "999", {}),  # no condition
        ("3", "2001-05-01", "8", "0", {}), ("3", "2001-05-02", "8", "0", {}),
    ]
    effect = traffic.weather_effect(traffic.distinct_counts(raw_counts(spark, rows)), regions, spark.createDataFrame(weather, schemas.DIM_WEATHER_NEAREST))
    assert found(effect) == {("Wales", "Dry", 2, 30, 20.0): 1.5, ("Wales", "Wet", 3, 30, 40.0): 0.75}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        ("1", "2006-04-10", "8", "7", {"all_hgvs": "3", "pedal_cycles": "1"}), ("1", "2006-05-10", "8", "5", {"all_hgvs": "2", "pedal_cycles": "0"}),
        ("1", "2006-05-11", "17", "4", {"all_hgvs": "1", "pedal_cycles": "0", "direction_of_travel": "n", "road_type": "Minor", "road_category": "MB"}),
    ]
    sources = Sources(
        counts=raw_counts(spark, rows),
        authorities=spark.createDataFrame([("1", "Cardiff", "W01", "R1")], schemas.AUTHORITIES_RAW),
        regions=spark.createDataFrame([("1", "Wales", "R1")], schemas.REGIONS_RAW),
        weather=spark.createDataFrame([("Region of W01 on 10/04/2006 at 08:15 the weather was reported: Other",)], schemas.WEATHER_RAW),
    )
    warehouse = Warehouse(str(tmp_path_factory.mktemp("requests")), "orc", fact_by_month=True)
    build_warehouse(spark, sources, warehouse, partition_fact=True).collect()
    return warehouse


def test_requests_of_all_kinds_are_answered_together(spark, stored):
    asked = [
        ("trucks_by_road_category", "2006-5"), ("trucks_by_road_category", "2006-4"), ("trucks_by_road_category", "2006-5"),
        ("trucks_by_road_category", "2006-05"), ("vehicles_by_direction", " 08"), ("vehicles_by_direction", "eight"),
        ("vehicles_by_weather", "2006-4"), ("motor_trend_by_weather_monthly", "Wales"), ("truck_trend_by_road_type_daily", "Wales"),
        ("truck_trend_by_road_type_daily", "wales"),
    ]
    cells = [tuple(x) for x in requests.answer(spark, stored.tables(spark), asked).collect()]
    assert {x for x in cells if x[-1]} == {
        ("trucks_by_road_category", "2006-4", "2006-4", "Wales", "PA", 3),
        ("trucks_by_road_category", "2006-5", "2006-5", "Wales", "PA", 2),
        ("trucks_by_road_category", "2006-5", "2006-5", "Wales", "MB", 1),
        ("vehicles_by_direction", " 08", "8", "Wales", "N", 13),
        ("vehicles_by_weather", "2006-4", "2006-4", "Wales", "other", 8),
        ("motor_trend_by_weather_monthly", "Wales", "2006-4", "Wales", "other", 7),
        ("truck_trend_by_road_type_daily", "Wales", "2006-04-10", "Wales", "Major", 3),
        ("truck_trend_by_road_type_daily", "Wales", "2006-05-10", "Wales", "Major", 2),
        ("truck_trend_by_road_type_daily", "Wales", "2006-05-11", "Wales", "Minor", 1),
    }
    # Zeros are kept: two months of 6 categories, one hour of 10 directions, two reports of 8 conditions, three days of 2 types.
    assert len(cells) == len(set(cells)) == 2 * 6 + 10 + 8 + 8 + 3 * 2
    with pytest.raises(ValueError, match="no such reports"):
        requests.answer(spark, stored.tables(spark), [("nothing", "2006-4")])


def test_requests_and_charts_from_the_command_line(spark, stored, scratch):
    for name, options in (("cells", []), ("chart", ["--chart"])):
        cli.main(["request", "truck_trend_by_road_type_daily=Wales", "vehicles_by_direction=3", "--warehouse", stored.root, "--format", "orc", "--out", f"{scratch}/{name}", *options])
    assert spark.read.parquet(f"{scratch}/cells").count() == 6
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/chart").select("region_name", "series", "value").collect())) == [("Wales", "Major", 5), ("Wales", "Minor", 1)]
