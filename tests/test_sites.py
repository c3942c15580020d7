"""Sites and repaired counts worked out by hand; all sites and counts are made up."""

from __future__ import annotations

import pytest

from roadstar import schemas
from roadstar.plans import sites
from roadstar.plans.warehouse import Warehouse, build_warehouse
from roadstar.sources.readers import Sources

COMPLETE = dict.fromkeys(schemas.AXLE_CLASSES, "1") | dict.fromkeys(schemas.MOTOR_CLASSES, "10") | {"all_hgvs": "6", "all_motor_vehicles": "46", "pedal_cycles": "0"}
PLACED = dict(count_point_id="1", count_date="2001-05-01", hour="8", local_authoirty_ons_code="W01", direction_of_travel="N", road_name="A1", road_category="PA", road_type="Major", link_length_km="2")


def raw(spark, *changes: dict):
    return spark.createDataFrame([PLACED | COMPLETE | change for change in changes], schemas.COUNTS_FILE)


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([(1, 1, "Wales", "Cardiff", "W01"), (2, 2, "London", "Camden", "E01")], schemas.DIM_REGIONS)


def test_site_attributes_are_settled_one_by_one(spark, regions):
    counts = raw(
        spark,
        {"road_name": "B2", "link_length_km": "10"}, {"road_name": "A1", "link_length_km": " 9.0 ", "local_authoirty_ons_code": "?"},
        {"road_name": None, "link_length_km": "0", "local_authoirty_ons_code": "?", "count_date": "2003-01-01", "road_type": "Minor"},
        {"count_point_id": "01", "road_name": None, "road_category": None, "local_authoirty_ons_code": None, "count_date": "unknown", "link_length_km": "x"},
    )
    found = {row[0]: tuple(map(str, row[1:])) for row in sites.dim_sites(counts, regions).collect()}
    assert found == {
        "1": ("A1", "PA", "Major", "9.0", "W01", "2001-05-01", "2003-01-01"),
        "01": ("None", "None", "Major", "None", "None", "None", "None"),
    }


def test_counts_are_repaired_from_sites_and_sums(spark, regions):
    axle, huge = schemas.AXLE_CLASSES[0], str(2**63 - 1)
    changes = [
        ({}, {}),
        ({"local_authoirty_ons_code": "w01", "road_type": None}, {"local_authority_ons_code": "W01", "road_type": "Major"}),
        ({axle: "n/a"}, {axle: 1}),
        ({axle: "999"}, {axle: 1}),
        ({axle: None, "all_hgvs": None}, {axle: 1, "all_hgvs": 6}),  # the motor total gives the trucks, and these the axle class
        ({"lgvs": None, "cars_and_taxis": None}, {}),
        ({"all_motor_vehicles": None, "lgvs": huge}, {}),
        ({"lgvs": None, "all_motor_vehicles": "30"}, {}),  # the others make up more than the total
    ]
    counts = raw(spark, *({"direction_of_travel": str(n)} | change for n, (change, _) in enumerate(changes)))
    found = sites.counts_repaired(counts, regions, sites.dim_sites(counts, regions)).collect()
    assert len(found) == len(changes)
    for row in found:
        expected = changes[int(row["direction_of_travel"])][1]
        assert (row["repaired"], {name: row[name] for name in expected}) == (sorted(expected), expected)


def test_refresh_from_repaired_counts(spark, scratch):
    authorities = spark.createDataFrame([("1", "Cardiff", "W01", "R1")], schemas.AUTHORITIES_RAW)
    places = spark.createDataFrame([("1", "Wales", "R1")], schemas.REGIONS_RAW)
    lines = spark.createDataFrame([("no report",)], schemas.WEATHER_RAW)
    counts = raw(spark, {}, {"local_authoirty_ons_code": None, "hour": "9"}, {"road_category": None, "hour": "10"})
    trucks = {}
    for repair in (False, True):
        warehouse = Warehouse(f"{scratch}/{repair}")
        build_warehouse(spark, Sources(counts, authorities, places, lines), warehouse, repair=repair)
        trucks[repair] = warehouse.tables(spark).fact.agg({"sum_hgvs": "sum"}).first()[0]
    assert trucks == {False: 6, True: 18}
    assert warehouse.tables(spark).sites.count() == 1
