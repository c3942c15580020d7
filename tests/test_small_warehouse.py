"""A small warehouse worked out by hand: dimensions, fact and the three reports.

The regions, authorities, weather lines and counts are made up for the
test.  They cover an authority whose region is unknown, a junk weather
line, weather matched across authorities, midnight fan-out, a span that
ends before it starts, a road category seen with two road types, a NULL
pedal count and counts that the fact drops.
"""

from __future__ import annotations

import datetime as dt

import pytest

from roadstar import schemas
from roadstar.plans import reports as R
from roadstar.plans.warehouse import Refresh, Tables, Warehouse, build_warehouse
from roadstar.sources.readers import Sources

REGIONS = [("1", "Wales", "R1"), ("2", "London", "R2"), ("3", "Scotland", "R3")]
AUTHORITIES = [("1", "Cardiff", "W01", "R1"), ("2", "Camden", "E01", "R2"), ("3", "Orphan", "X01", "R9")]
WEATHER = [
    "Region of W01 on 01/04/2006 at 08:15 the weather was reported: Fine without high winds",
    "Region of W01 on 04/04/2006 at 09:30 the weather was reported: Raining without high winds",
    "Region of W01 on 10/04/2006 at 17:42 the weather was reported: Other",
    "Region of E01 on 02/04/2006 at 06:00 the weather was reported: Unknown",
    "Region of E01 on 03/04/2006 at 07:05 the weather was reported: Fine with high winds",
    "Region of X01 on 03/04/2006 at 07:10 the weather was reported: Other",
    "junk",
]
# authority, date, hour, direction, category, type, pedal, two-wheeled, cars, buses, lgvs, hgvs, motor
COUNTS = [
    ("W01", "2006-04-10", "17", "E", "PA", "Major", "1", "1", "10", "1", "2", "3", "17"),
    ("W01", "2006-04-10", "17", "E", "PA", "Major", "0", "0", "5", "0", "1", "1", "7"),
    ("E01", "2006-04-10", "17", "e", "TM", "Major", "2", "0", "20", "0", "0", "10", "30"),
    ("W01", "2006-04-02", "0", "N", "MB", "Minor", "0", "0", "4", "0", "0", "1", "5"),
    ("W01", "2006-04-04", "9", "S", "MCU", "Minor", "1", "0", "6", "0", "0", "2", "8"),
    ("E01", "2006-04-03", "7", "W", "MCU", "Major", None, "0", "3", "0", "0", "1", "4"),
    ("X01", "2006-04-03", "7", "N", "PA", "Major", "0", "0", "9", "0", "0", "0", "9"),
    ("W01", "2006-04-03", None, "N", "PA", "Major", "0", "0", "2", "0", "0", "0", "2"),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    counts_cols = (
        "local_authoirty_ons_code", "count_date", "hour", "direction_of_travel", "road_category", "road_type",
        "pedal_cycles", "two_wheeled_motor_vehicles", "cars_and_taxis", "buses_and_coaches", "lgvs", "all_hgvs",
        "all_motor_vehicles",
    )
    counts = [dict(zip(counts_cols, r), count_point_id=str(i)) for i, r in enumerate(COUNTS)]
    sources = Sources(
        counts=spark.createDataFrame(counts, schemas.COUNTS_RAW),
        authorities=spark.createDataFrame(AUTHORITIES, schemas.AUTHORITIES_RAW),
        regions=spark.createDataFrame(REGIONS, schemas.REGIONS_RAW),
        weather=spark.createDataFrame([(v,) for v in WEATHER], schemas.WEATHER_RAW),
    )
    wh = Warehouse(str(tmp_path_factory.mktemp("warehouse")))
    counts_by_table = {r["table_name"]: r["rows"] for r in build_warehouse(spark, sources, wh).collect()}
    return wh, wh.tables(spark), counts_by_table, sources


def test_dimensions(built):
    _, t, _, _ = built
    assert sorted(tuple(r) for r in t.regions.collect()) == [
        (1, 1, "Wales", "Cardiff", "W01"),
        (2, 2, "London", "Camden", "E01"),
    ]
    assert sorted(tuple(r) for r in t.road.collect()) == [
        ("MB", "Minor", 0), ("MCU", "Major", 1), ("MCU", "Minor", 2), ("PA", "Major", 3), ("TM", "Major", 4)
    ]
    assert sorted(tuple(r) for r in t.directions.collect()) == [("E", 1), ("N", 2), ("S", 3), ("W", 4), ("e", 5)]
    assert sorted((r[0] is None, r[0]) for r in t.time.select("timestamp_id").collect()) == [
        (False, 200604020), (False, 200604037), (False, 200604049), (False, 2006041017), (True, None)
    ]


def test_weather_spans(built):
    _, t, _, _ = built
    d = dt.datetime
    assert sorted(tuple(r) for r in t.weather.collect()) == [
        ("20060401081", "Fine without high winds", d(2006, 4, 1, 8, 15), d(2006, 4, 2)),
        ("20060402062", "Unknown", d(2006, 4, 2, 6, 0), d(2006, 4, 2)),
        ("20060403072", "Fine with high winds", d(2006, 4, 2), d(2006, 4, 3, 7, 5)),
        ("20060404091", "Raining without high winds", d(2006, 4, 2), d(2006, 4, 7)),
        ("20060410171", "Other", d(2006, 4, 7), d(2006, 4, 10, 17, 42)),
    ]


def test_fact(built):
    _, t, stored, _ = built
    got = sorted(
        (tuple(r) for r in t.fact.select(
            *schemas.FACT_KEYS, "sum_hgvs", "sum_all_motor_vehicles", "sum_all_vehicles"
        ).collect()),
        key=str,
    )
    expected = sorted(
        [
            (1, 3, "20060410171", 1, 2006041017, 4, 24, 25),
            (2, 4, "20060410171", 5, 2006041017, 10, 30, 32),
            (1, 0, "20060401081", 2, 200604020, 1, 5, 5),
            (1, 0, "20060402062", 2, 200604020, 1, 5, 5),
            (1, 1, None, 3, 200604049, 2, 8, 9),
            (1, 2, None, 3, 200604049, 2, 8, 9),
            (2, 1, "20060403072", 4, 200604037, 1, 4, None),
            (2, 2, "20060403072", 4, 200604037, 1, 4, None),
        ],
        key=str,
    )
    assert got == expected
    assert stored == {
        "dim_regions": 2, "dim_weather": 5, "dim_road": 5, "dim_directions": 5, "dim_time": 5, "fact": 8
    }


def test_reports(built):
    _, t, _, _ = built
    weather = {tuple(r)[:2]: tuple(r)[2:] for r in R.vehicles_by_weather(t).collect()}
    # Columns: fine_with, fine_without, no_value, other, raining_with, raining_without, snowing, unknown.
    assert weather == {
        ("2006-4", "Wales"): (0, 5, 0, 25, 0, 0, 0, 5),
        ("2006-4", "London"): (0, 0, 0, 32, 0, 0, 0, 0),
    }
    trucks = {tuple(r)[:2]: tuple(r)[2:] for r in R.trucks_by_road_category(t).collect()}
    assert trucks == {("2006-4", "Wales"): (2, 4, 4, 0, 0, 0), ("2006-4", "London"): (0, 2, 0, 0, 0, 10)}
    directions = {tuple(r)[:2]: dict(zip(R.DIRECTION_COLUMNS, tuple(r)[2:])) for r in R.vehicles_by_direction(t).collect()}
    assert directions[(0, "Wales")]["N"] == 10
    assert directions[(7, "London")]["W"] == 0
    assert directions[(9, "Wales")]["S"] == 18
    assert directions[(17, "Wales")]["E"] == 25
    assert directions[(17, "London")]["e_2"] == 32 and directions[(17, "London")]["E"] == 0


def test_reports_without_weather_need_no_row_per_span(spark, built, tmp_path):
    """The midnight count meets two spans: it counts twice, in one row, and the fact isn't written for it."""
    _, stored, _, sources = built
    t = Tables(Refresh(spark, sources, Warehouse(str(tmp_path), fact_by_month=True)).table)
    for report in (R.vehicles_by_direction_long, R.trucks_by_road_category_long, R.vehicle_mix_by_region_month):
        assert sorted(map(str, report(t).collect())) == sorted(map(str, report(stored).collect()))
    midnight = t.traffic.where("timestamp_id = 200604020").select("sum_hgvs", "sum_all_vehicles")
    assert [tuple(r) for r in midnight.collect()] == [(2, 10)]
    assert t.traffic.count() == 7 and not (tmp_path / "fact").exists()


def test_refresh_twice_gives_same_tables(spark, built):
    wh, t, _, sources = built
    before = {name: sorted(map(str, wh.read(spark, name).collect())) for name in ("dim_weather", "fact")}
    build_warehouse(spark, sources, wh).collect()
    after = {name: sorted(map(str, wh.read(spark, name).collect())) for name in ("dim_weather", "fact")}
    assert after == before


def test_month_label_is_unpadded_and_slices_keep_zero_columns(spark, built):
    wh = built[0]
    t = wh.tables(spark)
    report = R.vehicles_by_weather(t)
    assert R.month_slice(spark, report, "2006-04", "padded_month").count() == 0
    sliced = R.month_slice(spark, report, "2006-4", "unpadded_month")
    assert sliced.columns == ["particular_month", "region_name", *R.CONDITION_COLUMNS]
    assert sliced.count() == 2
    assert all(r["snowing_with_high_winds"] == 0 for r in sliced.collect())


def test_two_reports_in_one_hour_share_an_id_and_multiply_report_rows(spark, tmp_path):
    lines = [
        # Made-up reports: two in the same authority and hour, then a later one.
        "Region of W01 on 01/04/2006 at 08:15 the weather was reported: Fine without high winds",
        "Region of W01 on 01/04/2006 at 08:40 the weather was reported: Other",
        "Region of W01 on 03/04/2006 at 10:00 the weather was reported: Unknown",
    ]
    counts_cols = ("local_authoirty_ons_code", "count_date", "hour", "direction_of_travel", "road_category",
                   "road_type", "pedal_cycles", "all_motor_vehicles")
    counts = [dict(zip(counts_cols, ("W01", "2006-04-02", "0", "N", "PA", "Major", "1", "10")), count_point_id="1")]
    sources = Sources(
        counts=spark.createDataFrame(counts, schemas.COUNTS_RAW),
        authorities=spark.createDataFrame(AUTHORITIES, schemas.AUTHORITIES_RAW),
        regions=spark.createDataFrame(REGIONS, schemas.REGIONS_RAW),
        weather=spark.createDataFrame([(v,) for v in lines], schemas.WEATHER_RAW),
    )
    wh = Warehouse(str(tmp_path))
    build_warehouse(spark, sources, wh).collect()
    t = wh.tables(spark)
    d = dt.datetime
    assert sorted(tuple(r) for r in t.weather.collect()) == [
        ("20060401081", "Fine without high winds", d(2006, 4, 1, 8, 15), d(2006, 4, 1)),
        ("20060401081", "Other", d(2006, 4, 1), d(2006, 4, 2)),
        ("20060403101", "Unknown", d(2006, 4, 2), d(2006, 4, 3, 10, 0)),
    ]
    assert [(r["weather_id"], r["sum_all_vehicles"]) for r in t.fact.collect()] == [("20060401081", 11)]
    row = R.vehicles_by_weather(t).collect()[0].asDict()
    assert row["fine_without_high_winds"] == 11 and row["other"] == 11 and row["unknown"] == 0
