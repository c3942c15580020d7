"""Deliveries into a stored warehouse against a full refresh over all counts; all rows are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from compare import normalise
from roadstar import schemas
from roadstar.plans import reports as R
from roadstar.plans.warehouse import Warehouse, build_warehouse
from roadstar.sources.readers import Sources
from roadstar.streaming import deliveries

CONDITIONS = ("Other", "Raining with high winds")


def count(date, hour, direction, category, road_type, n, authority="W01", point="1"):
    values = dict(count_date=date, hour=hour, direction_of_travel=direction, road_category=category, road_type=road_type)
    return values | dict(local_authoirty_ons_code=authority, count_point_id=point) | dict.fromkeys(schemas.MEASURES, n)


FIRST = [
    count("2006-04-02", "0", "N", "PA", "Major", "5"),
    count("2006-04-03", "8", "E", "PA", "Major", "7"),
    count("2006-05-03", "8", "E", "TM", None, "1"),
    count("2006-05-03", "8", None, "TM", "Minor", "1"),
]
DELIVERIES = [
    # A late count, the first of a new month, hour and direction, repeated rows, and rows that no fact holds.
    [count("2006-04-03", "8", "E", "PA", "Major", "2"), *[count("2019-01-01", "9", "NE", "PA", "Major", "3")] * 2, count("unknown", "9", "N", "PA", "Major", "3")],
    # A new road type of a known category, which multiplies counts of all months, and a new category.
    [count("2006-05-03", "8", "E", "PA", "Minor", "10"), count("2006-05-04", "0", "S", "MB", "Major", None)],
    # Nothing that the fact can hold.
    [count("2006-04-03", "8", "E", "PA", "Major", "2", authority="nowhere")],
    # A type unknown so far is NULL.
    [count("2019-01-01", "9", "NE", "PA", None, "4"), count("2006-04-02", "0", "N", "PA", "Major", "1")],
]


def sources_of(spark, rows) -> Sources:
    lines = [f"Region of W01 on {day:02}/04/2006 at 08:{day:02} the weather was reported: {CONDITIONS[day % 2]}" for day in range(1, 7)]
    return Sources(
        counts=spark.createDataFrame(rows, schemas.COUNTS_RAW),
        authorities=spark.createDataFrame([("1", "Cardiff", "W01", "R1"), ("4", "New Cardiff", "W01", "R1")], schemas.AUTHORITIES_RAW),
        regions=spark.createDataFrame([("1", "Wales", "R1")], schemas.REGIONS_RAW),
        weather=spark.createDataFrame([(line,) for line in lines], schemas.WEATHER_RAW),
    )


def fact_rows(spark, warehouse) -> list[tuple]:
    return normalise(R.fact_with_codes(warehouse.tables(spark)).collect())


def refreshed(spark, path: str, rows, fmt: str = "parquet", corrected: bool = False) -> Warehouse:
    warehouse = Warehouse(path, fmt, nearest_weather=corrected, fact_by_month=True)
    matches = ("category_type", "nearest") if corrected else ("category", "end_hour")
    build_warehouse(spark, sources_of(spark, rows), warehouse, *matches, partition_fact=True).collect()
    return warehouse


@pytest.mark.parametrize("corrected", [False, True])
def test_deliveries_end_with_the_fact_of_a_full_refresh(spark, scratch, corrected):
    warehouse = refreshed(spark, f"{scratch}/grown", FIRST, "orc", corrected)
    known = {tuple(x)[:2]: x["road_id"] for x in warehouse.tables(spark).road.collect()}
    arrived = list(FIRST)
    for number, rows in enumerate(DELIVERIES):
        batch = random.Random(number).sample(rows, len(rows))
        for _ in range(2):  # a batch that comes again after it was published changes nothing
            deliveries.apply_delivery(spark, spark.createDataFrame(batch, schemas.COUNTS_RAW), number, warehouse, "stream")
        arrived += rows
        if corrected and number < len(DELIVERIES) - 1:
            continue
        expected = refreshed(spark, f"{scratch}/whole{number}", arrived, corrected=corrected)
        assert fact_rows(spark, warehouse) == fact_rows(spark, expected)
        for table in ("dim_time", "counts_typed"):
            assert normalise(warehouse.read(spark, table).collect()) == normalise(expected.read(spark, table).collect())
        for report in (R.trucks_by_road_category, R.vehicles_by_direction):
            assert normalise(report(warehouse.tables(spark)).collect()) == normalise(report(expected.tables(spark)).collect())
    roads = {tuple(x)[:2]: x["road_id"] for x in warehouse.tables(spark).road.collect()}
    assert roads.items() >= known.items() and len(set(roads.values())) == len(roads)
    accounts = deliveries.delivery_accounts(spark, warehouse).collect()
    assert sum(x["rows"] for x in accounts) == sum(map(len, DELIVERIES))
    assert sum(x["rows"] for x in accounts if x["reason"]) == 2


def test_delivery_that_fails_half_way_is_applied_once(spark, scratch, monkeypatch):
    warehouse = refreshed(spark, f"{scratch}/grown", FIRST)
    before = fact_rows(spark, warehouse)
    batch = spark.createDataFrame(DELIVERIES[1], schemas.COUNTS_RAW)
    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "publish", lambda *_: (_ for _ in ()).throw(OSError("no space left")))
        with pytest.raises(OSError):
            deliveries.apply_delivery(spark, batch, 0, warehouse, "stream")
    assert fact_rows(spark, warehouse) == before
    deliveries.apply_delivery(spark, batch, 0, warehouse, "stream")
    assert fact_rows(spark, warehouse) == fact_rows(spark, refreshed(spark, f"{scratch}/whole", FIRST + DELIVERIES[1]))


def test_lateness_of_a_hand_worked_ledger(spark):
    rows = [
        (0, "2018-01", None, 10), (0, "2018-02", "no_direction", 4),
        (1, "2018-01", None, 3), (1, "2018-02", None, 5), (1, None, "no_hour_key", 1),
        (2, "2018-02", "no_direction", 2),
        (3, "2018-01", None, 1), (3, "2018-02", None, 2), (3, "2019-01", None, 7),
    ]
    accounts = spark.createDataFrame(rows, "n int, year_month string, reason string, rows long")
    found = sorted(map(tuple, deliveries.lateness(accounts, "n").collect()))
    assert found == [(0, 10, 0, 0, 0), (1, 8, 3, 1, 10), (2, 0, 0, 0, 0), (3, 10, 3, 2, 18)]


def test_readers_keep_the_tables_that_they_opened(spark, scratch):
    """A refresh from other inputs changes nothing for tables opened before it, and all for those opened later."""
    warehouse = refreshed(spark, f"{scratch}/wh", FIRST)
    opened = warehouse.tables(spark)
    fact, hours = opened.fact, opened.time.count()
    before = normalise(fact.collect())
    refreshed(spark, f"{scratch}/wh", FIRST[:1])
    assert normalise(fact.collect()) == before and opened.time.count() == hours
    assert opened.road.count() == 3 and warehouse.tables(spark).road.count() == 1


def test_a_dimension_is_built_from_its_own_inputs_alone(spark, scratch):
    from roadstar.plans.warehouse import Refresh

    refresh = Refresh(spark, sources_of(spark, FIRST), Warehouse(f"{scratch}/wh"))
    assert refresh.table("dim_regions").count() == 2
    assert os.listdir(f"{scratch}/wh") == ["dim_regions"]
    assert refresh.table("dim_road").count() == 3
    assert sorted(os.listdir(f"{scratch}/wh")) == ["counts_typed", "dim_regions", "dim_road"]


def test_a_delivery_adds_its_own_rows_and_full_months_are_merged(spark, scratch, monkeypatch):
    warehouse = refreshed(spark, f"{scratch}/grown", FIRST)
    first = warehouse.snapshot(spark).loads["fact", "2006-04"]
    late = [count("2006-04-03", "8", "E", "PA", "Major", "2")]
    monkeypatch.setattr(deliveries, "MERGE_LOADS", 3)
    for number, loads in enumerate((2, 3, 1, 2)):
        deliveries.apply_delivery(spark, spark.createDataFrame(late, schemas.COUNTS_RAW), number, warehouse, "stream")
        current = warehouse.snapshot(spark).loads["fact", "2006-04"]
        assert len(current) == loads and (loads == 1 or number > 1 or set(first) < set(current))
        if number == 0:
            (new,) = set(current) - set(first)
            assert warehouse.read_loads(spark, "fact", [new]).select("timestamp_id").distinct().collect() == [(200604038,)]
        expected = refreshed(spark, f"{scratch}/whole{number}", FIRST + late * (number + 1))
        assert fact_rows(spark, warehouse) == fact_rows(spark, expected)
