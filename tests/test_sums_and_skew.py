"""Sums beyond 64 bits, and counts of one crowded midnight, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions.sums import LARGEST, SMALLEST, plus, times, total
from roadstar.plans import facts

LIMITS = (SMALLEST, LARGEST)


def capped(n: int) -> int:
    return max(SMALLEST, min(LARGEST, n))


def test_totals_match_exact_sums(spark):
    r = random.Random(2)
    numbers = [0, 1, -1, 2**32, -(2**32), 2**31 - 1, *LIMITS, 9 * 10**18, -9 * 10**18]
    rows = [(n, r.choice(numbers + [None])) for n in range(60) for _ in range(r.randrange(1, 7))]
    df = spark.createDataFrame(rows + [(99, None)], "k int, v long").repartition(5)
    exact = {k: [v for x, v in rows if x == k and v is not None] for k, _ in rows}
    expected = {k: capped(sum(v)) if v else None for k, v in exact.items()} | {99: None}
    assert {x[0]: x[1] for x in df.groupBy("k").agg(total("v")).collect()} == expected


def test_plus_and_times_stop_at_the_limits(spark):
    rows = [(a, b) for a in (*LIMITS, 5, None) for b in (*LIMITS, 3, None)]
    df = spark.createDataFrame(rows, "a long, b long").select("a", "b", plus("a", "b"), times("a", F.lit(3)))
    for a, b, added, tripled in df.collect():
        assert added == (None if a is None or b is None else capped(a + b))
        assert tripled == (None if a is None else capped(3 * a))


@pytest.mark.parametrize("block_rows", [1, 50, 10**6])
def test_crowded_midnight_is_split_and_complete(spark, block_rows):
    """One midnight has a third of all counts and most spans; every count still meets each of its spans once."""
    midnight, noon = dt.datetime(2006, 4, 2), dt.datetime(2006, 4, 2, 12)
    times_of = [midnight if n % 3 == 0 else dt.datetime(2006, 4, 3 + n % 20, n % 24) for n in range(900)] + [noon, None]
    groups = [(n, 0, 0, 1, at) for n, at in enumerate(times_of)]
    spans = [(f"id{n}", midnight) for n in range(200)] + [("id0", midnight), ("noon", noon), ("other", dt.datetime(2006, 5, 1)), ("none", None)]
    columns = "region_auth_id int, road_id int, direction_id int, timestamp_id long, event_time timestamp_ntz"
    ends = Counter((at, name) for name, at in spans)
    expected = Counter()
    for n, *_, at in groups:
        expected.update([(n, name, copies) for (end, name), copies in ends.items() if end == at and at] or [(n, None, 1)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        weather = spark.createDataFrame(spans, "weather_id string, to_date timestamp_ntz")
        matched = facts._weather_end_hour(spark.createDataFrame(groups, columns), weather, block_rows)
        rows = matched.select("region_auth_id", "weather_id", "_m", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert Counter(tuple(x)[:3] for x in rows) == expected
    if block_rows == 50:
        sizes = sorted(Counter(x[3] for x in rows).values())
        assert len(sizes) > 8 and sizes[-1] < 5 * sizes[len(sizes) // 2]


def test_fact_with_sums_beyond_64_bits(spark):
    row = {"local_authority_ons_code": "W01", "timestamp_id": 200604038, "event_time": dt.datetime(2006, 4, 3, 8), "direction_of_travel": "N", "road_category": "PA"}
    counts = spark.createDataFrame([row | dict.fromkeys(schemas.MEASURES, 9 * 10**18)] * 2, schemas.COUNTS_TYPED)
    regions = spark.createDataFrame([(1, 1, "Wales", "Cardiff", "W01")], schemas.DIM_REGIONS)
    roads = spark.createDataFrame([("PA", "Major", 0)], schemas.DIM_ROAD)
    directions = spark.createDataFrame([("N", 1)], schemas.DIM_DIRECTIONS)
    fact = facts.fact_traffic(counts, regions, roads, spark.createDataFrame([], schemas.DIM_WEATHER), directions)
    assert [tuple(x)[5:] for x in fact.collect()] == [(LARGEST,) * 8]


def test_counts_are_dealt_out_before_they_are_summed(spark, capsys):
    """Sums begun before the shuffle would hold nearly every count of a large file in one task's memory."""
    facts.accepted_count_groups(spark.createDataFrame([], schemas.COUNTS_TYPED), by_road_type=True).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_only_counts_of_hours_with_span_ends_meet_the_spans(spark):
    hours = [dt.datetime(2006, 4, 2), dt.datetime(2006, 4, 2, 9), dt.datetime(2006, 4, 3), None]
    counts = spark.createDataFrame([(n, at) for n, at in enumerate(hours)], "n int, event_time timestamp_ntz")
    weather = spark.createDataFrame([(dt.datetime(2006, 4, 2),), (dt.datetime(2006, 4, 2, 0, 30),), (None,)], "to_date timestamp_ntz")
    ending, others = facts._by_span_ends(counts, weather)
    assert [x["n"] for x in ending.collect()] == [0] and sorted(x["n"] for x in others.collect()) == [1, 2, 3]
