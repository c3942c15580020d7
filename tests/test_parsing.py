"""Typing of raw count fields and parsing of weather sentences, edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.sources.readers import counts_typed, weather_observations


def _counts(spark, rows):
    base = {c: None for c in schemas.COUNTS_COLUMNS}
    data = [{**base, "count_point_id": str(i), **r} for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.COUNTS_RAW)


def test_dates_hours_and_keys(spark):
    raw = _counts(
        spark,
        [
            {"count_date": "2006-04-03", "hour": "7"},
            {"count_date": "2006-04-03 00:00:00", "hour": "07"},
            {"count_date": "2006-04-03", "hour": "17"},
            {"count_date": "2009-02-31", "hour": "8"},
            {"count_date": "unknown", "hour": "8"},
            {"count_date": "2006-04-03", "hour": "24"},
            {"count_date": "2006-04-03", "hour": None},
            {"count_date": "2006-04-03", "hour": " 5 "},
        ],
    )
    got = {
        r["count_point_id"]: r
        for r in counts_typed(raw).select("count_point_id", "count_date", "hour", "timestamp_id", "event_time").collect()
    }
    assert got["0"]["timestamp_id"] == 200604037
    assert got["0"]["event_time"] == dt.datetime(2006, 4, 3, 7)
    assert got["1"]["timestamp_id"] == 200604037 and got["1"]["hour"] == 7
    assert got["2"]["timestamp_id"] == 2006040317
    assert got["3"]["count_date"] is None and got["3"]["timestamp_id"] is None
    assert got["4"]["count_date"] is None
    assert got["5"]["timestamp_id"] == 2006040324 and got["5"]["event_time"] is None
    assert got["6"]["timestamp_id"] is None and got["6"]["event_time"] is None
    assert got["7"]["hour"] == 5


def test_measures(spark):
    values = [" 42 ", "n/a", "-", "x", "NaN", "?", "null", "", "   ", "12.5", "-3", "+4", "5000000000", "99999999999999999999"]
    raw = _counts(spark, [{"pedal_cycles": v} for v in values])
    got = [r[0] for r in counts_typed(raw).orderBy(F.col("count_point_id").cast("int")).select("pedal_cycles").collect()]
    assert got == [42, None, None, None, None, None, None, None, None, None, -3, 4, 5000000000, None]


def test_repeats_and_extra_columns_kept(spark):
    raw = _counts(spark, [{"count_date": "2006-04-03", "hour": "7"}] * 2).withColumn("road_name", F.lit("A1"))
    assert counts_typed(raw.select(*reversed(raw.columns))).count() == 2


def test_weather_sentences(spark):
    lines = [
        "Region of W01 on 01/04/2006 at 08:15 the weather was reported: Fine without high winds",
        "Region of W01 on 01/04/2006 at 08:15 the weather was reported: Ice on road",
        "Region of W01 on 31/02/2009 at 08:15 the weather was reported: Other",
        "Region of W01 on 01/04/2006 at 8:15 the weather was reported: Other",
        "Region of W01 on 01/04/2006 at 24:00 the weather was reported: Other",
        "Region of W01 on 01/04/2006 at 08:15 the weather was reported: ",
        "Region of W01 on 12/02/2005",
        "",
        "#### feed interrupted at station 270 ####",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = weather_observations(df).collect()
    assert rows[0]["local_authority_ons_code"] == "W01"
    assert rows[0]["obs_time"] == dt.datetime(2006, 4, 1, 8, 15)
    assert rows[0]["hour_key"] == "2006040108"
    # A condition containing " on" stretches the authority code to it.
    assert rows[1]["local_authority_ons_code"].startswith("W01 on 01/04/2006")
    assert rows[1]["condition"] == "Ice on road"
    assert rows[2]["obs_date"] is None and rows[2]["hour_key"] is None
    assert rows[3]["obs_time"] is None and rows[3]["hour_key"] == "200604018:"
    assert rows[4]["obs_time"] is None and rows[4]["hour_key"] == "2006040124"
    assert rows[5]["condition"] is None
    assert rows[6]["time_text"] is None and rows[6]["condition"] is None
    assert rows[7]["local_authority_ons_code"] is None
    assert rows[8]["local_authority_ons_code"] is None and rows[8]["time_text"] is None
