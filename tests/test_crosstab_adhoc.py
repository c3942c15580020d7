"""The ad hoc cross-tab against a plain DuckDB statement over the same star schema."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from compare import duckdb_rows, spark_rows
from roadstar import jobs
from roadstar.plans import reports as R
from roadstar.plans.duckdb_sql import CTES

TABLES = ("traffic_counts", "traffic_authorities", "traffic_regions", "weather_reports")


def _con(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_vans_by_year_region_and_road_type_in_the_morning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.parameterised_crosstab(spark, folder)
    types = [c for c in got.columns if c not in ("year", "region_name")]
    cells = ", ".join(
        f"CAST(coalesce(sum(CASE WHEN r.road_type IS NOT DISTINCT FROM {'NULL' if c == 'null' else repr(c)} "
        f"THEN f.sum_lgvs END), 0) AS BIGINT)"
        for c in types
    )
    sql = CTES + f"""
SELECT t.year, d.region_name, {cells}
FROM fact_traffic f JOIN dim_time t ON f.timestamp_id = t.timestamp_id
JOIN dim_regions d ON f.region_auth_id = d.region_auth_id
JOIN dim_road r ON f.road_id = r.road_id
JOIN dim_directions dd ON f.direction_id = dd.direction_id
WHERE t.hour BETWEEN 7 AND 9
GROUP BY t.year, d.region_name"""
    want_types = [r[0] for r in _con(folder).execute(
        CTES + "SELECT DISTINCT r.road_type FROM fact_traffic f JOIN dim_road r ON f.road_id = r.road_id "
        "ORDER BY r.road_type NULLS FIRST"
    ).fetchall()]
    assert types == ["null" if v is None else v for v in want_types]
    assert spark_rows(got) == duckdb_rows(_con(folder), sql)


def test_weather_pivot_multiplies_by_weather_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = jobs.tables(spark, folder)
    got = R.star_crosstab(
        t, "sum_all_vehicles", ["particular_month", "region_name"], "condition",
        values=list(R.CONDITIONS), names=list(R.CONDITION_COLUMNS),
    )
    # With 'No value' for a missing condition this is the vehicles-by-weather report.
    filled = R.star(t, with_weather=True).withColumn("condition", F.coalesce("condition", F.lit(R.NO_VALUE)))
    expect = R.X.crosstab(filled, R.MONTH_KEYS, "condition", R.CONDITIONS, "sum_all_vehicles", R.CONDITION_COLUMNS)
    assert spark_rows(got.where(F.col("no_value") == 0)) == spark_rows(expect.where(F.col("no_value") == 0))
    assert spark_rows(expect) == spark_rows(jobs.vehicles_by_weather(spark, folder))
