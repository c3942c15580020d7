"""DuckDB SQL stating what the site comparisons and the answered requests return, over the raw tables."""

from __future__ import annotations

from roadstar.plans.duckdb_sql import (
    CONDITION_NAMES,
    CONDITIONS,
    CTES,
    MEASURES,
    DIRECTION_NAMES,
    ROAD_CATEGORIES,
    ROAD_TYPES,
    TRUCKS_BY_ROAD_CATEGORY,
    VEHICLES_BY_DIRECTION,
    VEHICLES_BY_WEATHER,
    cells,
)

DISTINCT_CTES = CTES.replace("FROM traffic_counts", "FROM (SELECT DISTINCT * FROM traffic_counts)")
SITE_HOUR = "region_name, region_auth_id, count_point_id, direction_of_travel, hour"

WEATHER_EFFECT = f"""{DISTINCT_CTES},
placed AS (
  SELECT a.*, w.condition FROM accepted a
  JOIN nearest_choice n ON n.region_auth_id = a.region_auth_id AND n.event_time = a.event_time
  JOIN dim_weather_nearest w ON w.weather_id = n.weather_id AND w.region_auth_id = a.region_auth_id
  WHERE w.condition IS NOT NULL AND a.all_motor_vehicles IS NOT NULL
), usual AS (
  SELECT {SITE_HOUR}, avg(all_motor_vehicles) AS usual FROM placed GROUP BY ALL HAVING count(DISTINCT condition) > 1
)
SELECT region_name, condition, count(*) AS counts, CAST(sum(all_motor_vehicles) AS BIGINT) AS observed, sum(usual) AS expected,
  CASE WHEN sum(usual) <> 0 THEN sum(all_motor_vehicles) / sum(usual) END AS effect
FROM placed JOIN usual USING ({SITE_HOUR}) GROUP BY region_name, condition"""

GROWTH_AT_SAME_SITES = f"""{DISTINCT_CTES},
yearly AS (
  SELECT {SITE_HOUR}, CAST(year(count_date) AS INTEGER) AS year, avg(all_motor_vehicles) AS v
  FROM accepted WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL
)
SELECT region_name, y.year, count(*) AS site_hours, sum(y.v) AS vehicles, sum(b.v) AS vehicles_before,
  CASE WHEN sum(b.v) <> 0 THEN sum(y.v) / sum(b.v) END AS growth
FROM yearly y JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) b USING ({SITE_HOUR}, year) GROUP BY region_name, y.year"""

ROAD_TRAFFIC = f"""{DISTINCT_CTES.replace("SELECT count_point_id,", "SELECT road_name, trim(link_length_km) AS km, count_point_id,", 1)},
links AS (
  SELECT region_name, region_auth_id, count_point_id, road_name, CAST(km AS DOUBLE) AS km, count_date, sum(all_motor_vehicles) AS day
  FROM counts_typed JOIN dim_regions USING (local_authority_ons_code)
  WHERE count_date IS NOT NULL AND all_motor_vehicles IS NOT NULL AND regexp_full_match(km, '[0-9]+([.][0-9]+)?') AND TRY_CAST(km AS DOUBLE) > 0
  GROUP BY ALL
), flows AS (
  SELECT region_name, region_auth_id, count_point_id, road_name, km, CAST(year(count_date) AS INTEGER) AS year, avg(day) AS flow FROM links GROUP BY ALL
)
SELECT region_name, road_name, year, count(*) AS links, sum(km) AS link_km, sum(flow * km) AS vehicle_km, sum(flow * km) / sum(km) AS mean_flow
FROM flows GROUP BY ALL"""


def _answers(report: str, choice: str, period: str, region: str, body: str, names) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{report}' AS report, '{choice}' AS choice, {period} AS period, {region} AS region_name, '{name}' AS series, "{name}" AS value FROM ({body})"""
        for name in names
    )


REQUESTED_REPORTS = CTES + " UNION ALL ".join(
    [
        _answers("vehicles_by_weather", "2013-7", "particular_month", "region_name", f"SELECT * FROM ({VEHICLES_BY_WEATHER}) WHERE particular_month = '2013-7'", CONDITION_NAMES),
        _answers("trucks_by_road_category", "2013-7", "particular_month", "region_name", f"SELECT * FROM ({TRUCKS_BY_ROAD_CATEGORY}) WHERE particular_month = '2013-7'", ROAD_CATEGORIES),
        _answers("vehicles_by_direction", "8", "CAST(hour AS VARCHAR)", "region_name", f"SELECT * FROM ({VEHICLES_BY_DIRECTION}) WHERE hour = 8", DIRECTION_NAMES),
        _answers(
            "motor_trend_by_weather_monthly", "Southdown Vale", "year || '-' || month", "'Southdown Vale'",
            f"SELECT year, month, {cells('condition', CONDITIONS, CONDITION_NAMES, 'sum_all_motor_vehicles')} FROM weather_star WHERE region_name = 'Southdown Vale' GROUP BY year, month",
            CONDITION_NAMES,
        ),
        _answers(
            "truck_trend_by_road_type_daily", "Ynys Môrwen", "CAST(make_date(year, month, day) AS VARCHAR)", "'Ynys Môrwen'",
            f"SELECT year, month, day, {cells('road_type', ROAD_TYPES, ROAD_TYPES, 'sum_hgvs')} FROM road_star WHERE region_name = 'Ynys Môrwen' GROUP BY year, month, day",
            ROAD_TYPES,
        ),
    ]
)

AXLES = (
    "hgvs_2_rigid_axle",
    "hgvs_3_rigid_axle",
    "hgvs_4_or_more_rigid_axle",
    "hgvs_3_or_4_articulated_axle",
    "hgvs_5_articulated_axle",
    "hgvs_6_articulated_axle",
)
MOTORS = MEASURES[1:6]
INTEGER = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS BIGINT) END AS {0}"
SITE_VALUES = ("road_name", "road_category", "road_type", "link_length_km", "code")


def _most_frequent(name: str) -> str:
    return f"""{name}_of_site AS (
  SELECT count_point_id, {name} FROM sited WHERE {name} IS NOT NULL GROUP BY count_point_id, {name}
  QUALIFY row_number() OVER (PARTITION BY count_point_id ORDER BY count(*) DESC, {name}) = 1
)"""


SITE_CTES = f"""{CTES.replace("SELECT count_point_id,", f"SELECT road_name, trim(link_length_km) AS km, {', '.join(map(INTEGER.format, AXLES))}, count_point_id,", 1)},
sited AS (
  SELECT *, CASE WHEN regexp_full_match(km, '[0-9]+([.][0-9]+)?') AND TRY_CAST(km AS DOUBLE) > 0 THEN TRY_CAST(km AS DOUBLE) END AS link_length_km,
    CASE WHEN local_authority_ons_code IN (SELECT local_authority_ons_code FROM dim_regions WHERE local_authority_ons_code IS NOT NULL)
      THEN local_authority_ons_code END AS code
  FROM counts_typed
), {", ".join(map(_most_frequent, SITE_VALUES))},
dim_sites AS (
  SELECT count_point_id, road_name, road_category, road_type, link_length_km, code AS local_authority_ons_code, first_date, last_date
  FROM (SELECT count_point_id, min(count_date) AS first_date, max(count_date) AS last_date FROM counts_typed GROUP BY count_point_id)
  {" ".join(f"LEFT JOIN {name}_of_site USING (count_point_id)" for name in SITE_VALUES)}
)"""

DIM_SITES = f"{SITE_CTES} SELECT * FROM dim_sites"


def _mended(source: str, total: str, parts) -> str:
    """Rows of ``source`` where the one lost number of a sum has the value that makes it hold."""
    lost = {name: f"({name} IS NULL OR coalesce({name} > {total}, false))" for name in parts} | {total: f"({total} IS NULL)"}
    number = " + ".join(f"CAST({x} AS INTEGER)" for x in lost.values())

    def value(name: str) -> str:
        others = " + ".join(f"CAST({part} AS HUGEINT)" for part in parts if part != name)
        wanted = others if name == total else f"CAST({total} AS HUGEINT) - ({others})"
        return f"CASE WHEN {number} = 1 AND {lost[name]} AND {wanted} BETWEEN 0 AND 9223372036854775807 THEN CAST({wanted} AS BIGINT) ELSE {name} END AS {name}"

    return f"SELECT * REPLACE ({', '.join(map(value, lost))}) FROM {source}"


_CHANGING = sorted(("local_authority_ons_code", "road_category", "road_type", *AXLES, *MOTORS, "all_motor_vehicles"))
COUNTS_REPAIRED = f"""{SITE_CTES},
completed AS (
  SELECT c.* REPLACE (
      coalesce(c.code, s.local_authority_ons_code, c.local_authority_ons_code) AS local_authority_ons_code,
      coalesce(c.road_category, s.road_category) AS road_category, coalesce(c.road_type, s.road_type) AS road_type),
    {", ".join(f"c.{name} AS typed_{name}" for name in _CHANGING)}
  FROM sited c JOIN dim_sites s ON c.count_point_id = s.count_point_id
), trucks AS ({_mended("completed", "all_hgvs", AXLES)}), motors AS ({_mended("trucks", "all_motor_vehicles", MOTORS)}),
mended AS ({_mended("motors", "all_hgvs", AXLES)})
SELECT count_point_id, local_authority_ons_code, count_date, hour, timestamp_id, event_time, direction_of_travel, road_category, road_type,
  {", ".join((*MEASURES[:5], *AXLES, *MEASURES[5:]))},
  list_filter([{", ".join(f"CASE WHEN {name} IS DISTINCT FROM typed_{name} THEN '{name}' END" for name in _CHANGING)}], lambda x: x IS NOT NULL) AS repaired
FROM mended"""

QUERIES = {
    "dim_sites": DIM_SITES,
    "counts_repaired": COUNTS_REPAIRED,
    "requested_reports": REQUESTED_REPORTS,
    "weather_effect_on_traffic": WEATHER_EFFECT,
    "traffic_growth_same_sites": GROWTH_AT_SAME_SITES,
    "road_traffic_by_year": ROAD_TRAFFIC,
}
