"""DuckDB SQL stating what each query returns, over the four raw tables.

The tables are expected as views named ``traffic_counts``,
``traffic_authorities``, ``traffic_regions`` and ``weather_reports``.  The
statements are written row by row and as plainly as possible (the fact
joins every weather row, the nearest match compares every observation of
the authority), independently of the Spark plans, so they serve as a test
of them.  Every statement shares one chain of common table expressions;
DuckDB evaluates only the ones a statement uses.
"""

from __future__ import annotations

from roadstar.operators.crosstab import case_suffixed_names, snake_name

MEASURES = (
    "pedal_cycles",
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "all_hgvs",
    "all_motor_vehicles",
)
FACT_OF = {m: ("sum_hgvs" if m == "all_hgvs" else f"sum_{m}") for m in MEASURES}
FACT_MEASURES = [FACT_OF[m] for m in MEASURES] + ["sum_all_vehicles"]

CONDITIONS = (
    "Fine with high winds",
    "Fine without high winds",
    "No value",
    "Other",
    "Raining with high winds",
    "Raining without high winds",
    "Snowing with high winds",
    "Unknown",
)
ROAD_CATEGORIES = ("MB", "MCU", "PA", "PM", "TA", "TM")
DIRECTIONS = ("C", "E", "J", "N", "S", "W", "e", "n", "s", "w")
ROAD_TYPES = ("Major", "Minor")


def _measure(m: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({m}), '[+-]?[0-9]+') THEN TRY_CAST(trim({m}) AS BIGINT) END AS {m}"


def _fact_sums(source: str, road_join: str, weather_join: str) -> str:
    sums = ",\n    ".join(f"CAST(sum({m}) AS BIGINT) AS {FACT_OF[m]}" for m in MEASURES)
    return f"""
  SELECT d.region_auth_id, r.road_id, {weather_join.split('|')[0]} AS weather_id, dd.direction_id, c.timestamp_id,
    {sums},
    CAST(sum(all_motor_vehicles) + sum(pedal_cycles) AS BIGINT) AS sum_all_vehicles
  FROM {source} c
  JOIN dim_regions d ON c.local_authority_ons_code = d.local_authority_ons_code
  JOIN dim_road r ON {road_join}
  {weather_join.split('|')[1]}
  JOIN dim_directions dd ON c.direction_of_travel = dd.direction_of_travel
  JOIN dim_time t ON c.timestamp_id = t.timestamp_id
  GROUP BY ALL"""


ROAD_BY_CATEGORY = "c.road_category = r.road_category"
ROAD_BY_CATEGORY_TYPE = "c.road_category = r.road_category AND c.road_type IS NOT DISTINCT FROM r.road_type"
WEATHER_END_HOUR = (
    "w.weather_id|LEFT JOIN dim_weather w ON CAST(w.to_date AS DATE) = CAST(c.event_time AS DATE)"
    " AND hour(w.to_date) = hour(c.event_time)"
)
WEATHER_NEAREST = (
    "nw.weather_id|LEFT JOIN nearest_choice nw ON nw.region_auth_id = d.region_auth_id"
    " AND nw.event_time = c.event_time"
)

CTES = f"""
WITH counts_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(count_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
      THEN TRY_CAST(substr(count_date, 1, 10) AS DATE) END AS cd,
    CASE WHEN regexp_full_match(trim(hour), '[0-9]+') THEN TRY_CAST(trim(hour) AS INTEGER) END AS hr
  FROM traffic_counts
),
counts_typed AS (
  SELECT count_point_id,
    local_authoirty_ons_code AS local_authority_ons_code,
    cd AS count_date,
    hr AS hour,
    TRY_CAST(strftime(cd, '%Y%m%d') || CAST(hr AS VARCHAR) AS BIGINT) AS timestamp_id,
    CASE WHEN hr <= 23 THEN CAST(cd AS TIMESTAMP) + to_hours(hr) END AS event_time,
    direction_of_travel, road_category, road_type,
    {", ".join(_measure(m) for m in MEASURES)}
  FROM counts_parsed
),
weather_parsed AS (
  SELECT nullif(regexp_extract(value, '(?s)of (.*) on', 1), '') AS local_authority_ons_code,
    nullif(regexp_extract(value, '(?s) on (.*) at', 1), '') AS date_text,
    nullif(regexp_extract(value, '(?s)at (.*) the', 1), '') AS time_text,
    nullif(regexp_extract(value, '(?s)reported: (.*)', 1), '') AS condition
  FROM weather_reports
),
weather_dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS obs_date
  FROM weather_parsed
),
weather_observations AS (
  SELECT local_authority_ons_code, obs_date, time_text, condition,
    strftime(obs_date, '%Y%m%d') || substr(time_text, 1, 2) AS hour_key,
    CASE WHEN regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9]')
      THEN CAST(obs_date AS TIMESTAMP) + to_hours(CAST(substr(time_text, 1, 2) AS INTEGER))
        + to_minutes(CAST(substr(time_text, 4, 2) AS INTEGER)) END AS obs_time
  FROM weather_dated
),
dim_regions AS (
  SELECT TRY_CAST(trim(CAST(a.local_authority_id AS VARCHAR)) AS INTEGER) AS region_auth_id,
    TRY_CAST(trim(CAST(r.region_id AS VARCHAR)) AS INTEGER) AS region_id,
    r.region_name, a.local_authority_name, a.local_authority_ons_code
  FROM traffic_authorities a JOIN traffic_regions r ON a.region_ons_code = r.region_ons_code
),
dim_road AS (
  SELECT road_category, road_type,
    CAST(row_number() OVER (ORDER BY road_category NULLS FIRST, road_type NULLS FIRST) - 1 AS INTEGER) AS road_id
  FROM (SELECT DISTINCT road_category, road_type FROM counts_typed)
),
dim_directions AS (
  SELECT direction_of_travel,
    CAST(row_number() OVER (ORDER BY direction_of_travel NULLS FIRST) AS INTEGER) AS direction_id
  FROM (SELECT DISTINCT direction_of_travel FROM counts_typed)
),
dim_time AS (
  SELECT DISTINCT timestamp_id,
    CASE WHEN timestamp_id IS NOT NULL THEN CAST(year(count_date) AS INTEGER) END AS year,
    CASE WHEN timestamp_id IS NOT NULL THEN CAST(month(count_date) AS INTEGER) END AS month,
    CASE WHEN timestamp_id IS NOT NULL THEN CAST(day(count_date) AS INTEGER) END AS day,
    CASE WHEN timestamp_id IS NOT NULL THEN hour END AS hour
  FROM counts_typed
),
weather_known AS (
  SELECT o.*, d.region_auth_id, d.region_name
  FROM weather_observations o JOIN dim_regions d ON o.local_authority_ons_code = d.local_authority_ons_code
),
weather_linked AS (
  SELECT *, lag(obs_time) OVER w AS prev, lead(obs_time) OVER w AS next
  FROM weather_known
  WINDOW w AS (PARTITION BY region_auth_id ORDER BY hour_key NULLS FIRST, obs_time NULLS FIRST, condition NULLS FIRST)
),
dim_weather AS (
  SELECT hour_key || CAST(region_auth_id AS VARCHAR) AS weather_id, condition,
    CASE WHEN prev IS NULL OR obs_time IS NULL THEN obs_time
      ELSE CAST(CAST(prev AS DATE) + CAST(trunc(date_diff('day', CAST(prev AS DATE), CAST(obs_time AS DATE)) / 2) AS INTEGER) AS TIMESTAMP)
    END AS from_date,
    CASE WHEN next IS NULL OR obs_time IS NULL THEN obs_time
      ELSE CAST(CAST(obs_time AS DATE) + CAST(trunc(date_diff('day', CAST(obs_time AS DATE), CAST(next AS DATE)) / 2) AS INTEGER) AS TIMESTAMP)
    END AS to_date
  FROM weather_linked
),
fact_traffic AS ({_fact_sums("counts_typed", ROAD_BY_CATEGORY, WEATHER_END_HOUR)}
),
weather_id_rows AS (
  SELECT hour_key || CAST(region_auth_id AS VARCHAR) AS weather_id, region_auth_id, condition, obs_time
  FROM weather_known WHERE hour_key IS NOT NULL
),
nearest_ranked AS (
  SELECT weather_id, region_auth_id, condition,
    row_number() OVER (PARTITION BY weather_id, region_auth_id ORDER BY count(*) DESC, condition) AS rn
  FROM weather_id_rows WHERE condition IS NOT NULL GROUP BY weather_id, region_auth_id, condition
),
dim_weather_nearest AS (
  SELECT k.weather_id, k.region_auth_id, n.condition, k.obs_time
  FROM (SELECT weather_id, region_auth_id, min(obs_time) AS obs_time FROM weather_id_rows GROUP BY ALL) k
  LEFT JOIN nearest_ranked n ON n.weather_id = k.weather_id AND n.region_auth_id = k.region_auth_id AND n.rn = 1
),
accepted AS (
  SELECT c.*, d.region_auth_id, d.region_name
  FROM counts_typed c JOIN dim_regions d ON c.local_authority_ons_code = d.local_authority_ons_code
  WHERE c.timestamp_id IS NOT NULL AND c.road_category IS NOT NULL AND c.direction_of_travel IS NOT NULL
),
nearest_choice AS (
  SELECT region_auth_id, event_time, weather_id FROM (
    SELECT k.region_auth_id, k.event_time, n.weather_id,
      row_number() OVER (PARTITION BY k.region_auth_id, k.event_time
        ORDER BY abs(epoch(k.event_time) - epoch(n.obs_time)), n.obs_time, n.weather_id) AS rn
    FROM (SELECT DISTINCT region_auth_id, event_time FROM accepted WHERE event_time IS NOT NULL) k
    JOIN dim_weather_nearest n ON n.region_auth_id = k.region_auth_id AND n.obs_time IS NOT NULL
  ) WHERE rn = 1
),
fact_traffic_road_matched AS ({_fact_sums("counts_typed", ROAD_BY_CATEGORY_TYPE, WEATHER_END_HOUR)}
),
fact_traffic_nearest_weather AS ({_fact_sums("counts_typed", ROAD_BY_CATEGORY, WEATHER_NEAREST)}
),
fact_traffic_corrected AS ({_fact_sums("counts_typed", ROAD_BY_CATEGORY_TYPE, WEATHER_NEAREST)}
),
time_labelled AS (
  SELECT *, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS particular_month FROM dim_time
),
weather_star AS (
  SELECT t.particular_month, t.year, t.month, t.day,
    coalesce(d.region_name, 'No value') AS region_name, coalesce(w.condition, 'No value') AS condition,
    f.sum_all_vehicles, f.sum_all_motor_vehicles
  FROM fact_traffic f JOIN time_labelled t ON f.timestamp_id = t.timestamp_id
  JOIN dim_weather w ON f.weather_id = w.weather_id
  JOIN dim_regions d ON f.region_auth_id = d.region_auth_id
),
weather_star_corrected AS (
  SELECT t.particular_month, coalesce(d.region_name, 'No value') AS region_name,
    coalesce(w.condition, 'No value') AS condition, f.sum_all_vehicles
  FROM fact_traffic_corrected f JOIN time_labelled t ON f.timestamp_id = t.timestamp_id
  JOIN dim_weather_nearest w ON f.weather_id = w.weather_id AND f.region_auth_id = w.region_auth_id
  JOIN dim_regions d ON f.region_auth_id = d.region_auth_id
),
road_star AS (
  SELECT t.particular_month, t.year, t.month, t.day, d.region_name, r.road_category, r.road_type, f.sum_hgvs
  FROM fact_traffic f JOIN time_labelled t ON f.timestamp_id = t.timestamp_id
  JOIN dim_road r ON f.road_id = r.road_id
  JOIN dim_regions d ON f.region_auth_id = d.region_auth_id
),
road_star_corrected AS (
  SELECT t.particular_month, t.year, t.month, d.region_name, r.road_category, r.road_type, f.sum_hgvs
  FROM fact_traffic_corrected f JOIN time_labelled t ON f.timestamp_id = t.timestamp_id
  JOIN dim_road r ON f.road_id = r.road_id
  JOIN dim_regions d ON f.region_auth_id = d.region_auth_id
),
direction_star AS (
  SELECT t.hour, d.region_name, dd.direction_of_travel, f.sum_all_vehicles
  FROM fact_traffic f JOIN dim_regions d ON f.region_auth_id = d.region_auth_id
  JOIN dim_time t ON f.timestamp_id = t.timestamp_id
  JOIN dim_directions dd ON f.direction_id = dd.direction_id
),
direction_star_corrected AS (
  SELECT t.hour, d.region_name, dd.direction_of_travel, f.sum_all_vehicles
  FROM fact_traffic_corrected f JOIN dim_regions d ON f.region_auth_id = d.region_auth_id
  JOIN dim_time t ON f.timestamp_id = t.timestamp_id
  JOIN dim_directions dd ON f.direction_id = dd.direction_id
)
"""


def cells(column: str, values, names, measure: str) -> str:
    return ",\n  ".join(
        f"CAST(coalesce(sum(CASE WHEN {column} = '{v}' THEN {measure} END), 0) AS BIGINT) AS \"{n}\""
        for v, n in zip(values, names)
    )


CONDITION_NAMES = [snake_name(c) for c in CONDITIONS]
DIRECTION_NAMES = case_suffixed_names(DIRECTIONS)


def _q(body: str) -> str:
    return CTES + body


def _weather_crosstab(star: str, rows: str, measure: str = "sum_all_vehicles", where: str = "TRUE") -> str:
    return f"SELECT {rows},\n  {cells('condition', CONDITIONS, CONDITION_NAMES, measure)}\nFROM {star} WHERE {where} GROUP BY {rows}"


def _road_crosstab(star: str, where: str = "TRUE") -> str:
    return (
        f"SELECT particular_month, region_name,\n  {cells('road_category', ROAD_CATEGORIES, ROAD_CATEGORIES, 'sum_hgvs')}"
        f"\nFROM {star} WHERE {where} GROUP BY particular_month, region_name"
    )


def _direction_crosstab(star: str, where: str = "TRUE") -> str:
    return (
        f"SELECT hour, region_name,\n  {cells('direction_of_travel', DIRECTIONS, DIRECTION_NAMES, 'sum_all_vehicles')}"
        f"\nFROM {star} WHERE {where} GROUP BY hour, region_name"
    )


def _type_crosstab(star: str, rows: str, where: str) -> str:
    return f"SELECT {rows},\n  {cells('road_type', ROAD_TYPES, ROAD_TYPES, 'sum_hgvs')}\nFROM {star} WHERE {where} GROUP BY {rows}"


def _series(report: str, columns) -> str:
    parts = " UNION ALL ".join(
        f"SELECT region_name, '{c}' AS series, CAST(coalesce(sum(\"{c}\"), 0) AS BIGINT) AS value FROM ({report}) GROUP BY region_name"
        for c in columns
    )
    return parts


def _reasons(cases: list[tuple[str, str]]) -> str:
    return "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in cases) + " END"


def _totals(source: str, columns: dict[str, str], out: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS measure, CAST(coalesce(sum({col}), 0) AS BIGINT) AS {out} FROM {source}"
        for name, col in columns.items()
    )


VEHICLES_BY_WEATHER = _weather_crosstab("weather_star", "particular_month, region_name")
TRUCKS_BY_ROAD_CATEGORY = _road_crosstab("road_star")
VEHICLES_BY_DIRECTION = _direction_crosstab("direction_star")
VEHICLES_BY_WEATHER_MONTH = _weather_crosstab("weather_star", "particular_month, region_name", where="particular_month = '2006-4'")
TRUCKS_BY_ROAD_CATEGORY_MONTH = _road_crosstab("road_star", where="particular_month = '2011-10'")
VEHICLES_BY_DIRECTION_HOUR = _direction_crosstab("direction_star", where="hour = 17")

MEASURE_QUALITY = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure,
  count(*) FILTER (WHERE raw IS NULL) AS missing,
  count(*) FILTER (WHERE raw IS NOT NULL AND v IS NULL) AS junk,
  count(*) FILTER (WHERE v IS NOT NULL AND raw <> trim(raw)) AS padded,
  count(*) FILTER (WHERE v < 0) AS negative,
  count(*) FILTER (WHERE v > 2147483647) AS above_int
FROM (SELECT {m} AS raw, CASE WHEN regexp_full_match(trim({m}), '[+-]?[0-9]+') THEN TRY_CAST(trim({m}) AS BIGINT) END AS v FROM traffic_counts)"""
    for m in MEASURES
)

QUERIES: dict[str, str] = {
    "counts_typed": _q("SELECT * FROM counts_typed"),
    "weather_observations": _q("SELECT * FROM weather_observations"),
    "dim_regions": _q("SELECT * FROM dim_regions"),
    "dim_road": _q("SELECT * FROM dim_road"),
    "dim_directions": _q("SELECT * FROM dim_directions"),
    "dim_time": _q("SELECT * FROM dim_time"),
    "dim_weather": _q("SELECT * FROM dim_weather"),
    "fact_traffic": _q("SELECT * FROM fact_traffic"),
    "fact_traffic_road_matched": _q("SELECT * FROM fact_traffic_road_matched"),
    "fact_traffic_nearest_weather": _q("SELECT * FROM fact_traffic_nearest_weather"),
    "fact_traffic_corrected": _q("SELECT * FROM fact_traffic_corrected"),
    "dim_weather_nearest": _q("SELECT * FROM dim_weather_nearest"),
    "fact_traffic_partitioned": _q(
        "SELECT f.*, printf('%04d-%02d', t.year, t.month) AS year_month "
        "FROM fact_traffic f JOIN dim_time t ON f.timestamp_id = t.timestamp_id"
    ),
    "warehouse_refresh": _q(
        " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t if t != 'fact' else 'fact_traffic'}"
            for t in ("dim_regions", "dim_weather", "dim_road", "dim_directions", "dim_time", "fact")
        )
    ),
    "warehouse_refresh_corrected": _q(
        " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, count(*) AS rows FROM {src}"
            for t, src in (
                ("dim_regions", "dim_regions"),
                ("dim_weather", "dim_weather_nearest"),
                ("dim_road", "dim_road"),
                ("dim_directions", "dim_directions"),
                ("dim_time", "dim_time"),
                ("fact", "fact_traffic_corrected"),
            )
        )
    ),
    "dominant_weather": _q(
        """SELECT k.weather_id, n.condition, k.reports FROM
  (SELECT weather_id, count(*) AS reports FROM dim_weather WHERE weather_id IS NOT NULL GROUP BY weather_id) k
  LEFT JOIN (SELECT weather_id, condition, row_number() OVER (PARTITION BY weather_id ORDER BY count(*) DESC, condition) AS rn
             FROM dim_weather WHERE weather_id IS NOT NULL AND condition IS NOT NULL GROUP BY weather_id, condition) n
  ON n.weather_id = k.weather_id AND n.rn = 1"""
    ),
    "vehicles_by_weather": _q(VEHICLES_BY_WEATHER),
    "trucks_by_road_category": _q(TRUCKS_BY_ROAD_CATEGORY),
    "vehicles_by_direction": _q(VEHICLES_BY_DIRECTION),
    "vehicles_by_weather_month": _q(VEHICLES_BY_WEATHER_MONTH),
    "trucks_by_road_category_month": _q(TRUCKS_BY_ROAD_CATEGORY_MONTH),
    "vehicles_by_direction_hour": _q(VEHICLES_BY_DIRECTION_HOUR),
    "weather_chart_series": _q(_series(VEHICLES_BY_WEATHER_MONTH, CONDITION_NAMES)),
    "road_category_chart_series": _q(_series(TRUCKS_BY_ROAD_CATEGORY_MONTH, ROAD_CATEGORIES)),
    "direction_chart_series": _q(_series(VEHICLES_BY_DIRECTION_HOUR, DIRECTION_NAMES)),
    "vehicles_by_weather_preview": _q(f"SELECT * FROM ({VEHICLES_BY_WEATHER}) ORDER BY particular_month, region_name LIMIT 100"),
    "trucks_by_road_category_preview": _q(
        f"SELECT * FROM ({TRUCKS_BY_ROAD_CATEGORY}) ORDER BY particular_month, region_name LIMIT 100"
    ),
    "vehicles_by_direction_preview": _q(f"SELECT * FROM ({VEHICLES_BY_DIRECTION}) ORDER BY hour, region_name LIMIT 100"),
    "vehicles_by_weather_long": _q(
        "SELECT particular_month, region_name, condition, CAST(sum(sum_all_vehicles) AS BIGINT) AS vehicles "
        "FROM weather_star GROUP BY ALL"
    ),
    "trucks_by_road_category_long": _q(
        "SELECT particular_month, region_name, road_category, CAST(sum(sum_hgvs) AS BIGINT) AS trucks FROM road_star GROUP BY ALL"
    ),
    "vehicles_by_direction_long": _q(
        "SELECT hour, region_name, direction_of_travel, CAST(sum(sum_all_vehicles) AS BIGINT) AS vehicles "
        "FROM direction_star GROUP BY ALL"
    ),
    "motor_trend_by_weather_monthly": _q(
        _weather_crosstab("weather_star", "year, month", "sum_all_motor_vehicles", "region_name = 'Lowmere'")
    ),
    "motor_trend_by_weather_daily": _q(
        _weather_crosstab(
            "(SELECT *, make_date(year, month, day) AS count_day FROM weather_star)",
            "count_day",
            "sum_all_motor_vehicles",
            "region_name = 'Lowmere'",
        )
    ),
    "truck_trend_by_road_type_monthly": _q(_type_crosstab("road_star", "year, month", "region_name = 'Lowmere'")),
    "truck_trend_by_road_type_daily": _q(
        _type_crosstab(
            "(SELECT *, make_date(year, month, day) AS count_day FROM road_star)", "count_day", "region_name = 'Lowmere'"
        )
    ),
    "truck_trend_by_road_type_corrected": _q(
        _type_crosstab("road_star_corrected", "year, month", "region_name = 'Lowmere'")
    ),
    "vehicles_by_weather_corrected": _q(_weather_crosstab("weather_star_corrected", "particular_month, region_name")),
    "trucks_by_road_category_corrected": _q(_road_crosstab("road_star_corrected")),
    "vehicles_by_direction_corrected": _q(_direction_crosstab("direction_star_corrected")),
    "vehicle_mix_by_region_month": _q(
        "SELECT t.year, t.month, d.region_name, "
        + ", ".join(f"CAST(sum(f.{m}) AS BIGINT) AS {m}" for m in FACT_MEASURES)
        + " FROM fact_traffic f JOIN dim_time t ON f.timestamp_id = t.timestamp_id"
        " JOIN dim_regions d ON f.region_auth_id = d.region_auth_id GROUP BY ALL"
    ),
    "fact_totals_reconciliation": _q(
        f"""SELECT a.measure, a.accepted_total, r.reference_total, c.corrected_total FROM
  ({_totals('accepted', {m: m for m in MEASURES}, 'accepted_total')}) a
  JOIN ({_totals('fact_traffic', FACT_OF, 'reference_total')}) r USING (measure)
  JOIN ({_totals('fact_traffic_corrected', FACT_OF, 'corrected_total')}) c USING (measure)"""
    ),
    "fact_inflation_by_month": _q(
        """SELECT a.year, a.month,
  CAST(coalesce(a.h, 0) AS BIGINT) AS accepted_hgvs, CAST(coalesce(r.h, 0) AS BIGINT) AS reference_hgvs,
  CAST(coalesce(a.m, 0) AS BIGINT) AS accepted_motor_vehicles, CAST(coalesce(r.m, 0) AS BIGINT) AS reference_motor_vehicles
FROM (SELECT CAST(year(count_date) AS INTEGER) AS year, CAST(month(count_date) AS INTEGER) AS month,
        sum(all_hgvs) AS h, sum(all_motor_vehicles) AS m FROM accepted GROUP BY ALL) a
LEFT JOIN (SELECT t.year, t.month, sum(f.sum_hgvs) AS h, sum(f.sum_all_motor_vehicles) AS m
        FROM fact_traffic f JOIN dim_time t ON f.timestamp_id = t.timestamp_id GROUP BY ALL) r
  ON a.year = r.year AND a.month = r.month"""
    ),
    "counts_coverage_by_authority_year": _q(
        """SELECT d.region_auth_id, CAST(year(c.count_date) AS INTEGER) AS year,
  count(DISTINCT c.count_point_id) AS points, count(DISTINCT c.count_date) AS days, count(*) AS rows
FROM counts_typed c JOIN dim_regions d ON c.local_authority_ons_code = d.local_authority_ons_code
WHERE c.count_date IS NOT NULL GROUP BY ALL"""
    ),
    "counts_duplicate_rows": "SELECT *, count(*) AS copies FROM traffic_counts GROUP BY ALL HAVING count(*) > 1",
    "counts_measure_quality": MEASURE_QUALITY,
    "counts_rejected": _q(
        "SELECT reason, count(*) AS rows, count(DISTINCT count_point_id) AS points FROM (SELECT c.count_point_id, "
        + _reasons(
            [
                ("no_hour_key", "c.timestamp_id IS NULL"),
                (
                    "unknown_authority",
                    "c.local_authority_ons_code IS NULL OR c.local_authority_ons_code NOT IN "
                    "(SELECT local_authority_ons_code FROM dim_regions WHERE local_authority_ons_code IS NOT NULL)",
                ),
                ("no_road_category", "c.road_category IS NULL"),
                ("no_direction", "c.direction_of_travel IS NULL"),
            ]
        )
        + " AS reason FROM counts_typed c) WHERE reason IS NOT NULL GROUP BY reason"
    ),
    "weather_lines_rejected": _q(
        "SELECT reason, count(*) AS lines FROM (SELECT "
        + _reasons(
            [
                ("no_authority", "local_authority_ons_code IS NULL"),
                (
                    "unknown_authority",
                    "local_authority_ons_code NOT IN "
                    "(SELECT local_authority_ons_code FROM dim_regions WHERE local_authority_ons_code IS NOT NULL)",
                ),
                ("bad_date", "obs_date IS NULL"),
                ("bad_time", "obs_time IS NULL"),
                ("no_condition", "condition IS NULL"),
            ]
        )
        + " AS reason FROM weather_observations) WHERE reason IS NOT NULL GROUP BY reason"
    ),
    "weather_id_collisions": _q(
        """SELECT weather_id, count(*) AS rows, count(DISTINCT condition) AS conditions,
  count(DISTINCT (condition, from_date, to_date)) = 1 AS identical
FROM dim_weather WHERE weather_id IS NOT NULL GROUP BY weather_id HAVING count(*) > 1"""
    ),
    "road_category_type_conflicts": _q(
        """SELECT r.road_category, r.road_types, (SELECT count(*) FROM counts_typed c WHERE c.road_category = r.road_category) AS counts
FROM (SELECT road_category, count(*) AS road_types FROM dim_road WHERE road_category IS NOT NULL
      GROUP BY road_category HAVING count(*) > 1) r"""
    ),
    "direction_case_collisions": _q(
        """SELECT g.upper_code, g.codes,
  (SELECT count(*) FROM counts_typed c WHERE upper(c.direction_of_travel) = g.upper_code) AS counts
FROM (SELECT upper(direction_of_travel) AS upper_code, list_sort(list(direction_of_travel)) AS codes
      FROM dim_directions WHERE direction_of_travel IS NOT NULL
      GROUP BY upper(direction_of_travel) HAVING count(*) > 1) g"""
    ),
    "lookup_orphans": """
SELECT 'authority' AS kind, CAST(local_authority_id AS BIGINT) AS id, local_authority_ons_code AS code, local_authority_name AS name
FROM traffic_authorities a WHERE NOT EXISTS (SELECT 1 FROM traffic_regions r WHERE r.region_ons_code = a.region_ons_code)
UNION ALL
SELECT 'region', CAST(region_id AS BIGINT), region_ons_code, region_name
FROM traffic_regions r WHERE NOT EXISTS (SELECT 1 FROM traffic_authorities a WHERE a.region_ons_code = r.region_ons_code)
UNION ALL
SELECT 'shared_code', CAST(local_authority_id AS BIGINT), local_authority_ons_code, local_authority_name
FROM traffic_authorities a WHERE (SELECT count(*) FROM traffic_authorities b WHERE b.local_authority_ons_code = a.local_authority_ons_code) > 1
""",
    "weather_span_inversions": _q("SELECT * FROM dim_weather WHERE to_date < from_date"),
    "weather_match_fanout": _q(
        """SELECT hour = 0 AS midnight, matches, count(*) AS counts FROM (
  SELECT a.hour, (SELECT count(*) FROM dim_weather w WHERE CAST(w.to_date AS DATE) = CAST(a.event_time AS DATE)
                   AND hour(w.to_date) = hour(a.event_time)) AS matches
  FROM accepted a) GROUP BY ALL"""
    ),
    "motor_total_mismatches": _q(
        """SELECT count_point_id, count_date, hour, direction_of_travel, all_motor_vehicles,
  two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs AS class_sum
FROM counts_typed
WHERE two_wheeled_motor_vehicles IS NOT NULL AND cars_and_taxis IS NOT NULL AND buses_and_coaches IS NOT NULL
  AND lgvs IS NOT NULL AND all_hgvs IS NOT NULL AND all_motor_vehicles IS NOT NULL
  AND two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs <> all_motor_vehicles"""
    ),
    "hourly_profile_by_road_category": _q(
        """SELECT road_category, road_type, hour, count(*) AS rows,
  CAST(sum(all_motor_vehicles) AS BIGINT) AS motor_vehicles, CAST(sum(all_hgvs) AS BIGINT) AS hgvs
FROM accepted GROUP BY ALL"""
    ),
    "weather_coverage_by_authority_month": _q(
        """, dated AS (
  SELECT region_auth_id, CAST(date_trunc('month', obs_date) AS DATE) AS m, obs_time, condition
  FROM weather_known WHERE obs_date IS NOT NULL
), spans AS (
  SELECT region_auth_id, min(m) AS lo, max(m) AS hi FROM dated GROUP BY region_auth_id
), months AS (
  SELECT region_auth_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM spans
)
SELECT c.region_auth_id, CAST(year(c.m) AS INTEGER) AS year, CAST(month(c.m) AS INTEGER) AS month,
  count(d.m) AS reports, count(d.obs_time) AS timed_reports, count(DISTINCT d.condition) AS conditions
FROM months c LEFT JOIN dated d ON d.region_auth_id = c.region_auth_id AND d.m = c.m
GROUP BY c.region_auth_id, c.m"""
    ),
    "observations_by_condition_region_month": _q(
        """SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, region_name, condition,
  count(*) AS reports, count(DISTINCT region_auth_id) AS authorities
FROM weather_known WHERE obs_date IS NOT NULL GROUP BY ALL"""
    ),
}
