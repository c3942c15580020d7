"""The fact table: five dimension keys and eight measures per key combination.

The standard matching is deliberately loose, and reports depend on it:

* roads match on ``road_category`` only, so a category seen with two road
  types copies each of its counts once per type;
* weather matches every ``dim_weather`` row, of any authority, whose span
  ends in the same date and hour as the count, so one count can land on
  many weather ids (midnight counts above all).

Two opt-in corrections exist: ``road_match="category_type"`` matches both
road columns (NULL type equal to NULL type), and ``weather_match="nearest"``
gives each count the one observation of its own authority nearest in time.

Plan shape.  Counts are summed per (authority code, road, direction, hour
key) before any join.  They are dealt out by authority and hour first: nearly
every count is a group of its own, so sums begun before the shuffle would fill
the memory of each task and save nothing.  The lookups (regions, roads,
directions) are joined on those few keys.  Only counts of hours in which a
weather span ends take part in the weather join.  The weather side is reduced to one
row per (end date, end hour, weather id) with its number of rows, and the
measures are multiplied by that number, which gives exactly the sums of
the row-by-row join without materialising the duplicate rows.  Each joined
row is already unique on the five fact keys, so no final aggregation (and
no shuffle of the fact-sized output) is needed.

At midnight the fact grows with the counts times the spans, as its rule says.
``traffic`` is that fact summed over the weather.  It needs only the number of
spans that end in each hour, so it has no more rows than the count groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions.parsing import hour_key_period
from roadstar.functions.sums import plus, times, total
from roadstar.operators.asof import attach_nearest

ROAD_MATCHES = ("category", "category_type")
WEATHER_MATCHES = ("end_hour", "nearest")
# Rows of one hour that stay together when counts meet the weather spans ending in it.
BLOCK_ROWS = 20_000


def accepted_count_groups(counts: DataFrame, by_road_type: bool) -> DataFrame:
    """Typed counts the fact can place, summed per authority, road, direction and hour key."""
    keys = ["local_authority_ons_code", "road_category", "direction_of_travel", "timestamp_id", "event_time"]
    if by_road_type:
        keys.insert(2, "road_type")
    placeable = counts.where(
        F.col("timestamp_id").isNotNull()
        & F.col("local_authority_ons_code").isNotNull()
        & F.col("road_category").isNotNull()
        & F.col("direction_of_travel").isNotNull()
    )
    dealt = placeable.select(*keys, *schemas.MEASURES).repartition("local_authority_ons_code", "timestamp_id")
    return dealt.groupBy(*keys).agg(*[total(m).alias(m) for m in schemas.MEASURES])


def _weather_end_hour(groups: DataFrame, weather: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every weather row whose span ends in the count's date and hour; multiplicity in ``_m``.

    Nearly all spans end at midnight, so a midnight can hold a large share of both
    sides.  Each hour is cut into blocks of about ``block_rows`` on either side, and
    each block of counts meets each block of spans under a key of its own: no task
    gets a whole hour, and an hour of few rows stays one key.  The table of blocks
    is broadcast; it has a row per hour of the calendar, however many counts there are.
    """
    hour = ["_end_day", "_end_hour"]
    ends = (
        weather.where(F.col("to_date").isNotNull())
        .groupBy(F.to_date("to_date").alias("_end_day"), F.hour("to_date").alias("_end_hour"), "weather_id")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    keyed = groups.withColumn("_end_day", F.to_date("event_time")).withColumn("_end_hour", F.hour("event_time"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*hour).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    def dealt(rows: DataFrame, own: str, other: str, *key: str) -> DataFrame:
        """Rows with the block that they fall into, once for each block of the other side."""
        block = F.pmod(F.xxhash64(*key), F.coalesce(own, F.lit(1))).cast("int").alias(f"{own}_block")
        others = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)
        return rows.select("*", block, F.explode(others).alias(f"{other}_block"))

    sizes = F.broadcast(blocks(keyed, "_counts").join(blocks(ends, "_spans"), hour, "left"))
    counts = dealt(keyed.join(sizes, hour, "left"), "_counts", "_spans", "region_auth_id", "road_id", "direction_id")
    spans = dealt(ends.join(sizes, hour), "_spans", "_counts", "weather_id").drop("_counts", "_spans")
    matched = counts.join(spans, [*hour, "_counts_block", "_spans_block"], "left")
    # Only in an hour without any spans does a count stay unmatched; a block of spans may happen to be empty.
    kept = matched.where(F.col("_m").isNotNull() | F.col("_spans").isNull())
    return kept.withColumn("_m", F.coalesce("_m", F.lit(1))).drop(*hour, "_counts", "_spans", "_counts_block", "_spans_block")


def _by_span_ends(counts: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of hours in which some weather span ends, and all others.

    The hours are broadcast: one row per hour of the calendar at most.
    """
    ends = weather.where(F.col("to_date").isNotNull()).select(F.to_date("to_date").alias("_end_day"), F.hour("to_date").alias("_end_hour"))
    hours = F.broadcast(ends.distinct())
    same = (F.to_date("event_time") == F.col("_end_day")) & (F.hour("event_time") == F.col("_end_hour"))
    return counts.join(hours, same, "left_semi"), counts.join(hours, same, "left_anti")


def _weather_nearest(groups: DataFrame, nearest: DataFrame) -> DataFrame:
    """The nearest observation of the count's own authority; ties go to the earlier one,
    and of several ids observed at that very time, the smallest."""
    matched = attach_nearest(groups, nearest, ["region_auth_id"], "event_time", "obs_time", "weather_id", "weather_id")
    return matched.withColumn("_m", F.lit(1))


def fact_traffic(
    counts: DataFrame,
    regions: DataFrame,
    roads: DataFrame,
    weather: DataFrame,
    directions: DataFrame,
    road_match: str = "category",
    weather_match: str = "end_hour",
) -> DataFrame:
    """Build the fact from typed counts and the dimensions.

    A count brings its own hour key, so it needs no look into the time
    dimension and is kept even if that doesn't hold its hour yet.
    ``weather`` is ``dim_weather`` for ``weather_match="end_hour"`` and
    ``dim_weather_nearest`` for ``"nearest"``.
    """
    if road_match not in ROAD_MATCHES or weather_match not in WEATHER_MATCHES:
        raise ValueError(f"road_match in {ROAD_MATCHES}, weather_match in {WEATHER_MATCHES}")
    if weather_match == "end_hour":
        ending, others = (_placed(part, regions, roads, directions, road_match) for part in _by_span_ends(counts, weather))
        unmatched = others.withColumn("weather_id", F.lit(None).cast("string")).withColumn("_m", F.lit(1).cast("bigint"))
        matched = _weather_end_hour(ending, weather).unionByName(unmatched)
    else:
        matched = _weather_nearest(_placed(counts, regions, roads, directions, road_match), weather)
    return _fact_rows(matched, schemas.FACT.names)


def traffic(
    counts: DataFrame,
    regions: DataFrame,
    roads: DataFrame,
    weather: DataFrame,
    directions: DataFrame,
    road_match: str = "category",
) -> DataFrame:
    """The fact matched by end hour, summed over its weather ids without listing them.

    The numbers of spans are broadcast: one row per hour of the calendar at most.
    """
    ends = weather.where(F.col("to_date").isNotNull())
    spans = ends.groupBy(F.to_date("to_date").alias("_end_day"), F.hour("to_date").alias("_end_hour")).agg(F.count(F.lit(1)).alias("_spans"))
    placed = _placed(counts, regions, roads, directions, road_match)
    same = (F.to_date("event_time") == F.col("_end_day")) & (F.hour("event_time") == F.col("_end_hour"))
    matched = placed.join(F.broadcast(spans), same, "left").withColumn("_m", F.coalesce("_spans", F.lit(1)))
    return _fact_rows(matched, schemas.TRAFFIC.names)


def _fact_rows(matched: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the fact from count groups that meet ``_m`` weather spans each."""
    sums = {schemas.FACT_MEASURE_OF[c]: times(c, "_m").alias(schemas.FACT_MEASURE_OF[c]) for c in schemas.MEASURES}
    sums["sum_all_vehicles"] = plus(times("all_motor_vehicles", "_m"), times("pedal_cycles", "_m")).alias("sum_all_vehicles")
    ids = {name: F.col(name).cast("int") for name in ("region_auth_id", "road_id", "direction_id")}
    return matched.select(*[(sums | ids).get(name, F.col(name)) for name in columns])


def _placed(counts: DataFrame, regions: DataFrame, roads: DataFrame, directions: DataFrame, road_match: str) -> DataFrame:
    """Groups of counts with the ids of their authorities, roads and directions."""
    by_type = road_match == "category_type"
    groups = accepted_count_groups(counts, by_type)
    groups = groups.join(regions.select("local_authority_ons_code", "region_auth_id"), "local_authority_ons_code")
    if by_type:
        road = roads.select(
            F.col("road_category").alias("_rc"), F.col("road_type").alias("_rt"), "road_id"
        )
        groups = groups.join(
            road, (groups["road_category"] == road["_rc"]) & groups["road_type"].eqNullSafe(road["_rt"])
        ).drop("_rc", "_rt")
    else:
        groups = groups.join(roads.select("road_category", "road_id"), "road_category")
    return groups.join(directions.select("direction_of_travel", "direction_id"), "direction_of_travel")


def merged_sums(rows: DataFrame, folder: str = "year_month", *dealt_by: str) -> DataFrame:
    """Fact rows added up key by key; ``sum_all_vehicles`` from the merged parts.

    ``dealt_by`` names columns that follow from the keys, by which the rows are
    dealt out already, so that they need no further shuffle.
    """
    parts = [m for m in schemas.FACT_MEASURES if m != "sum_all_vehicles"]
    merged = rows.groupBy(*schemas.FACT_KEYS, folder, *dealt_by).agg(*[total(m).alias(m) for m in parts])
    both = plus("sum_all_motor_vehicles", "sum_pedal_cycles").alias("sum_all_vehicles")
    return merged.select(*schemas.FACT_KEYS, *parts, both, folder)


def with_year_month(fact: DataFrame) -> DataFrame:
    """Add ``year_month`` (``yyyy-MM``) from each row's hour key, for a month folder layout."""
    return fact.withColumn("year_month", hour_key_period("timestamp_id"))


def clustered_by_month(fact_by_month: DataFrame) -> DataFrame:
    """Group rows of a month into few tasks before a month-folder write.

    The rebalance hint hash-partitions on ``year_month``; adaptive execution
    then splits a large month into tasks of the advisory size and merges
    small months, so folders get few, well-sized files whatever the month's
    volume.
    """
    return fact_by_month.hint("rebalance", "year_month")
