"""Data-quality checks: what the warehouse drops, doubles or misreads, and why.

The fact silently drops counts it cannot place, copies counts across road
types and weather spans, and the dimensions keep the quirks of the raw
inputs.  These checks make each effect visible and countable, so a refresh
can report its losses and a reader can judge the reports.  All of them are
single-pass aggregates or equi-joins on small keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar import schemas
from roadstar.functions import parsing as P
from roadstar.functions.sums import plus, total

INT_MAX = 2147483647


def _rows_per_region(counts: DataFrame, regions: DataFrame) -> DataFrame:
    return counts.join(regions.select("local_authority_ons_code", "region_auth_id"), "local_authority_ons_code")


def accepted_counts(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Typed counts the fact can place, once per matching ``dim_regions`` row."""
    placeable = counts.where(
        F.col("timestamp_id").isNotNull()
        & F.col("road_category").isNotNull()
        & F.col("direction_of_travel").isNotNull()
    )
    return _rows_per_region(placeable, regions)


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def counts_coverage_by_authority_year(counts: DataFrame, regions: DataFrame) -> DataFrame:
    dated = _rows_per_region(counts.where(F.col("count_date").isNotNull()), regions)
    return dated.groupBy("region_auth_id", F.year("count_date").alias("year")).agg(
        F.countDistinct("count_point_id").alias("points"),
        F.countDistinct("count_date").alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )


def counts_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once (all columns equal, NULL equal to NULL).

    Only a 64-bit hash of each row is shuffled to find hashes seen more than
    once.  These set bits in a map of fixed size, at most a million words of 64
    bits, which every task gets; rows whose bit is not set never leave their task.
    The few others are grouped on every column, so neither hash collisions nor
    shared bits can produce a wrong answer.
    """
    hashed = raw.withColumn("_h", F.xxhash64(*[F.col(c) for c in raw.columns]))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    word, bit = F.shiftrightunsigned("_h", 44), F.col("_h").bitwiseAND(F.lit(63)).cast("int")
    words = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    candidates = hashed.join(F.broadcast(words), word == F.col("_word")).where(F.getbit("_bits", bit) == 1)
    return candidates.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def counts_measure_quality(raw: DataFrame) -> DataFrame:
    """Per measure column: missing, junk, blank-padded, negative and oversized values."""
    # Parse each measure once; the flags below read the parsed column.
    parsed = raw.select(*schemas.MEASURES, *[P.parse_measure(m).alias(f"{m}__value") for m in schemas.MEASURES])
    aggs = []
    for m in schemas.MEASURES:
        text, value = F.col(m), F.col(f"{m}__value")
        flags = {
            "missing": text.isNull(),
            "junk": text.isNotNull() & value.isNull(),
            "padded": value.isNotNull() & (text != F.trim(text)),
            "negative": value < 0,
            "above_int": value > INT_MAX,
        }
        aggs += [F.count(F.when(c, True)).alias(f"{m}__{k}") for k, c in flags.items()]
    wide = parsed.agg(*aggs)
    kinds = ("missing", "junk", "padded", "negative", "above_int")
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{k}").alias(k) for k in kinds])
            for m in schemas.MEASURES
        ]
    )
    return wide.select(F.inline(rows))


def rejection_reason(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Typed counts with ``reason``: the first test that keeps each out of the fact, NULL if it passes all."""
    codes = regions.select("local_authority_ons_code").distinct().withColumn("_known", F.lit(True))
    flagged = counts.join(codes, "local_authority_ons_code", "left")
    reason = _first_failure(
        [
            ("no_hour_key", F.col("timestamp_id").isNull()),
            ("unknown_authority", F.col("_known").isNull()),
            ("no_road_category", F.col("road_category").isNull()),
            ("no_direction", F.col("direction_of_travel").isNull()),
        ]
    )
    return flagged.withColumn("reason", reason).drop("_known")


def counts_rejected(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Counts the fact drops, by first failing test, with rows and distinct sites."""
    return (
        rejection_reason(counts, regions)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("count_point_id").alias("points"))
    )


def weather_lines_rejected(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Weather lines that give no usable observation, by first failing test."""
    codes = regions.select("local_authority_ons_code").distinct().withColumn("_known", F.lit(True))
    flagged = observations.join(codes, "local_authority_ons_code", "left")
    reason = _first_failure(
        [
            ("no_authority", F.col("local_authority_ons_code").isNull()),
            ("unknown_authority", F.col("_known").isNull()),
            ("bad_date", F.col("obs_date").isNull()),
            ("bad_time", F.col("obs_time").isNull()),
            ("no_condition", F.col("condition").isNull()),
        ]
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def weather_id_collisions(weather: DataFrame) -> DataFrame:
    """Weather ids carried by several dimension rows."""
    distinct_rows = (
        weather.where(F.col("weather_id").isNotNull())
        .groupBy("weather_id", "condition", "from_date", "to_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        distinct_rows.groupBy("weather_id")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.countDistinct("condition").alias("conditions"),
            (F.count(F.lit(1)) == 1).alias("identical"),
        )
        .where(F.col("rows") > 1)
    )


def road_category_type_conflicts(roads: DataFrame, counts: DataFrame) -> DataFrame:
    """Road categories with several road types, and how many counts each carries."""
    conflicts = (
        roads.where(F.col("road_category").isNotNull())
        .groupBy("road_category")
        .agg(F.count(F.lit(1)).alias("road_types"))
        .where(F.col("road_types") > 1)
    )
    per_category = counts.groupBy("road_category").agg(F.count(F.lit(1)).alias("counts"))
    return conflicts.join(per_category, "road_category", "left").select(
        "road_category", "road_types", F.coalesce("counts", F.lit(0)).alias("counts")
    )


def direction_case_collisions(directions: DataFrame, counts: DataFrame) -> DataFrame:
    """Direction codes that differ only by letter case."""
    groups = (
        directions.where(F.col("direction_of_travel").isNotNull())
        .withColumn("upper_code", F.upper("direction_of_travel"))
        .groupBy("upper_code")
        .agg(F.sort_array(F.collect_list("direction_of_travel")).alias("codes"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    per_code = counts.groupBy("direction_of_travel").agg(F.count(F.lit(1)).alias("_c"))
    members = groups.select("upper_code", F.explode("codes").alias("direction_of_travel"))
    totals = members.join(per_code, "direction_of_travel", "left").groupBy("upper_code").agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("counts")
    )
    return groups.join(totals, "upper_code").select("upper_code", "codes", "counts")


def lookup_orphans(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Lookup rows the region dimension loses or doubles."""
    a = authorities.select(
        F.trim("local_authority_id").try_cast("bigint").alias("id"),
        F.col("local_authority_ons_code").alias("code"),
        F.col("local_authority_name").alias("name"),
        "region_ons_code",
    )
    r = regions.select(
        F.trim("region_id").try_cast("bigint").alias("id"),
        F.col("region_ons_code").alias("code"),
        F.col("region_name").alias("name"),
    )
    lost = a.join(r.select(F.col("code").alias("region_ons_code")), "region_ons_code", "left_anti")
    empty = r.join(a.select(F.col("region_ons_code").alias("code")), "code", "left_anti")
    shared_codes = (
        a.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    shared = a.join(shared_codes.select("code"), "code")
    cols = ["kind", "id", "code", "name"]
    return reduce(
        DataFrame.unionByName,
        [
            lost.withColumn("kind", F.lit("authority")).select(*cols),
            empty.withColumn("kind", F.lit("region")).select(*cols),
            shared.withColumn("kind", F.lit("shared_code")).select(*cols),
        ],
    )


def weather_span_inversions(weather: DataFrame) -> DataFrame:
    """Weather spans that end before they start."""
    return weather.where(
        F.col("from_date").isNotNull() & F.col("to_date").isNotNull() & (F.col("to_date") < F.col("from_date"))
    )


def weather_match_fanout(counts: DataFrame, regions: DataFrame, weather: DataFrame) -> DataFrame:
    """How many weather rows each accepted count matches under the end-hour rule."""
    per_hour = (
        accepted_counts(counts, regions)
        .groupBy(
            F.to_date("event_time").alias("_d"),
            F.hour("event_time").alias("_h"),
            (F.col("hour") == 0).alias("midnight"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ends = (
        weather.where(F.col("to_date").isNotNull())
        .groupBy(F.to_date("to_date").alias("_d"), F.hour("to_date").alias("_h"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    return (
        per_hour.join(ends, ["_d", "_h"], "left")
        .withColumn("matches", F.coalesce("matches", F.lit(0)).cast("bigint"))
        .groupBy("midnight", "matches")
        .agg(F.sum("_n").cast("bigint").alias("counts"))
    )


def motor_total_mismatches(counts: DataFrame) -> DataFrame:
    """Counts whose delivered motor total differs from the sum of its five classes."""
    class_sum = reduce(plus, schemas.MOTOR_CLASSES)
    needed = (*schemas.MOTOR_CLASSES, "all_motor_vehicles")
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needed])
    return counts.where(complete).select(
        "count_point_id",
        "count_date",
        "hour",
        "direction_of_travel",
        "all_motor_vehicles",
        class_sum.alias("class_sum"),
    ).where(F.col("class_sum") != F.col("all_motor_vehicles"))


def hourly_profile_by_road_category(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Hour-of-day profile per road category and type, from accepted counts, no fan-out."""
    return accepted_counts(counts, regions).groupBy("road_category", "road_type", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        total("all_motor_vehicles").alias("motor_vehicles"),
        total("all_hgvs").alias("hgvs"),
    )


def observations_by_condition_region_month(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Reports per condition, region and month among observations of known authorities."""
    known = observations.where(F.col("obs_date").isNotNull()).join(
        regions.select("local_authority_ons_code", "region_auth_id", "region_name"), "local_authority_ons_code"
    )
    return known.groupBy(
        F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "region_name", "condition"
    ).agg(F.count(F.lit(1)).alias("reports"), F.countDistinct("region_auth_id").alias("authorities"))


def _measure_totals(df: DataFrame, columns: dict[str, str], out: str) -> DataFrame:
    """One row per measure name with the zero-filled total of its column."""
    wide = df.agg(*[total(col).alias(name) for name, col in columns.items()])
    rows = F.array(
        *[F.struct(F.lit(name).alias("measure"), F.col(name).cast("bigint").alias(out)) for name in columns]
    )
    return wide.select(F.inline(rows)).withColumn(out, F.coalesce(out, F.lit(0)).cast("bigint"))


def fact_totals_reconciliation(
    counts: DataFrame, regions: DataFrame, standard_fact: DataFrame, corrected_fact: DataFrame
) -> DataFrame:
    """Measure totals of accepted counts against the standard and the corrected fact."""
    accepted = _measure_totals(accepted_counts(counts, regions), {m: m for m in schemas.MEASURES}, "accepted_total")
    in_fact = dict(schemas.FACT_MEASURE_OF)
    standard = _measure_totals(standard_fact, in_fact, "reference_total")
    corrected = _measure_totals(corrected_fact, in_fact, "corrected_total")
    return accepted.join(standard, "measure").join(corrected, "measure")


def fact_inflation_by_month(counts: DataFrame, regions: DataFrame, fact: DataFrame, hours: DataFrame) -> DataFrame:
    """Per month, trucks and motor vehicles in accepted counts against the standard fact."""
    accepted = (
        accepted_counts(counts, regions)
        .groupBy(F.year("count_date").alias("year"), F.month("count_date").alias("month"))
        .agg(total("all_hgvs").alias("accepted_hgvs"), total("all_motor_vehicles").alias("accepted_motor_vehicles"))
    )
    standard = (
        fact.join(hours.select("timestamp_id", "year", "month"), "timestamp_id")
        .groupBy("year", "month")
        .agg(
            total("sum_hgvs").alias("reference_hgvs"),
            total("sum_all_motor_vehicles").alias("reference_motor_vehicles"),
        )
    )
    cols = ["accepted_hgvs", "reference_hgvs", "accepted_motor_vehicles", "reference_motor_vehicles"]
    return accepted.join(standard, ["year", "month"], "left").select(
        "year", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def weather_coverage_by_authority_month(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Reports per known authority and month, with zero rows for silent months.

    Every month from an authority's first to its last dated report appears,
    so months without any report (where no weather can match a count) show
    as zeros.  The month calendar has one row per authority and month.
    """
    dated = (
        observations.where(F.col("obs_date").isNotNull())
        .join(regions.select("local_authority_ons_code", "region_auth_id"), "local_authority_ons_code")
        .withColumn("_month", F.trunc("obs_date", "month"))
    )
    per_month = dated.groupBy("region_auth_id", "_month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("obs_time").alias("timed_reports"),
        F.countDistinct("condition").alias("conditions"),
    )
    spans = per_month.groupBy("region_auth_id").agg(F.min("_month").alias("_lo"), F.max("_month").alias("_hi"))
    calendar = spans.select(
        "region_auth_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    )
    counts = ["reports", "timed_reports", "conditions"]
    return calendar.join(per_month, ["region_auth_id", "_month"], "left").select(
        "region_auth_id",
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
