"""Answers to a list of report requests, each with the month, hour or region that its user chose.

Requests for one report share one pass over the fact, however many there are.  All
answers have one form, a row per cell: the report and choice as requested, the
period and region of the report's row, the value column's name (``series``) and its
value.  That form also feeds charts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadstar.operators import crosstab as X
from roadstar.plans import reports as R
from roadstar.plans.warehouse import Tables

ANSWERS = "report string, choice string, period string, region_name string, series string, value long"


@dataclass(frozen=True)
class Report:
    """A report that takes a choice.

    ``rows`` builds it for the given choices only, with columns ``chosen``,
    ``period`` and ``region_name`` before the value columns ``series``.  ``choice``
    turns the text of a choice into what ``chosen`` is compared with; NULL matches
    nothing.
    """

    rows: Callable[[Tables, Sequence[object], bool], DataFrame]
    series: Sequence[str]
    parse: Callable[[str], object] = str


def _hour(text: str) -> int | None:
    digits = text.strip()
    return int(digits) if digits.isascii() and digits.isdigit() and int(digits) < 2**31 else None


def _by_month(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def rows(t: Tables, months: Sequence[str], nearest: bool) -> DataFrame:
        report = build(t, month=months, nearest=nearest) if build is R.vehicles_by_weather else build(t, month=months)
        return report.select(F.col("particular_month").alias("chosen"), F.col("particular_month").alias("period"), "*")

    return rows


def _by_hour(t: Tables, hours: Sequence[int], nearest: bool) -> DataFrame:
    return R.vehicles_by_direction(t, hour=hours).select(F.col("hour").alias("chosen"), F.col("hour").cast("string").alias("period"), "*")


def _trend(build: Callable[..., DataFrame], period: str) -> Callable[..., DataFrame]:
    def rows(t: Tables, regions: Sequence[str], nearest: bool) -> DataFrame:
        label = R.month_label("year", "month") if period == "month" else F.date_format("count_day", "yyyy-MM-dd")
        options = {"nearest": nearest} if build is R.motor_trend_by_weather else {}
        return build(t, regions, period, **options).select(F.col("region_name").alias("chosen"), label.alias("period"), "*")

    return rows


REPORTS = {
    "vehicles_by_weather": Report(_by_month(R.vehicles_by_weather), R.CONDITION_COLUMNS),
    "trucks_by_road_category": Report(_by_month(R.trucks_by_road_category), R.ROAD_CATEGORIES),
    "vehicles_by_direction": Report(_by_hour, R.DIRECTION_COLUMNS, _hour),
    "motor_trend_by_weather_monthly": Report(_trend(R.motor_trend_by_weather, "month"), R.CONDITION_COLUMNS),
    "motor_trend_by_weather_daily": Report(_trend(R.motor_trend_by_weather, "day"), R.CONDITION_COLUMNS),
    "truck_trend_by_road_type_monthly": Report(_trend(R.truck_trend_by_road_type, "month"), R.ROAD_TYPES),
    "truck_trend_by_road_type_daily": Report(_trend(R.truck_trend_by_road_type, "day"), R.ROAD_TYPES),
}


def answer(spark: SparkSession, t: Tables, requests: Sequence[tuple[str, str]], nearest: bool = False) -> DataFrame:
    """The cells that the ``requests`` ask for, pairs of a report's name and a choice.

    The choice is a month such as ``2013-7`` (exact text), an hour (any spelling of
    the number) or, for trends, a region's name (exact text).  One that matches
    nothing gives no rows; a request made twice is answered once.  ``nearest`` is
    for a warehouse with the reduced weather dimension.
    """
    unknown = sorted({name for name, _ in requests} - set(REPORTS))
    if unknown:
        raise ValueError(f"no such reports: {unknown}; choose from {sorted(REPORTS)}")
    answers = [spark.createDataFrame([], ANSWERS)]
    for name in dict.fromkeys(name for name, _ in requests):
        report = REPORTS[name]
        wanted = {(choice, report.parse(choice)) for asked, choice in requests if asked == name}
        wanted = sorted((choice, value) for choice, value in wanted if value is not None)
        if not wanted:
            continue
        rows = report.rows(t, sorted({value for _, value in wanted}), nearest)
        choices = spark.createDataFrame(wanted, StructType([StructField("choice", StringType()), StructField("chosen", rows.schema["chosen"].dataType)]))
        cells = rows.unpivot(["chosen", "period", "region_name"], list(report.series), "series", "value")
        named = cells.join(choices, "chosen").select(F.lit(name).alias("report"), "choice", "period", "region_name", "series", "value")
        answers.append(named)
    return reduce(DataFrame.unionByName, answers)


def chart_series(answers: DataFrame) -> DataFrame:
    """Chart data of each answered request: every value column's total per region."""
    totals = X.total("value").alias("value")
    return answers.groupBy("report", "choice", "region_name", "series").agg(totals)
