"""Cross-tabs (pivot sums), their long form, chart series, previews and slices.

A cross-tab here is ``groupBy(rows).pivot(column, values).sum(measure)``
with the value list given up front and every cell zero-filled.  It is
written as one conditional sum per value, which is what Catalyst makes of a
pivot with known values, and it lets each output column be named freely:
pivot values may contain blanks or differ only by letter case.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.sums import total


def snake_name(value: str) -> str:
    """Column name of a text value: lower-cased, blanks as underscores."""
    return "_".join(value.lower().split(" "))


def case_suffixed_names(values: Sequence[str]) -> list[str]:
    """Names that keep values apart when they differ only by case.

    In the given order, a value whose lower-case form was already used gets
    ``_2`` (then ``_3``...), so ``E`` and ``e`` become ``E`` and ``e_2``.
    """
    seen: dict[str, int] = {}
    names = []
    for v in values:
        k = v.lower()
        seen[k] = seen.get(k, 0) + 1
        names.append(v if seen[k] == 1 else f"{v}_{seen[k]}")
    return names


def crosstab(
    df: DataFrame,
    rows: Sequence[str | Column],
    column: str,
    values: Sequence[object],
    measure: str | Column,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``rows`` value present; one zero-filled sum of ``measure`` per pivot value.

    Rows whose pivot value is not in ``values`` count in no column.
    """
    names = list(names) if names is not None else [str(v) for v in values]
    if len(names) != len(values):
        raise ValueError("one name per pivot value is needed")
    m = F.col(measure) if isinstance(measure, str) else measure
    pivot = F.col(column)
    cells = [
        F.coalesce(total(F.when(pivot.eqNullSafe(F.lit(v)), m)), F.lit(0)).alias(n)
        for v, n in zip(values, names)
    ]
    return df.groupBy(*rows).agg(*cells)


def discover_values(df: DataFrame, column: str) -> list[object]:
    """Sorted distinct values of a pivot column, NULLs first.

    A pivot needs its columns before it runs.  As in Spark's own pivot,
    ``spark.sql.pivotMaxValues`` bounds how many there may be.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    found = df.select(column).distinct().orderBy(F.col(column).asc_nulls_first()).limit(limit + 1).collect()
    if len(found) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values; pass the pivot values explicitly")
    return [r[0] for r in found]


def long_form(df: DataFrame, rows: Sequence[str | Column], column: str, measure: str | Column, out: str) -> DataFrame:
    """One row per (rows, pivot value) present with the plain sum (NULL when all are NULL)."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*rows, column).agg(total(m).alias(out))


def series_totals(report: DataFrame, by: str, value_columns: Iterable[str]) -> DataFrame:
    """Chart data: for each ``by`` value and value column, the column's sum (zeros kept)."""
    cols = list(value_columns)
    return (
        report.unpivot([by], cols, "series", "value")
        .groupBy(by, "series")
        .agg(F.coalesce(total("value"), F.lit(0)).alias("value"))
    )


def preview(report: DataFrame, keys: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows by ascending row keys (binary text order), repeatable."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def publish_slice(spark: SparkSession, report: DataFrame, condition: Column, view: str) -> DataFrame:
    """Publish the rows of ``report`` meeting ``condition`` as a temp view; return ``select *`` from it."""
    report.where(condition).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")
