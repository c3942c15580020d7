"""Consecutive numbers for the few distinct codes of a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: Sequence[str], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: start, start+1, ... in ascending ``order``, NULLs first.

    One task numbers all rows, so this is for distinct codes, not for facts.
    Rows that tie on every ``order`` column get distinct consecutive numbers
    in an unspecified order, so callers number distinct keys.
    """
    in_order = Window.orderBy(*(F.col(c).asc_nulls_first() for c in order))
    return df.withColumn(name, (F.row_number().over(in_order) + F.lit(start - 1)).cast("int"))
