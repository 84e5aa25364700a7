"""Aggregate and ratio expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.schema import AMOUNT, COUNT, TOTAL


def total(c: str = AMOUNT, name: str = TOTAL) -> Column:
    return F.sum(c).alias(name)


# On pre-aggregated input, the number of base rows each row stands for.
ROWS = "_rows"


def row_count(name: str = COUNT) -> Column:
    return F.count(F.lit(1)).alias(name)


def rows_of(df: DataFrame, name: str = COUNT) -> Column:
    """The number of base rows: a row count, or the sum of ``_rows`` on pre-aggregated input."""
    if ROWS in df.columns:
        return F.sum(ROWS).cast("long").alias(name)
    return row_count(name)


def rows_where(df: DataFrame, condition: Column, name: str = COUNT) -> Column:
    """The number of base rows meeting ``condition`` (0 when none)."""
    weight = F.col(ROWS) if ROWS in df.columns else F.lit(1)
    return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).cast("long").alias(name)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """part * 100 / whole, rounded half away from zero to 2 places; NULL when whole is 0."""
    part_c = F.col(part) if isinstance(part, str) else part
    whole_c = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(part_c * F.lit(100.0), whole_c), 2)
