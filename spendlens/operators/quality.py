"""Amount quality: how the obligated-amount text parses, and a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.amounts import AMOUNT_CAP, is_missing, is_unparseable, parse_amount
from spendlens.schema import RAW_AMOUNT, SOURCE


def unparseable_amounts(df: DataFrame, col: str = RAW_AMOUNT) -> DataFrame:
    """Rows whose amount text is present but is not a number."""
    return df.where(is_unparseable(col))


def parseable_or_missing(df: DataFrame, col: str = RAW_AMOUNT) -> DataFrame:
    """The complement of ``unparseable_amounts``: the rows left for the reports."""
    return df.where(~is_unparseable(col))


def amount_quality(df: DataFrame, col: str = RAW_AMOUNT, group: str = SOURCE) -> DataFrame:
    """Per group: rows, and how many amounts are missing, unparseable, negative, zero or over the cap."""
    value = parse_amount(col)
    g = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing(col)).alias("missing"),
        F.count_if(is_unparseable(col)).alias("unparseable"),
        F.count_if(value < 0).alias("negative"),
        F.count_if(value == 0).alias("zero"),
        F.count_if(value > F.lit(AMOUNT_CAP)).alias("over_cap"),
    )
    return g.orderBy(group)
