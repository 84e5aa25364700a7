"""Grouped measures: sums, counts, per-recipient attributes and code lists.

All grouping goes through Spark's two-phase hash aggregation: a map-side
partial aggregate per input split, one shuffle of partial results, then the
final merge. A hot key (one agency holding a third of all rows) is absorbed by
the partial step, so no task ever sees the raw rows of a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import percent_of, row_count, rows_of, total
from spendlens.functions.text import code_as_text
from spendlens.schema import (
    AGENCY,
    AMOUNT,
    BUSINESS_SIZE,
    COUNT,
    NAICS,
    ORG_TYPE,
    PSC,
    RECIPIENT_NAME,
    RECIPIENT_UEI,
    TOTAL,
)


def spend_by(df: DataFrame, *keys: str | Column, amount: str = AMOUNT) -> DataFrame:
    """Sum of amounts and row count per group; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(total(amount), row_count())


def recipient_summary(df: DataFrame, amount: str | None = AMOUNT) -> DataFrame:
    """One row per recipient id with one name, size and organisation type.

    Each attribute is some non-NULL value seen for the recipient (the least
    one, so the answer is repeatable), chosen independently per column. The
    first aggregate groups by id and attributes together, which keeps it a hash
    aggregate; only the much smaller distinct combinations reach the second,
    string-valued step.
    """
    attrs = [RECIPIENT_NAME, BUSINESS_SIZE, ORG_TYPE]
    measures = [total(amount, "_t"), rows_of(df, "_n")] if amount else [rows_of(df, "_n")]
    combos = df.groupBy(RECIPIENT_UEI, *attrs).agg(*measures)
    out = [
        F.min(RECIPIENT_NAME).alias("recipient_name"),
        F.min(BUSINESS_SIZE).alias("business_size"),
        F.min(ORG_TYPE).alias("organizational_type"),
    ]
    if amount:
        out += [F.sum("_t").alias(TOTAL), F.sum("_n").alias(COUNT)]
    return combos.groupBy(RECIPIENT_UEI).agg(*out)


def recipient_attributes(df: DataFrame) -> DataFrame:
    """One name, business size and organisation type per recipient id."""
    return recipient_summary(df, amount=None).select(
        RECIPIENT_UEI, "recipient_name", "business_size", "organizational_type"
    )


def recipient_attribute_conflicts(df: DataFrame) -> DataFrame:
    """Recipients whose name, size or organisation type is not unique.

    Distinct values are taken per column before they are gathered, so the
    gathered sets hold only the spellings, never the rows of a recipient.
    """
    known = df.where(F.col(RECIPIENT_UEI).isNotNull())
    sets = known.groupBy(RECIPIENT_UEI).agg(
        F.array_sort(F.collect_set(RECIPIENT_NAME)).alias("names"),
        F.array_sort(F.collect_set(BUSINESS_SIZE)).alias("sizes"),
        F.array_sort(F.collect_set(ORG_TYPE)).alias("org_types"),
    )
    return sets.where(
        (F.size("names") > 1) | (F.size("sizes") > 1) | (F.size("org_types") > 1)
    )


def distinct_naics_codes(naics_extract: DataFrame, col: str = NAICS) -> DataFrame:
    """Distinct non-NULL industry codes as text, ascending; empty without the column."""
    spark = naics_extract.sparkSession
    if col not in naics_extract.columns:
        return spark.createDataFrame([], f"{NAICS} string")
    codes = naics_extract.select(code_as_text(col).alias(NAICS)).where(F.col(NAICS).isNotNull())
    return codes.distinct().orderBy(NAICS)


def distinct_psc_codes(psc_extract: DataFrame | None, col: str = PSC) -> DataFrame:
    """Distinct non-NULL product/service codes, exact text, ascending."""
    if psc_extract is None or col not in psc_extract.columns:
        from pyspark.sql import SparkSession

        spark = psc_extract.sparkSession if psc_extract is not None else SparkSession.active()
        return spark.createDataFrame([], f"{PSC} string")
    codes = psc_extract.select(F.col(col).alias(PSC)).where(F.col(PSC).isNotNull())
    return codes.distinct().orderBy(PSC)


def share_within_agency(
    grouped: DataFrame,
    value: str = TOTAL,
    out: str = "percentage_of_total",
    agency: str = AGENCY,
) -> DataFrame:
    """Each grouped row's percentage of its agency's sum over the grouped rows.

    Runs on already-aggregated rows (one per agency and breakdown value), so a
    window partition holds one agency's handful of breakdown values.
    """
    whole = F.sum(value).over(Window.partitionBy(agency))
    return grouped.withColumn(out, percent_of(F.col(value), whole))


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in the given order, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a per-split group limit
    before the shuffle, so at most ``k`` rows per group and split cross it,
    however large one group is.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
