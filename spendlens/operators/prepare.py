"""Combining downloads and cleaning row values.

Every function is ``DataFrame -> DataFrame`` and composes with
``df.transform``. Nothing here shuffles except the whole-row deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import amounts
from spendlens.functions.rows import FINGERPRINT, fingerprint
from spendlens.functions.text import code_as_text as code_text
from spendlens.schema import AMOUNT, NAICS, NO_SET_ASIDE, RAW_AMOUNT, SET_ASIDE, SOURCE


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Add a constant column saying which download the rows came from."""
    return df.withColumn(SOURCE, F.lit(name))


def combine_extracts(
    naics: DataFrame, psc: DataFrame | None = None, tag: bool = False
) -> DataFrame:
    """Stack both downloads by column name; every row is kept, copies included.

    A column present in only one download is NULL on the other side. With
    ``tag`` each row also carries its ``source`` ('naics' or 'psc').
    """
    if tag:
        naics = tag_source(naics, "naics")
        psc = tag_source(psc, "psc") if psc is not None else None
    if psc is None:
        return naics
    return naics.unionByName(psc, allowMissingColumns=True)


def combine_extracts_distinct(
    naics: DataFrame,
    psc: DataFrame | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Stack both downloads and keep each distinct whole row once.

    Rows are compared on every column, NULL equal to NULL, text exactly. With
    ``keep`` the result has only those columns: the others still take part in
    the comparison, through a 96-bit fingerprint, so only the kept columns and
    the fingerprint cross the deduplication shuffle.
    """
    df = combine_extracts(naics, psc)
    if keep is None:
        # A grouping with no aggregate buffers stays a hash aggregate with a
        # map-side partial step, so repeats inside one input split collapse early.
        return df.distinct()
    kept = [c for c in keep if c in df.columns]
    others = [c for c in df.columns if c not in kept]
    return df.select(*kept, *fingerprint(others)).distinct().drop(*FINGERPRINT)


def coerce_amount(df: DataFrame, col: str = RAW_AMOUNT, out: str = AMOUNT) -> DataFrame:
    """Parse the amount text to a double; unparseable text becomes NULL."""
    return df.withColumn(out, amounts.parse_amount(col))


def fill_missing_amount(df: DataFrame, col: str = AMOUNT, value: float = 0.0) -> DataFrame:
    """A missing amount becomes ``value`` so that the row still counts."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(float(value))))


def drop_missing_amount(df: DataFrame, col: str = AMOUNT) -> DataFrame:
    """Drop rows whose amount is missing; infinity is kept."""
    return df.where(F.col(col).isNotNull())


def cap_amount(df: DataFrame, col: str = AMOUNT, upper: float = amounts.AMOUNT_CAP) -> DataFrame:
    """Clamp from above at ``upper``; negatives and NULL pass unchanged."""
    return df.withColumn(col, amounts.cap(col, upper))


def fill_set_aside(df: DataFrame, col: str = SET_ASIDE, label: str = NO_SET_ASIDE) -> DataFrame:
    """A missing set-aside type becomes the literal 'NO SET ASIDE USED.'."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def code_as_text(df: DataFrame, col: str = NAICS) -> DataFrame:
    """Render a code column as text without a float-style trailing '.0'."""
    return df.withColumn(col, code_text(col))


def label_columns(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rename columns by position to display labels."""
    return df.toDF(*labels)
