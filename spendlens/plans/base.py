"""The cleaned transaction table each profile's reports run on.

Two profiles read the same downloads differently:

* dashboard: both downloads stacked (a row in both counts twice); a missing
  or unparseable amount becomes 0 and the row still counts; amounts are
  clamped from above at 2^63-1; an optional keyword filter.
* notebook: distinct whole rows of both downloads; rows whose amount does not
  parse are dropped; no clamp.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from spendlens.functions.amounts import AMOUNT_CAP, dashboard_amount, parse_amount
from spendlens.operators.filters import filter_keywords
from spendlens.operators.prepare import combine_extracts, combine_extracts_distinct
from spendlens.schema import AGENCY, AMOUNT, MODIFIED, RAW_AMOUNT, TXN_KEY

# A transaction id and the time its record last changed: within one download,
# rows equal in both are copies of each other.
ROW_KEY = (TXN_KEY, MODIFIED)


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def dashboard_base(
    naics: DataFrame,
    psc: DataFrame | None = None,
    keywords: str | Iterable[str] | None = None,
    regex: bool = True,
    upper: float = AMOUNT_CAP,
) -> DataFrame:
    """Stacked downloads with the cleaned ``amount`` and a ``source`` tag."""
    df = combine_extracts(naics, psc, tag=True)
    _require(df, RAW_AMOUNT, AGENCY)
    df = df.withColumn(AMOUNT, dashboard_amount(RAW_AMOUNT, upper))
    return filter_keywords(df, keywords, regex)


def notebook_base(
    naics: DataFrame,
    psc: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct whole rows of both downloads with a parsed, non-NULL ``amount``.

    Every column takes part in the comparison. With ``columns`` only those, the
    agency, the amount and the row identity are kept; the other columns are
    compared through a fingerprint, so narrower rows cross the shuffle.
    """
    keep = None if columns is None else list(dict.fromkeys([*ROW_KEY, AGENCY, RAW_AMOUNT, *columns]))
    df = combine_extracts_distinct(naics, psc, keep)
    _require(df, RAW_AMOUNT, AGENCY)
    df = df.withColumn(AMOUNT, parse_amount(RAW_AMOUNT))
    return df.where(df[AMOUNT].isNotNull())
