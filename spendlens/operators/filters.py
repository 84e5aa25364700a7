"""Row filters. Each is a plain predicate that Catalyst can push into the scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import any_keyword_pattern, matches, split_keywords
from spendlens.schema import (
    AGENCY,
    DEFAULT_PSC,
    DEFAULT_YEAR,
    DESCRIPTION,
    FISCAL_YEAR,
    FIXED_AGENCIES,
    PSC,
    SAP,
    SAP_NOT_REPORTED,
)


def filter_keywords(
    df: DataFrame,
    keywords: str | Iterable[str] | None,
    regex: bool = True,
    col: str = DESCRIPTION,
) -> DataFrame:
    """Keep rows whose description contains a match of any keyword.

    Keywords are comma-separated, trimmed, and empty pieces dropped. Each is an
    unanchored regular expression (or literal text with ``regex=False``),
    matched ignoring case with Unicode case folding. NULL never matches. No
    keywords, or no description column, means no filter.
    """
    words = split_keywords(keywords)
    if not words or col not in df.columns:
        return df
    return df.where(matches(col, any_keyword_pattern(words, regex)))


def filter_codes(df: DataFrame, codes: Iterable[str] = (DEFAULT_PSC,), col: str = PSC) -> DataFrame:
    """Keep rows whose code equals one of ``codes`` exactly."""
    return df.where(F.col(col).isin(list(codes)))


def filter_agencies(df: DataFrame, names: Iterable[str] = FIXED_AGENCIES, col: str = AGENCY) -> DataFrame:
    """Keep rows of the named agencies, exact text."""
    return df.where(F.col(col).isin(list(names)))


def filter_fiscal_year(df: DataFrame, year: int = DEFAULT_YEAR, col: str = FISCAL_YEAR) -> DataFrame:
    """Keep rows of one fiscal year."""
    return df.where(F.col(col) == F.lit(int(year)))


def filter_known_agency(df: DataFrame, col: str = AGENCY) -> DataFrame:
    """Drop rows with no awarding agency."""
    return df.where(F.col(col).isNotNull())


def filter_sap_reported(df: DataFrame, col: str = SAP) -> DataFrame:
    """Drop rows whose simplified-acquisition flag is NULL or the text 'None'."""
    return df.where(F.col(col) != F.lit(SAP_NOT_REPORTED))
