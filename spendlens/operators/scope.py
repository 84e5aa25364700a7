"""Agency scope and semi joins.

The top agencies are a k-row DataFrame, never a Python list: the semi join
against them is a broadcast hash join whose build side is bounded by ``k``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import rows_of, total
from spendlens.functions.text import code_as_text
from spendlens.schema import AGENCY, AMOUNT, COUNT, FIXED_AGENCIES, NAICS, PRIME_UEI, RECIPIENT_UEI, TOTAL

def rank_order() -> list[Column]:
    """Agency ranking: total descending, then count descending, then name; NULLs last."""
    return [F.col(TOTAL).desc_nulls_last(), F.col(COUNT).desc_nulls_last(), F.col(AGENCY).asc_nulls_last()]


def agency_totals(base: DataFrame, keep_null: bool = True, amount: str = AMOUNT) -> DataFrame:
    """Sum and count per agency; with ``keep_null=False`` the NULL agency is left out."""
    g = base.groupBy(AGENCY).agg(total(amount), rows_of(base))
    return g if keep_null else g.where(F.col(AGENCY).isNotNull())


def rank_top(totals: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rows of per-agency totals, with their 1-based rank.

    The ``rank <= k`` filter lets Spark limit every split to k rows before the
    single-partition ranking step, so only k rows per split move.
    """
    w = Window.orderBy(*rank_order())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("rank", AGENCY, TOTAL, COUNT)


def top_agencies(base: DataFrame, k: int = 3, keep_null: bool = True, amount: str = AMOUNT) -> DataFrame:
    """The ``k`` highest-spending agencies: rank, name, total and count.

    In the dashboard profile a NULL agency can take a slot (and later matches
    no row); the notebook profile passes ``keep_null=False``.
    """
    return rank_top(agency_totals(base, keep_null, amount), k)


def scope_of(agencies: DataFrame | Iterable[str]) -> DataFrame | list[str]:
    """Normalise a scope: a one-column DataFrame of agencies, or a list of names."""
    if isinstance(agencies, DataFrame):
        return agencies.select(AGENCY)
    return list(agencies)


def restrict_to_agencies(df: DataFrame, scope: DataFrame | Iterable[str], bounded: bool = False) -> DataFrame:
    """Keep rows of the scope agencies; NULL never matches.

    A list becomes an ``IN`` predicate that reaches the scan. A DataFrame scope
    is joined as a left semi join; it is broadcast outright only when
    ``bounded`` says its row count is capped (a top-k scope has k rows),
    otherwise adaptive execution picks the join from its measured size.
    """
    scope = scope_of(scope)
    if isinstance(scope, list):
        return df.where(F.col(AGENCY).isin(scope))
    right = F.broadcast(scope) if bounded else scope
    return df.join(right, AGENCY, "left_semi")


def restrict_to_top_agencies(
    base: DataFrame, k: int = 3, keep_null: bool = True, amount: str = AMOUNT
) -> DataFrame:
    """Rows of the ``k`` highest-spending agencies."""
    return restrict_to_agencies(base, top_agencies(base, k, keep_null, amount), bounded=True)


def restrict_to_extract_codes(df: DataFrame, extract: DataFrame, col: str = NAICS, as_text: bool = True) -> DataFrame:
    """Keep rows whose code occurs in the given download's own codes.

    With ``as_text`` both sides are rendered by ``code_as_text`` first. The
    code set is distinct, so it is one row per code; adaptive execution
    broadcasts it when its measured size is small.
    """
    left_code = code_as_text(col) if as_text else F.col(col)
    right_code = code_as_text(col) if as_text else F.col(col)
    codes = extract.select(right_code.alias("_code")).where(F.col("_code").isNotNull()).distinct()
    keyed = df.withColumn("_code", left_code)
    return keyed.join(codes, "_code", "left_semi").drop("_code")


def known_primes(transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL recipient ids of a transaction table."""
    return transactions.select(F.col(RECIPIENT_UEI).alias(PRIME_UEI)).where(F.col(PRIME_UEI).isNotNull()).distinct()


def restrict_to_known_primes(subs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Subawards whose prime is any recipient of the transactions.

    The recipient set is unbounded, so no broadcast hint: adaptive execution
    picks the join at run time and splits a skewed prime's partition.
    """
    return subs.join(known_primes(transactions), PRIME_UEI, "left_semi").select(*subs.columns)


def join_agency_totals(parts: DataFrame, totals: DataFrame, part_total: str = TOTAL) -> DataFrame:
    """Attach each agency's overall total to its breakdown rows (inner join)."""
    t = totals.select(AGENCY, F.col(TOTAL).alias("agency_total_obligation"))
    p = parts.withColumnRenamed(part_total, "size_obligation") if part_total == TOTAL else parts
    return p.join(t, AGENCY, "inner")


def pool_total(base: DataFrame, pool: Iterable[str] = FIXED_AGENCIES, amount: str = AMOUNT) -> DataFrame:
    """One row: the combined sum of amounts over the pool agencies."""
    return base.where(F.col(AGENCY).isin(list(pool))).agg(F.sum(amount).alias("pool_total"))


def attach_pool_total(parts: DataFrame, base: DataFrame, pool: Iterable[str] = FIXED_AGENCIES, amount: str = AMOUNT) -> DataFrame:
    """Put one pool-wide total on every breakdown row.

    The total is an uncorrelated scalar subquery: Spark computes it once and
    inlines the value, with no join against the breakdown.
    """
    return parts.withColumn("pool_total", pool_total(base, pool, amount).scalar())
