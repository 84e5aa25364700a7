"""The spending reports.

Each report takes a cleaned base (see ``plans.base``) and returns a lazy,
ordered DataFrame. Agency-scoped reports accept ``scope``:

* ``None``: the top ``k`` agencies of this base. The report aggregates per
  agency and breakdown value once, then ranks agencies from that same
  aggregate, so the base is scanned a single time.
* a DataFrame of agencies (e.g. a shared ``top_agencies`` result): rows are
  semi-joined against it before aggregating.
* a list of names: an ``IN`` filter that reaches the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.measures import percent_of, row_count, rows_of, rows_where, total
from spendlens.functions.text import any_keyword_pattern, code_as_text, matches, split_keywords
from spendlens.operators.aggregate import recipient_summary, share_within_agency, top_k_per_group
from spendlens.operators.filters import filter_keywords
from spendlens.operators.order import order_report
from spendlens.session import materialized
from spendlens.operators.scope import (
    rank_order,
    agency_totals,
    known_primes,
    pool_total,
    rank_top,
    restrict_to_agencies,
    restrict_to_extract_codes,
    top_agencies,
)
from spendlens.schema import (
    AGENCY,
    AMOUNT,
    AWARD_TYPE,
    BUSINESS_SIZE,
    COUNT,
    DEFAULT_PSC,
    DEFAULT_YEAR,
    FISCAL_YEAR,
    FIXED_AGENCIES,
    IDC_TYPE,
    IDV_TYPE,
    NAICS,
    NO_SET_ASIDE,
    PRICING,
    PRIME_NAME,
    PRIME_OUTLAY,
    PRIME_UEI,
    PSC,
    PURCHASE_CARD,
    RECIPIENT_UEI,
    SAP,
    SAP_NOT_REPORTED,
    SET_ASIDE,
    SUB_AMOUNT,
    SUB_NAME,
    SUB_UEI,
    TOTAL,
)

Scope = DataFrame | Iterable[str] | None
AGENCY_TOTAL = "_agency_total"


def breakdown(
    base: DataFrame,
    dims: list[Column],
    scope: Scope = None,
    k: int = 3,
    keep_null: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """Sum and count per scope agency and breakdown value.

    ``where`` limits the measured rows (groups with none are dropped) but not
    the agency ranking or ``_agency_total``, the agency's sum over all its
    rows, which every output row carries.

    Without a scope the base is aggregated once per agency and breakdown value
    for all agencies; that aggregate (agencies times breakdown values, far
    smaller than the base) is written once, and both the ranking and the
    report read it, so the base is scanned a single time.
    """
    if scope is not None:
        return scoped(breakdown_aggregate(restrict_to_agencies(base, scope), dims, where), scope, k, keep_null)
    return scoped(materialized(breakdown_aggregate(base, dims, where), "breakdown"), None, k, keep_null)


def breakdown_aggregate(base: DataFrame, dims: list[Column], where: Column | None = None) -> DataFrame:
    """Per agency and breakdown value: measured sum and count, and the sum and count of all rows."""
    measured = [
        F.sum(F.when(where, F.col(AMOUNT))).alias(TOTAL) if where is not None else total(),
        rows_where(base, where) if where is not None else rows_of(base),
    ]
    overall = [F.sum(AMOUNT).alias("_all_total"), rows_of(base, "_all_n")]
    out = base.groupBy(F.col(AGENCY), *dims).agg(*measured, *overall)
    return out.withColumn("_measured", F.lit(where is not None))


def scoped(agg: DataFrame, scope: Scope = None, k: int = 3, keep_null: bool = True) -> DataFrame:
    """Keep the scope agencies of a breakdown aggregate and put each agency's total on its rows.

    Without a scope, the top ``k`` agencies of the aggregate itself.
    """
    per_agency = agg.groupBy(AGENCY).agg(F.sum("_all_total").alias(TOTAL), F.sum("_all_n").alias(COUNT))
    if scope is None:
        if not keep_null:
            per_agency = per_agency.where(F.col(AGENCY).isNotNull())
        per_agency = rank_top(per_agency, k)
    sums = per_agency.select(AGENCY, F.col(TOTAL).alias(AGENCY_TOTAL))
    # Ranked here, the sums hold k rows; for a given scope, one row per scope
    # agency, left to adaptive execution.
    out = agg.join(F.broadcast(sums) if scope is None else sums, AGENCY, "inner")
    out = out.where(~F.col("_measured") | (F.col(COUNT) > 0))
    return out.drop("_all_total", "_all_n", "_measured")


def _dim(name: str, alias: str | None = None) -> Column:
    return F.col(name).alias(alias or name)


# ---------------------------------------------------------------- agencies


def agency_spending(base: DataFrame, keep_null: bool = True) -> DataFrame:
    """Every agency ranked by total, then count, then name (NULLs last)."""
    return agency_totals(base, keep_null).orderBy(*rank_order())


def agency_fiscal_year_spending(base: DataFrame) -> DataFrame:
    """Spending and transactions per agency and fiscal year."""
    g = base.groupBy(AGENCY, FISCAL_YEAR).agg(total(), row_count())
    return order_report(g, [(AGENCY, "asc"), (FISCAL_YEAR, "asc")])


def keyword_agency_spending(base: DataFrame, keywords: str | Iterable[str]) -> DataFrame:
    """Agencies ranked by spending on rows whose description matches a keyword."""
    return agency_spending(filter_keywords(base, keywords))


def keyword_match_summary(base: DataFrame, keywords: str | Iterable[str], col: str = "transaction_description") -> DataFrame:
    """Per keyword: rows its pattern matches and their sum; one pass for all keywords."""
    words = split_keywords(keywords)
    spark = base.sparkSession
    if not words:
        return spark.createDataFrame([], "position int, keyword string, matching_rows bigint, total_obligation double")
    aggs = []
    for i, word in enumerate(words):
        hit = matches(col, any_keyword_pattern([word]))
        aggs += [F.count_if(hit).alias(f"_n{i}"), F.sum(F.when(hit, F.col(AMOUNT))).alias(f"_t{i}")]
    one = base.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(word).alias("keyword"),
                F.col(f"_n{i}").alias("matching_rows"),
                F.coalesce(F.col(f"_t{i}"), F.lit(0.0)).alias(TOTAL),
            )
            for i, word in enumerate(words)
        ]
    )
    return one.select(F.inline(rows)).orderBy("position")


# ---------------------------------------------------------------- codes


def agency_naics_spending(base: DataFrame, naics_extract: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency: spending on the industry codes of the NAICS download."""
    g = breakdown(base, [code_as_text(NAICS).alias(NAICS)], scope, k)
    g = restrict_to_extract_codes(g, naics_extract, NAICS, as_text=True)
    g = g.select(AGENCY, NAICS, TOTAL, COUNT)
    return order_report(g, [(AGENCY, "asc"), (NAICS, "asc"), (TOTAL, "desc")])


def agency_all_naics_spending(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top named agency: spending on every industry code, NULL included."""
    g = breakdown(base, [code_as_text(NAICS).alias(NAICS)], scope, k, keep_null=False)
    g = g.select(AGENCY, NAICS, TOTAL, COUNT)
    return order_report(g, [(AGENCY, "desc"), (TOTAL, "desc"), (COUNT, "desc"), (NAICS, "asc")])


def agency_psc_spending(base: DataFrame, psc_extract: DataFrame | None, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency: spending on the product/service codes of the PSC download."""
    g = breakdown(base, [_dim(PSC, "psc_code")], scope, k)
    if psc_extract is None or PSC not in psc_extract.columns:
        g = g.limit(0)
    else:
        codes = psc_extract.select(F.col(PSC).alias("psc_code")).where(F.col("psc_code").isNotNull()).distinct()
        g = g.join(codes, "psc_code", "left_semi")
    g = g.select(AGENCY, "psc_code", TOTAL, COUNT)
    return order_report(g, [(AGENCY, "asc"), ("psc_code", "asc"), (TOTAL, "desc")])


def agency_single_psc_spending(base: DataFrame, code: str = DEFAULT_PSC, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top named agency: spending on one product/service code."""
    g = breakdown(base, [_dim(PSC)], scope, k, keep_null=False, where=F.col(PSC) == F.lit(code))
    g = g.select(AGENCY, PSC, TOTAL, COUNT)
    return order_report(g, [(AGENCY, "desc"), (TOTAL, "desc"), (COUNT, "desc")])


def naics_psc_cross_spending(base: DataFrame) -> DataFrame:
    """Spending per industry code and product/service code pair."""
    g = base.groupBy(code_as_text(NAICS).alias(NAICS), F.col(PSC)).agg(total(), row_count())
    return order_report(g, [(TOTAL, "desc"), (NAICS, "asc"), (PSC, "asc")])


# ---------------------------------------------------------------- business size and set-asides


def business_size_share(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Each business size's share of each top agency's spending."""
    g = breakdown(base, [_dim(BUSINESS_SIZE, "business_size")], scope, k)
    g = g.select(AGENCY, "business_size", TOTAL, percent_of(TOTAL, AGENCY_TOTAL).alias("percentage_of_total"))
    return order_report(g, [(AGENCY, "asc"), ("business_size", "desc"), (TOTAL, "desc")])


def small_business_percent(base: DataFrame) -> DataFrame:
    """Per agency (NULL a group): small-business spending as a share of all spending."""
    small = F.col(BUSINESS_SIZE) == F.lit("SMALL BUSINESS")
    g = base.groupBy(AGENCY).agg(
        F.coalesce(F.sum(F.when(small, F.col(AMOUNT))), F.lit(0.0)).alias("small_total"),
        F.sum(AMOUNT).alias("agency_total"),
    )
    g = g.withColumn("percentage", percent_of("small_total", "agency_total"))
    return order_report(g, [(AGENCY, "asc")])


def business_size_year_spending(base: DataFrame, year: int = DEFAULT_YEAR, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top named agency: spending by business size within one fiscal year.

    Agencies are ranked over all years; only the measured rows are limited.
    """
    g = _size_year(base, year, scope, k).drop(AGENCY_TOTAL)
    return order_report(g, [(TOTAL, "desc"), (AGENCY, "asc"), (BUSINESS_SIZE, "asc")])


def _size_year(base: DataFrame, year: int, scope: Scope, k: int) -> DataFrame:
    in_year = F.col(FISCAL_YEAR) == F.lit(int(year))
    return breakdown(base, [_dim(BUSINESS_SIZE)], scope, k, keep_null=False, where=in_year)


def business_size_year_share(base: DataFrame, year: int = DEFAULT_YEAR, scope: Scope = None, k: int = 3) -> DataFrame:
    """One year's spending per business size over the agency's all-years total.

    The denominator covers every year, so the shares of one agency need not
    add up to 100.
    """
    g = _size_year(base, year, scope, k)
    g = g.select(
        AGENCY,
        BUSINESS_SIZE,
        F.col(TOTAL).alias("size_obligation"),
        F.col(AGENCY_TOTAL).alias("agency_total_obligation"),
        percent_of(TOTAL, AGENCY_TOTAL).alias("percentage_of_total"),
    )
    return order_report(g, [(AGENCY, "asc"), (BUSINESS_SIZE, "desc")])


def agency_totals_join(base: DataFrame, year: int = DEFAULT_YEAR, scope: Scope = None, k: int = 3) -> DataFrame:
    """One year's spending per business size with the agency's all-years total."""
    g = _size_year(base, year, scope, k)
    g = g.select(
        AGENCY,
        F.col(BUSINESS_SIZE).alias("business_size"),
        F.col(TOTAL).alias("size_obligation"),
        F.col(AGENCY_TOTAL).alias("agency_total_obligation"),
    )
    return order_report(g, [(AGENCY, "asc"), ("business_size", "desc")])


def _set_aside_label() -> Column:
    return F.coalesce(F.col(SET_ASIDE), F.lit(NO_SET_ASIDE)).alias("set_aside")


def set_aside_share(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Each set-aside type's share of each top agency's spending; NULL counts as none used."""
    g = breakdown(base, [_set_aside_label()], scope, k)
    g = g.select(
        F.col(AGENCY).alias("agency"),
        "set_aside",
        F.col(TOTAL).alias("set_aside_spending"),
        percent_of(TOTAL, AGENCY_TOTAL).alias("percentage_of_total_spending"),
    )
    return order_report(g, [("agency", "asc"), ("set_aside_spending", "desc"), ("set_aside", "desc")])


def set_aside_by_pool(base: DataFrame, pool: Iterable[str] = FIXED_AGENCIES, scope: Scope = None, k: int = 3) -> DataFrame:
    """Set-aside spending of the top named agencies with one pool-wide total on every row.

    Without a scope, the per-agency aggregate is written once and gives both
    the breakdown and the pool total, so the base is read once.
    """
    if scope is None:
        agg = materialized(breakdown_aggregate(base, [_dim(SET_ASIDE)]), "breakdown")
        pool_sum = agg.where(F.col(AGENCY).isin(list(pool))).agg(F.sum("_all_total").alias("pool_total"))
        g = scoped(agg, None, k, keep_null=False)
    else:
        pool_sum = pool_total(base, pool)
        g = breakdown(base, [_dim(SET_ASIDE)], scope, k, keep_null=False)
    g = g.select(AGENCY, SET_ASIDE, TOTAL).withColumn("pool_total", pool_sum.scalar())
    return order_report(g, [(TOTAL, "desc"), (AGENCY, "asc"), (SET_ASIDE, "asc")])


def set_aside_pool_share(base: DataFrame, pool: Iterable[str] = FIXED_AGENCIES, scope: Scope = None, k: int = 3) -> DataFrame:
    """Set-aside spending of the top agencies as a share of a fixed pool's combined spending."""
    g = set_aside_by_pool(base, pool, scope, k)
    g = g.select(AGENCY, SET_ASIDE, TOTAL, percent_of(TOTAL, "pool_total").alias("percentage_of_total"))
    return order_report(g, [(TOTAL, "desc"), (AGENCY, "asc"), (SET_ASIDE, "asc")])


def set_aside_fiscal_year_spending(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency and fiscal year: set-aside spending as a share of that agency-year."""
    g = breakdown(base, [_dim(FISCAL_YEAR), _set_aside_label()], scope, k)
    g = g.select(AGENCY, FISCAL_YEAR, "set_aside", F.col(TOTAL).alias("set_aside_spending"))
    year_sum = F.sum("set_aside_spending").over(Window.partitionBy(AGENCY, FISCAL_YEAR))
    g = g.withColumn("percentage", percent_of(F.col("set_aside_spending"), year_sum))
    return order_report(g, [(AGENCY, "asc"), (FISCAL_YEAR, "asc"), ("set_aside_spending", "desc"), ("set_aside", "asc")])


# ---------------------------------------------------------------- buying methods


def sap_utilization(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency: spending by reported simplified-acquisition flag.

    NULL and the text 'None' are not reported; the share is of reported rows.
    """
    reported = F.col(SAP) != F.lit(SAP_NOT_REPORTED)
    g = breakdown(base, [_dim(SAP)], scope, k, where=reported)
    g = g.select(AGENCY, SAP, TOTAL, COUNT)
    g = share_within_agency(g, TOTAL, "percentage_of_obligation")
    return order_report(g, [(AGENCY, "asc"), (SAP, "desc"), (TOTAL, "desc")])


def _method(base: DataFrame, col: str, scope: Scope, k: int, order: list) -> DataFrame:
    g = breakdown(base, [_dim(col)], scope, k).select(AGENCY, col, COUNT, TOTAL)
    return order_report(g, order)


def award_type_spending(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency: spending and transactions per award type."""
    order = [(AGENCY, "asc"), (AWARD_TYPE, "asc"), (TOTAL, "desc"), (COUNT, "desc")]
    return _method(base, AWARD_TYPE, scope, k, order)


def _fixed_method(base: DataFrame, col: str, agencies: Scope) -> DataFrame:
    scope = FIXED_AGENCIES if agencies is None else agencies
    order = [(AGENCY, "asc"), (TOTAL, "desc"), (COUNT, "desc"), (col, "asc")]
    return _method(base, col, scope, 3, order)


def idv_type_spending(base: DataFrame, agencies: Scope = None) -> DataFrame:
    """Per agency of a fixed list: spending per indefinite-delivery vehicle type."""
    return _fixed_method(base, IDV_TYPE, agencies)


def idc_type_spending(base: DataFrame, agencies: Scope = None) -> DataFrame:
    """Per agency of a fixed list: spending per indefinite-delivery contract type."""
    return _fixed_method(base, IDC_TYPE, agencies)


def contract_pricing_spending(base: DataFrame, agencies: Scope = None) -> DataFrame:
    """Per agency of a fixed list: spending per contract pricing type."""
    return _fixed_method(base, PRICING, agencies)


def purchase_card_spending(base: DataFrame, agencies: Scope = None) -> DataFrame:
    """Per agency of a fixed list: spending per purchase-card flag."""
    return _fixed_method(base, PURCHASE_CARD, agencies)


def pricing_share_within_agency(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Each pricing type's percentage of its top agency's spending."""
    g = breakdown(base, [_dim(PRICING)], scope, k)
    g = g.select(AGENCY, PRICING, TOTAL, percent_of(TOTAL, AGENCY_TOTAL).alias("percentage_of_total"))
    return order_report(g, [(AGENCY, "asc"), (TOTAL, "desc"), (PRICING, "asc")])


# ---------------------------------------------------------------- recipients


def top_recipients(base: DataFrame) -> DataFrame:
    """Every recipient ranked by spending, with one name, size and organisation type."""
    g = recipient_summary(base).select(
        "recipient_name", RECIPIENT_UEI, TOTAL, COUNT, "business_size", "organizational_type"
    )
    return order_report(g, [(TOTAL, "desc"), (COUNT, "desc"), (RECIPIENT_UEI, "asc")])


def agency_recipient_spending(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency: each recipient's spending and share of the agency."""
    g = breakdown(base, [_dim(RECIPIENT_UEI)], scope, k)
    g = g.select(AGENCY, RECIPIENT_UEI, TOTAL, COUNT, percent_of(TOTAL, AGENCY_TOTAL).alias("percentage_of_agency"))
    return order_report(g, [(AGENCY, "asc"), (TOTAL, "desc"), (COUNT, "desc"), (RECIPIENT_UEI, "asc")])


def top_recipients_per_agency(base: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest recipients of every agency (NULL agency a group)."""
    g = base.where(F.col(RECIPIENT_UEI).isNotNull()).groupBy(AGENCY, RECIPIENT_UEI).agg(total(), row_count())
    order = [F.col(TOTAL).desc_nulls_last(), F.col(COUNT).desc_nulls_last(), F.col(RECIPIENT_UEI).asc_nulls_last()]
    g = top_k_per_group(g, AGENCY, order, k).select(AGENCY, F.col("rank").cast("int").alias("rank"), RECIPIENT_UEI, TOTAL, COUNT)
    return order_report(g, [(AGENCY, "asc"), ("rank", "asc")])


# ---------------------------------------------------------------- subcontracting


def subcontract_opportunities(subs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Outlay per subcontractor working under primes that hold any transaction.

    The prime shown for a subcontractor is taken from one of its rows (id and
    name together). A first hash aggregate per subcontractor, prime and names
    shrinks the rows before the string-valued pick.
    """
    kept = subs.join(known_primes(transactions), PRIME_UEI, "left_semi")
    combos = kept.groupBy(SUB_UEI, PRIME_UEI, PRIME_NAME, SUB_NAME).agg(
        F.sum(PRIME_OUTLAY).alias("_t"), row_count("_n")
    )
    g = combos.groupBy(SUB_UEI).agg(
        F.min(F.struct(PRIME_UEI, PRIME_NAME)).alias("_prime"),
        F.min(SUB_NAME).alias(SUB_NAME),
        F.sum("_t").alias(TOTAL),
        F.sum("_n").alias(COUNT),
    )
    g = g.select(
        F.col("_prime." + PRIME_NAME).alias(PRIME_NAME),
        F.col("_prime." + PRIME_UEI).alias(PRIME_UEI),
        SUB_NAME,
        SUB_UEI,
        TOTAL,
        COUNT,
    )
    return order_report(g, [(TOTAL, "desc"), (COUNT, "desc"), (SUB_UEI, "asc")])


def subcontract_opportunities_top_agencies(subs: DataFrame, base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Subcontractors of primes that win work from the top agencies."""
    scope_df = top_agencies(base, k) if scope is None else scope
    primes = known_primes(restrict_to_agencies(base, scope_df, bounded=scope is None))
    kept = subs.join(primes, PRIME_UEI, "left_semi")
    g = kept.groupBy(PRIME_UEI, SUB_UEI).agg(row_count("subawards"), F.sum(SUB_AMOUNT).alias("subaward_total"))
    return order_report(g, [("subaward_total", "desc"), ("subawards", "desc"), (PRIME_UEI, "asc"), (SUB_UEI, "asc")])


# ---------------------------------------------------------------- estimates


def approx_distinct_recipients_by_agency(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct recipients per agency (HyperLogLog++, relative error ``rsd``)."""
    g = transactions.groupBy(AGENCY).agg(F.approx_count_distinct(RECIPIENT_UEI, rsd).alias("approx_recipients"))
    return order_report(g, [(AGENCY, "asc")])


def approx_obligation_quantiles_by_agency(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per named agency.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of about 1/accuracy.
    """
    q = F.percentile_approx(AMOUNT, [0.5, 0.9, 0.99], accuracy)
    g = base.where(F.col(AGENCY).isNotNull()).groupBy(AGENCY).agg(q.alias("_q"))
    g = g.select(
        AGENCY,
        F.col("_q")[0].alias("median_amount"),
        F.col("_q")[1].alias("p90_amount"),
        F.col("_q")[2].alias("p99_amount"),
    )
    return order_report(g, [(AGENCY, "asc")])


# ---------------------------------------------------------------- market structure


def agency_market_concentration(base: DataFrame, top: int = 4) -> DataFrame:
    """How concentrated each agency's spending is among its contractors.

    Per agency (NULL a group), over recipients with a known id and a positive
    net total: their number, the Herfindahl-Hirschman index of their shares
    (0-10000: 10000 * sum(t^2) / (sum t)^2) and the percentage won by the
    ``top`` largest. The per-recipient aggregate is written once and read by
    both the index and the top-``top`` branch; the top branch limits every
    split to ``top`` rows per agency before its shuffle.
    """
    per_recipient = materialized(
        base.where(F.col(RECIPIENT_UEI).isNotNull()).groupBy(AGENCY, RECIPIENT_UEI).agg(total(AMOUNT, "_t")),
        "recipient-totals",
    ).where(F.col("_t") > 0)
    index = per_recipient.groupBy(AGENCY).agg(
        F.count(F.lit(1)).alias("recipients"),
        F.sum("_t").alias("_sum"),
        F.sum(F.col("_t") * F.col("_t")).alias("_sq"),
    )
    order = [F.col("_t").desc(), F.col(RECIPIENT_UEI).asc()]
    leaders = top_k_per_group(per_recipient, AGENCY, order, top).groupBy(AGENCY).agg(F.sum("_t").alias("_top"))
    out = index.join(leaders, index[AGENCY].eqNullSafe(leaders[AGENCY]), "inner").drop(leaders[AGENCY])
    out = out.select(
        AGENCY,
        "recipients",
        F.round(F.lit(10000.0) * F.col("_sq") / (F.col("_sum") * F.col("_sum")), 2).alias("hhi"),
        percent_of("_top", "_sum").alias(f"top{top}_percentage"),
    )
    return order_report(out, [("hhi", "desc"), (AGENCY, "asc")])


def sub_agency_spending(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency: spending of each awarding sub-agency (office) and its share of the agency."""
    g = breakdown(base, [_dim("awarding_sub_agency_name")], scope, k)
    g = g.select(AGENCY, "awarding_sub_agency_name", TOTAL, COUNT, percent_of(TOTAL, AGENCY_TOTAL).alias("percentage_of_agency"))
    return order_report(g, [(AGENCY, "asc"), (TOTAL, "desc"), ("awarding_sub_agency_name", "asc")])


def naics_small_business_share(base: DataFrame) -> DataFrame:
    """Per industry code (as text, NULL a group): spending, small-business spending and its share."""
    small = F.col(BUSINESS_SIZE) == F.lit("SMALL BUSINESS")
    g = base.groupBy(code_as_text(NAICS).alias(NAICS)).agg(
        total(),
        F.coalesce(F.sum(F.when(small, F.col(AMOUNT))), F.lit(0.0)).alias("small_business_obligation"),
    )
    g = g.withColumn("small_business_percentage", percent_of("small_business_obligation", TOTAL))
    return order_report(g, [(TOTAL, "desc"), (NAICS, "asc")])


def recipient_fiscal_year_growth(base: DataFrame) -> DataFrame:
    """Per known recipient and fiscal year: spending, the previous year's, and the change.

    The window runs over one recipient's yearly totals (a handful of rows per
    recipient), after the aggregate has removed the transactions.
    """
    g = base.where(F.col(RECIPIENT_UEI).isNotNull()).groupBy(RECIPIENT_UEI, FISCAL_YEAR).agg(total())
    w = Window.partitionBy(RECIPIENT_UEI).orderBy(F.col(FISCAL_YEAR).asc_nulls_last())
    prev_year = F.lag(FISCAL_YEAR).over(w)
    prev_total = F.lag(TOTAL).over(w)
    g = g.select(
        RECIPIENT_UEI,
        FISCAL_YEAR,
        TOTAL,
        F.when(prev_year == F.col(FISCAL_YEAR) - 1, prev_total).alias("previous_year_obligation"),
    ).withColumn("change", F.col(TOTAL) - F.col("previous_year_obligation"))
    return order_report(g, [(RECIPIENT_UEI, "asc"), (FISCAL_YEAR, "asc")])


def set_aside_naics_spending(base: DataFrame, scope: Scope = None, k: int = 3) -> DataFrame:
    """Per top agency: spending per set-aside type (NULL counted as none used) and industry code."""
    g = breakdown(base, [_set_aside_label(), code_as_text(NAICS).alias(NAICS)], scope, k)
    g = g.select(AGENCY, "set_aside", NAICS, TOTAL, COUNT)
    return order_report(g, [(AGENCY, "asc"), ("set_aside", "asc"), (TOTAL, "desc"), (NAICS, "asc")])


def new_recipients_by_fiscal_year(base: DataFrame) -> DataFrame:
    """Per agency and fiscal year: recipients first seen with that agency in that year.

    Each known recipient's first fiscal year with an agency comes from one
    aggregate per (agency, recipient); a second aggregate counts them.
    """
    first = (
        base.where(F.col(RECIPIENT_UEI).isNotNull() & F.col(FISCAL_YEAR).isNotNull())
        .groupBy(AGENCY, RECIPIENT_UEI)
        .agg(F.min(FISCAL_YEAR).alias(FISCAL_YEAR))
    )
    g = first.groupBy(AGENCY, FISCAL_YEAR).agg(F.count(F.lit(1)).alias("new_recipients"))
    return order_report(g, [(AGENCY, "asc"), (FISCAL_YEAR, "asc")])


def recipient_retention(rows: DataFrame) -> DataFrame:
    """Per agency and fiscal year: recipients that win there again in the next fiscal year, and their share.

    The year after the latest one cannot be judged and gives NULL. Copies of a row change nothing.
    """
    wins = rows.select(AGENCY, FISCAL_YEAR, RECIPIENT_UEI).dropna().distinct()
    again = wins.select(AGENCY, (F.col(FISCAL_YEAR) - 1).alias(FISCAL_YEAR), RECIPIENT_UEI, F.lit(1).alias("_again"))
    years = wins.select((F.col(FISCAL_YEAR) - 1).alias(FISCAL_YEAR), F.lit(True).alias("_judged")).distinct()
    g = wins.join(again, [AGENCY, FISCAL_YEAR, RECIPIENT_UEI], "left").groupBy(AGENCY, FISCAL_YEAR)
    g = g.agg(F.count(F.lit(1)).alias("recipients"), F.count("_again").alias("_returning")).join(years, FISCAL_YEAR, "left")
    returning = F.when(F.col("_judged"), F.col("_returning"))
    return g.select(
        AGENCY,
        FISCAL_YEAR,
        "recipients",
        returning.alias("returning_recipients"),
        percent_of(returning, F.col("recipients")).alias("retention_percentage"),
    )


# Award-size bands, in dollars: micro-purchase, up to the simplified acquisition
# threshold, up to one million, and above.
AMOUNT_BANDS = ((10000.0, "under 10K"), (250000.0, "10K to 250K"), (1000000.0, "250K to 1M"))


def award_size_distribution(base: DataFrame) -> DataFrame:
    """Per agency: transactions and spending per award-size band of the obligated amount.

    Negative amounts (deobligations) form their own band.
    """
    amount = F.col(AMOUNT)
    band = F.when(amount < 0, F.lit("negative"))
    for upper, label in AMOUNT_BANDS:
        band = band.when(amount < F.lit(upper), F.lit(label))
    band = band.otherwise(F.lit("1M and over"))
    order = F.when(amount < 0, F.lit(0))
    for i, (upper, _) in enumerate(AMOUNT_BANDS, start=1):
        order = order.when(amount < F.lit(upper), F.lit(i))
    order = order.otherwise(F.lit(len(AMOUNT_BANDS) + 1))
    g = base.groupBy(AGENCY, band.alias("band"), order.alias("band_order")).agg(row_count(), total())
    return order_report(g, [(AGENCY, "asc"), ("band_order", "asc")]).drop("band_order")
