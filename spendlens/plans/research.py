"""Market research beyond totals: whole awards, competitors, and further search words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.amounts import dashboard_amount
from spendlens.functions.measures import percent_of
from spendlens.functions.text import any_keyword_pattern, code_as_text, matches, split_keywords
from spendlens.operators.order import order_report
from spendlens.operators.versions import latest_versions
from spendlens.schema import AGENCY, AMOUNT, COUNT, DESCRIPTION, MODIFIED, NAICS, PSC, RAW_AMOUNT, RECIPIENT_UEI, SUB_AMOUNT, SUB_UEI, TOTAL, TXN_KEY
from spendlens.session import materialized

AWARD_KEY, ACTION_DATE, MODIFICATION = "contract_award_unique_key", "action_date", "modification_number"
PRIME_AWARD = "prime_award_unique_key"
#: A run of letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def current_transactions(rows: DataFrame, *columns: str) -> DataFrame:
    """The latest version of each transaction, once, with its cleaned ``amount`` and ``columns``."""
    columns = tuple(dict.fromkeys([*columns, RAW_AMOUNT]))
    current = latest_versions(rows.select(TXN_KEY, MODIFIED, *columns), ties=columns)
    return current.withColumn(AMOUNT, dashboard_amount(RAW_AMOUNT))


def award_history(rows: DataFrame) -> DataFrame:
    """One row per award: its parties and codes by its last transaction, its dates, count and total.

    Only the latest version of each transaction counts, once. A hot award is summed up
    within every split before the shuffle.
    """
    parties = (AGENCY, RECIPIENT_UEI, NAICS, PSC)
    columns = (AWARD_KEY, ACTION_DATE, RAW_AMOUNT, *parties)
    current = current_transactions(rows, *columns).withColumn(NAICS, code_as_text(NAICS))
    g = current.groupBy(AWARD_KEY).agg(
        F.max_by(F.struct(*parties), F.struct(ACTION_DATE, MODIFIED, TXN_KEY)).alias("_last"),
        F.min(ACTION_DATE).alias("first_action_date"),
        F.max(ACTION_DATE).alias("last_action_date"),
        F.count(F.lit(1)).alias(COUNT),
        F.sum(AMOUNT).alias(TOTAL),
    )
    return g.select(AWARD_KEY, "_last.*", "first_action_date", "last_action_date", COUNT, TOTAL)


def award_amount_changes(rows: DataFrame) -> DataFrame:
    """How far the modifications of each award moved its total from the base action (modification 0)."""
    current = current_transactions(rows, AWARD_KEY, MODIFICATION)
    modified = F.coalesce(F.col(MODIFICATION) != "0", F.lit(True))
    g = current.groupBy(AWARD_KEY).agg(
        F.sum(F.when(~modified, F.col(AMOUNT))).alias("base_obligation"),
        F.count_if(modified).alias("modifications"),
        F.coalesce(F.sum(F.when(modified, F.col(AMOUNT))), F.lit(0.0)).alias("obligation_change"),
        F.sum(AMOUNT).alias(TOTAL),
    )
    change = F.when(F.col("base_obligation") > 0, percent_of("obligation_change", "base_obligation"))
    return order_report(g.withColumn("change_percentage", change), [("obligation_change", "desc"), (AWARD_KEY, "asc")])


def subaward_prime_value(subs: DataFrame, rows: DataFrame) -> DataFrame:
    """What each subaward's prime award had been worth by the subaward's date, and the subaward's share of it.

    This is an as-of join: the days with transactions and the days asked for are put in one order per
    award, and a running sum gives the value on each. Both are summed up by day first, so an
    award never has more rows there than days, however many transactions or subawards it has.
    """
    day, asked = "subaward_action_date", subs.select(F.col(PRIME_AWARD).alias("_award"), F.col("subaward_action_date").alias("_day"))
    spent = current_transactions(rows, AWARD_KEY, ACTION_DATE).groupBy(F.col(AWARD_KEY).alias("_award"), F.col(ACTION_DATE).alias("_day"))
    spent = spent.agg(F.sum(AMOUNT).alias("_amount"), F.max(ACTION_DATE).alias("_spent_on"))
    days = spent.unionByName(asked.distinct(), allowMissingColumns=True).groupBy("_award", "_day")
    days = days.agg(F.sum("_amount").alias("_amount"), F.max("_spent_on").alias("_spent_on"), F.count_if(F.col("_spent_on").isNull()).alias("_asked"))
    award = Window.partitionBy("_award")
    so_far = award.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.max("_spent_on").over(award).isNotNull()
    worth = days.select(
        F.col("_award").alias(PRIME_AWARD),
        F.col("_day").alias(day),
        "_asked",
        F.when(known, F.coalesce(F.sum("_amount").over(so_far), F.lit(0.0))).alias("prime_obligation"),
        F.max("_spent_on").over(so_far).alias("last_prime_action_date"),
    )
    amount = F.when(~F.isnan(SUB_AMOUNT) & (F.abs(SUB_AMOUNT) != float("inf")), F.col(SUB_AMOUNT))
    share = F.when(F.col("prime_obligation") > 0, percent_of(amount, "prime_obligation"))
    columns = ["subaward_report_id", "subaward_number", PRIME_AWARD, SUB_UEI, day, SUB_AMOUNT]
    found = subs.select(*columns).join(worth.where("_asked > 0").drop("_asked"), [PRIME_AWARD, day], "left")
    return found.select(*columns, "prime_obligation", "last_prime_action_date", share.alias("subaward_percentage"))


def agency_trailing_year_spending(base: DataFrame) -> DataFrame:
    """Each agency's spending by month, and over the 12 months up to it, months without a transaction included.

    Only sums by agency and month are sorted, so a large agency costs no more than a small one.
    """
    index = (F.year(ACTION_DATE) * 12 + F.month(ACTION_DATE) - 1).alias("_month")
    sums = materialized(base.groupBy(AGENCY, index).agg(F.sum(AMOUNT).alias("_sum"), F.count(F.lit(1)).alias("_n")), "months")
    latest = sums.where("_month is not null").agg(F.max("_month")).scalar()
    months = Window.partitionBy(AGENCY).orderBy("_month")
    until = F.coalesce(F.lead("_month").over(months) - 1, latest)
    filled = sums.where("_month is not null").withColumn("_until", until).select("*", F.explode(F.sequence("_month", "_until")).alias("_at"))
    here = F.col("_at") == F.col("_month")
    filled = filled.select(AGENCY, F.col("_at").alias("_month"), *[F.when(here, F.col(c)).otherwise(0).alias(c) for c in ("_sum", "_n")])
    year = months.rangeBetween(-11, Window.currentRow)
    found = filled.select(
        AGENCY,
        F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)).alias("month"),
        F.col("_sum").alias("month_obligation"),
        F.sum("_sum").over(year).alias("trailing_obligation"),
        F.sum("_n").over(year).alias("trailing_transactions"),
        "_month",
    )
    before = F.lag("trailing_obligation", 12).over(months).alias("previous_obligation")
    return order_report(found.select("*", before).drop("_month"), [(AGENCY, "asc"), ("month", "asc")])


def competitor_comparison(base: DataFrame, company: str | None = None) -> DataFrame:
    """Who else sells in the markets of ``company``, and what both won there.

    A market is an agency and an industry code. Without ``company`` it is the recipient
    with the most transactions. The base is read once; the rest works on its sums by
    market and recipient.
    """
    sums = base.where(F.col(RECIPIENT_UEI).isNotNull()).groupBy(AGENCY, code_as_text(NAICS).alias(NAICS), RECIPIENT_UEI)
    sums = materialized(sums.agg(F.sum(AMOUNT).alias("_total"), F.count(F.lit(1)).alias("_n")), "market-sums")
    if company is None:
        largest = sums.groupBy(RECIPIENT_UEI).agg(F.sum("_n").alias("_n")).orderBy(F.desc("_n"), RECIPIENT_UEI).first()
        company = largest[RECIPIENT_UEI] if largest else None
    is_company = F.col(RECIPIENT_UEI) == F.lit(company).cast("string")
    own = sums.where(is_company).select(AGENCY, NAICS, F.col("_total").alias("_own_total"), F.col("_n").alias("_own_n"))
    g = sums.where(~is_company).join(own, [AGENCY, NAICS]).groupBy(RECIPIENT_UEI)
    g = g.agg(
        F.count(F.lit(1)).alias("shared_markets"),
        F.sum("_total").alias("competitor_obligation"),
        F.sum("_n").alias("competitor_transactions"),
        F.sum("_own_total").alias("company_obligation"),
        F.sum("_own_n").alias("company_transactions"),
    )
    return order_report(g, [("competitor_obligation", "desc"), (RECIPIENT_UEI, "asc")])


def keyword_suggestions(rows: DataFrame, keywords: str) -> DataFrame:
    """Words of the descriptions that match ``keywords``, the most typical of them first.

    ``lift`` says how many times as common a word is in matching rows as in all rows. A
    row counts once for each of its words. One pass counts the words and, under NULL, the rows.
    """
    found = matches(DESCRIPTION, any_keyword_pattern(split_keywords(keywords))).cast("long")
    words = F.array_distinct(F.transform(F.regexp_extract_all(DESCRIPTION, F.lit(WORD), F.lit(0)), F.lower))
    told = rows.where(F.col(DESCRIPTION).isNotNull()).select(found.alias("_found"), words.alias("_words"))
    told = told.select("_found", F.explode(F.array_append("_words", F.lit(None).cast("string"))).alias("word"))
    counts = materialized(told.groupBy("word").agg(F.sum("_found").alias("matching_rows"), F.count(F.lit(1)).alias("all_rows")), "words")
    totals = counts.where("word is null").first()
    matching, every = (totals["matching_rows"], totals["all_rows"]) if totals else (0, 0)
    lift = (F.col("matching_rows") / F.lit(matching)) / (F.col("all_rows") / F.lit(every))
    g = counts.where("word is not null and matching_rows > 0").withColumn("lift", lift)
    return order_report(g, [("lift", "desc"), ("matching_rows", "desc"), ("word", "asc")])
