"""Runnable jobs over a folder of staged tables.

Each job takes ``(spark, tables_dir)``, reads the whole ``naics_extract``,
``psc_extract`` and, where needed, ``subawards`` or ``extract_files`` tables
from that folder, and returns the result as a lazy DataFrame. The defaults
are the ones the analyses use: the top 3 agencies, fiscal year 2024, PSC
R401, the three fixed departments, and the sample keyword list below.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import amounts
from spendlens.functions.text import code_as_text as code_text
from spendlens.operators import aggregate, filters, order, prepare, quality, scope, versions
from spendlens.plans import contractors, report_sets, reports, research, searches
from spendlens.plans.base import dashboard_base, notebook_base
from spendlens.schema import (
    AGENCY,
    AMOUNT,
    BUSINESS_SIZE,
    DESCRIPTION,
    FISCAL_YEAR,
    IDC_TYPE,
    IDV_TYPE,
    MODIFIED,
    NAICS,
    ORG_TYPE,
    PRICING,
    PSC,
    PURCHASE_CARD,
    RAW_AMOUNT,
    RECIPIENT_NAME,
    RECIPIENT_UEI,
    SAP,
    SET_ASIDE,
    SOURCE,
    TOTAL,
    COUNT,
    TXN_KEY,
)
from spendlens.session import scratch_folder
from spendlens.sources import batches, extracts, sinks
from spendlens.sources.tables import read_extracts, read_table, table_path
from spendlens.streaming import alerts
from spendlens.streaming import jobs as streaming

# Sample search used by the keyword jobs: comma-separated regular expressions.
SAMPLE_KEYWORDS = "cloud, ,help.*desk,étude,widget"

ROW_ID = [SOURCE, TXN_KEY, MODIFIED]


def _dashboard(spark: SparkSession, root: str, keywords: str | None = None) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return dashboard_base(naics, psc, keywords)


def _notebook(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The deduplicated transactions with agency, amount and the given columns."""
    naics, psc = read_extracts(spark, root)
    return notebook_base(naics, psc, columns)


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return prepare.combine_extracts(naics, psc, tag=True)


# ---------------------------------------------------------------- row-level building blocks


def coerce_amount(spark: SparkSession, root: str) -> DataFrame:
    df = _tagged(spark, root)
    return df.select(*ROW_ID, F.col(RAW_AMOUNT).alias("raw_amount"), amounts.parse_amount(RAW_AMOUNT).alias(AMOUNT))


def fill_missing_amount(spark: SparkSession, root: str) -> DataFrame:
    df = prepare.coerce_amount(_tagged(spark, root)).transform(prepare.fill_missing_amount)
    return df.select(*ROW_ID, AMOUNT)


def drop_missing_amount(spark: SparkSession, root: str) -> DataFrame:
    df = prepare.coerce_amount(_tagged(spark, root)).transform(prepare.drop_missing_amount)
    return df.select(*ROW_ID, AMOUNT)


def cap_amount(spark: SparkSession, root: str) -> DataFrame:
    df = prepare.coerce_amount(_tagged(spark, root)).transform(prepare.cap_amount)
    return df.select(*ROW_ID, AMOUNT)


def fill_set_aside(spark: SparkSession, root: str) -> DataFrame:
    return prepare.fill_set_aside(_tagged(spark, root)).select(*ROW_ID, SET_ASIDE)


def code_as_text(spark: SparkSession, root: str) -> DataFrame:
    return prepare.code_as_text(_tagged(spark, root)).select(*ROW_ID, NAICS)


def filter_keywords(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_keywords(_tagged(spark, root), SAMPLE_KEYWORDS).select(*ROW_ID, DESCRIPTION)


def filter_codes(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_codes(_tagged(spark, root)).select(*ROW_ID, PSC)


def filter_agencies(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_agencies(_tagged(spark, root)).select(*ROW_ID, AGENCY)


def filter_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_fiscal_year(_tagged(spark, root)).select(*ROW_ID, FISCAL_YEAR)


def filter_known_agency(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_known_agency(_tagged(spark, root)).select(*ROW_ID, AGENCY)


def filter_sap_reported(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_sap_reported(_tagged(spark, root)).select(*ROW_ID, SAP)


def combine_extracts(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return prepare.combine_extracts(naics, psc)


def combine_extracts_distinct(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return prepare.combine_extracts_distinct(naics, psc)


# ---------------------------------------------------------------- grouped building blocks


def spend_by(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.spend_by(_dashboard(spark, root), AGENCY, PSC)


def recipient_attributes(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.recipient_attributes(_dashboard(spark, root))


def distinct_naics_codes(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.distinct_naics_codes(read_table(spark, root, "naics_extract"))


def distinct_psc_codes(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.distinct_psc_codes(read_table(spark, root, "psc_extract"))


def share_within_agency(spark: SparkSession, root: str) -> DataFrame:
    return reports.pricing_share_within_agency(_dashboard(spark, root))


def order_report(spark: SparkSession, root: str) -> DataFrame:
    rows = reports.agency_all_naics_spending(_notebook(spark, root, NAICS))
    keys = [(AGENCY, "desc"), (TOTAL, "desc"), (COUNT, "desc"), (NAICS, "asc")]
    numbered = order.number_rows(rows, keys, "position")
    return numbered.select("position", AGENCY, NAICS, TOTAL, COUNT).orderBy("position")


def top_agencies(spark: SparkSession, root: str) -> DataFrame:
    top = scope.top_agencies(_dashboard(spark, root), k=3)
    return top.select(F.col("rank").cast("int").alias("rank"), AGENCY, TOTAL, COUNT).orderBy("rank")


def percent_of(spark: SparkSession, root: str) -> DataFrame:
    return reports.small_business_percent(_dashboard(spark, root))


def restrict_to_top_agencies(spark: SparkSession, root: str) -> DataFrame:
    rows = scope.restrict_to_top_agencies(_dashboard(spark, root), k=3)
    return rows.select(*ROW_ID, AGENCY, AMOUNT)


def restrict_to_extract_codes(spark: SparkSession, root: str) -> DataFrame:
    naics = read_table(spark, root, "naics_extract")
    rows = scope.restrict_to_extract_codes(_dashboard(spark, root), naics, NAICS, as_text=True)
    return rows.select(*ROW_ID, code_text(NAICS).alias(NAICS))


def restrict_to_known_primes(spark: SparkSession, root: str) -> DataFrame:
    subs = read_table(spark, root, "subawards")
    return scope.restrict_to_known_primes(subs, _notebook(spark, root, RECIPIENT_UEI))


def join_agency_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_totals_join(_notebook(spark, root, BUSINESS_SIZE, FISCAL_YEAR))


def attach_pool_total(spark: SparkSession, root: str) -> DataFrame:
    return reports.set_aside_by_pool(_notebook(spark, root, SET_ASIDE))


# ---------------------------------------------------------------- dashboard reports


def agency_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_spending(_dashboard(spark, root))


def agency_naics_spending(spark: SparkSession, root: str) -> DataFrame:
    naics = read_table(spark, root, "naics_extract")
    return reports.agency_naics_spending(_dashboard(spark, root), naics)


def agency_psc_spending(spark: SparkSession, root: str) -> DataFrame:
    psc = read_table(spark, root, "psc_extract")
    return reports.agency_psc_spending(_dashboard(spark, root), psc)


def business_size_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.business_size_share(_dashboard(spark, root))


def set_aside_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.set_aside_share(_dashboard(spark, root))


def top_recipients(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_recipients(_dashboard(spark, root))


def sap_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.sap_utilization(_dashboard(spark, root))


def award_type_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.award_type_spending(_dashboard(spark, root))


# ---------------------------------------------------------------- notebook reports


def agency_spending_notebook(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_spending(_notebook(spark, root), keep_null=False)


def agency_all_naics_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_all_naics_spending(_notebook(spark, root, NAICS))


def agency_single_psc_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_single_psc_spending(_notebook(spark, root, PSC))


def business_size_year_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.business_size_year_spending(_notebook(spark, root, BUSINESS_SIZE, FISCAL_YEAR))


def business_size_year_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.business_size_year_share(_notebook(spark, root, BUSINESS_SIZE, FISCAL_YEAR))


def set_aside_pool_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.set_aside_pool_share(_notebook(spark, root, SET_ASIDE))


def top_recipients_notebook(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_recipients(_notebook(spark, root, RECIPIENT_UEI, RECIPIENT_NAME, BUSINESS_SIZE, ORG_TYPE))


def subcontract_opportunities(spark: SparkSession, root: str) -> DataFrame:
    subs = read_table(spark, root, "subawards")
    return reports.subcontract_opportunities(subs, _notebook(spark, root, RECIPIENT_UEI))


def idv_type_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.idv_type_spending(_notebook(spark, root, IDV_TYPE))


def idc_type_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.idc_type_spending(_notebook(spark, root, IDC_TYPE))


def contract_pricing_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.contract_pricing_spending(_notebook(spark, root, PRICING))


def purchase_card_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_card_spending(_notebook(spark, root, PURCHASE_CARD))


# ---------------------------------------------------------------- further analyses


def keyword_agency_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.keyword_agency_spending(_dashboard(spark, root), SAMPLE_KEYWORDS)


def keyword_match_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.keyword_match_summary(_dashboard(spark, root), SAMPLE_KEYWORDS)


def agency_fiscal_year_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_fiscal_year_spending(_dashboard(spark, root))


def agency_recipient_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_recipient_spending(_dashboard(spark, root))


def top_recipients_per_agency(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_recipients_per_agency(_dashboard(spark, root), k=10)


def subcontract_opportunities_top_agencies(spark: SparkSession, root: str) -> DataFrame:
    subs = read_table(spark, root, "subawards")
    return reports.subcontract_opportunities_top_agencies(subs, _dashboard(spark, root))


def naics_psc_cross_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.naics_psc_cross_spending(_dashboard(spark, root))


def set_aside_fiscal_year_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.set_aside_fiscal_year_spending(_dashboard(spark, root))


def recipient_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return aggregate.recipient_attribute_conflicts(prepare.combine_extracts(naics, psc))


def approx_distinct_recipients_by_agency(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return reports.approx_distinct_recipients_by_agency(prepare.combine_extracts(naics, psc))


def approx_obligation_quantiles_by_agency(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_obligation_quantiles_by_agency(_notebook(spark, root))


# ---------------------------------------------------------------- report sets


def dashboard_reports(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "dashboard")
    return report_sets.run_dashboard(
        spark, table_path(root, "naics_extract"), table_path(root, "psc_extract"), None, 3, out
    )


def notebook_reports(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "notebook")
    return report_sets.run_notebook(
        spark,
        table_path(root, "naics_extract"),
        table_path(root, "psc_extract"),
        table_path(root, "subawards"),
        out_root=out,
    )


def export_report(spark: SparkSession, root: str) -> DataFrame:
    report, name = "agency_spending", report_sets.DASHBOARD_NAMES["agency_spending"]
    numbered = report_sets.numbered_reports({report: reports.agency_spending(_dashboard(spark, root))})
    labels, rows = report_sets.DASHBOARD_LABELS[report], numbered.sizes()[report]
    path, rows = sinks.export_report(numbered.report(report), scratch_folder(spark, "export"), name, labels, rows=rows)
    return spark.createDataFrame([(name, path, rows)], "name string, path string, row_count bigint")


def export_bundle(spark: SparkSession, root: str) -> DataFrame:
    report_set = report_sets.dashboard_reports(*read_extracts(spark, root))
    named = {report_sets.DASHBOARD_NAMES[n]: df for n, df in report_set.items()}
    return sinks.export_bundle(named, scratch_folder(spark, "bundle"), spark=spark)


# ---------------------------------------------------------------- raw download files


def _landed(spark: SparkSession, root: str, fmt: str | None) -> tuple[str, DataFrame]:
    files = read_table(spark, root, "extract_files")
    if fmt is not None:
        files = files.where(F.col("file_format") == fmt)
    folder = scratch_folder(spark, "downloads")
    extracts.write_files(files, folder)
    return folder, files


def read_csv_extract(spark: SparkSession, root: str) -> DataFrame:
    folder, _ = _landed(spark, root, "csv")
    return extracts.read_csv_extract(spark, folder)


def read_xlsx_extract(spark: SparkSession, root: str) -> DataFrame:
    folder, _ = _landed(spark, root, "xlsx")
    return extracts.read_xlsx_extract(spark, folder)


def load_extract(spark: SparkSession, root: str) -> DataFrame:
    folder, _ = _landed(spark, root, None)
    return extracts.load_extract(spark, folder)


def ingest_extract_files(spark: SparkSession, root: str) -> DataFrame:
    folder, files = _landed(spark, root, None)
    records = extracts.decoded_records(spark, folder, extracts.DOWNLOAD_COLUMNS)
    staged, quarantine = extracts.stage_transactions(records, files.select("file_id", "file_name"))
    out = scratch_folder(spark, "staging")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    staged.write.mode("overwrite").parquet(f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions")


def validate_extract_schema(spark: SparkSession, root: str) -> DataFrame:
    folder, files = _landed(spark, root, None)
    checks = extracts.validate_files(spark, folder)
    ids = files.select("file_id", F.col("file_name").alias("source_file"))
    return checks.join(ids, "source_file").select(
        "file_id", F.col("source_file").alias("file_name"), "missing_columns", "extra_columns", "data_rows", "short_rows", "status"
    ).orderBy("file_id")


# ---------------------------------------------------------------- versions and quality


def upsert_transactions(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    table = scratch_folder(spark, "transactions")
    for batch, download in enumerate((naics, psc)):
        batches.write_batch(download, table, batch)
    return batches.current_rows(spark, table)


def transaction_corrections(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return versions.transaction_corrections(prepare.combine_extracts(naics, psc))


def quarantine_unparseable_amounts(spark: SparkSession, root: str) -> DataFrame:
    rows = quality.unparseable_amounts(_tagged(spark, root)).select(*ROW_ID, F.col(RAW_AMOUNT).alias("raw_amount"))
    out = scratch_folder(spark, "quarantine")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def amount_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.amount_quality(_tagged(spark, root))


def extract_overlap_summary(spark: SparkSession, root: str) -> DataFrame:
    naics, psc = read_extracts(spark, root)
    return versions.overlap_summary(naics, psc)


# ---------------------------------------------------------------- streaming


def _download_streams(spark: SparkSession, root: str) -> DataFrame:
    return streaming.stacked(*(streaming.table_stream(spark, root, name) for name in ("naics_extract", "psc_extract")))


def streaming_agency_spending(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_folder(spark, "stream-agency-totals")
    query = streaming.start_agency_totals(_download_streams(spark, root), f"{run}/out", f"{run}/checkpoint", True)
    streaming.wait(query)
    return batches.last_batch(spark, f"{run}/out").orderBy(*scope.rank_order())


def streaming_keyword_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_folder(spark, "stream-keyword-alerts")
    query = streaming.start_keyword_alerts(
        _download_streams(spark, root), SAMPLE_KEYWORDS, [*ROW_ID, DESCRIPTION], f"{run}/out", f"{run}/checkpoint", True
    )
    streaming.wait(query)
    return streaming.rows_from_sink(spark, f"{run}/out")


def streaming_distinct_transactions(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_folder(spark, "stream-distinct")
    naics, psc = (streaming.table_stream(spark, root, name) for name in ("naics_extract", "psc_extract"))
    rows = naics.unionByName(psc.select(*naics.columns))
    query = streaming.start_distinct_rows(rows, f"{run}/out", f"{run}/checkpoint", True)
    streaming.wait(query)
    return streaming.rows_from_sink(spark, f"{run}/out")


def streaming_upsert_transactions(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_folder(spark, "stream-upsert")
    naics, psc = (streaming.table_stream(spark, root, name) for name in ("naics_extract", "psc_extract"))
    query = streaming.start_upsert(naics.unionByName(psc.select(*naics.columns)), f"{run}/table", f"{run}/checkpoint", True)
    streaming.wait(query)
    return batches.current_rows(spark, f"{run}/table")


def streaming_top_agency_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each day after which other agencies were the three highest-spending ones, as transactions stream in."""
    run = scratch_folder(spark, "stream-top-agencies")
    streaming.wait(alerts.start_top_agency_alerts(_download_streams(spark, root), f"{run}/out", f"{run}/checkpoint", 3, True))
    return alerts.top_agency_alerts(spark, f"{run}/out")


# ---------------------------------------------------------------- market structure


def agency_market_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.agency_market_concentration(_dashboard(spark, root))


def sub_agency_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.sub_agency_spending(_dashboard(spark, root))


def naics_small_business_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.naics_small_business_share(_dashboard(spark, root))


def recipient_fiscal_year_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.recipient_fiscal_year_growth(_dashboard(spark, root))


def set_aside_naics_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.set_aside_naics_spending(_dashboard(spark, root))


def new_recipients_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_recipients_by_fiscal_year(_dashboard(spark, root))


def award_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.award_size_distribution(_dashboard(spark, root))


def recipient_retention_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Share of each agency's recipients of a fiscal year that win there again in the next one."""
    columns = (AGENCY, FISCAL_YEAR, RECIPIENT_UEI)
    naics, psc = (read_table(spark, root, name).select(*columns) for name in ("naics_extract", "psc_extract"))
    return reports.recipient_retention(naics.unionByName(psc))


def award_history(spark: SparkSession, root: str) -> DataFrame:
    """Who bought what from whom with each award, over which time and for how much, corrections applied."""
    naics, psc = read_extracts(spark, root)
    return research.award_history(prepare.combine_extracts(naics, psc))


def competitor_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The competitors of the recipient with the most transactions, in the markets they share."""
    return research.competitor_comparison(_dashboard(spark, root))


def keyword_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Further search words: those typical of the descriptions that the sample keywords match."""
    naics, psc = read_extracts(spark, root)
    return research.keyword_suggestions(prepare.combine_extracts(naics, psc), SAMPLE_KEYWORDS)


def award_amount_changes(spark: SparkSession, root: str) -> DataFrame:
    """How far modifications moved each award's total from its base action, to spot contracts that grow."""
    return research.award_amount_changes(prepare.combine_extracts(*read_extracts(spark, root)))


def subaward_prime_value(spark: SparkSession, root: str) -> DataFrame:
    """What each subaward's prime award was worth on the subaward's date, and the subcontractor's share of it."""
    return research.subaward_prime_value(read_table(spark, root, "subawards"), prepare.combine_extracts(*read_extracts(spark, root)))


def agency_trailing_year_spending(spark: SparkSession, root: str) -> DataFrame:
    """Each agency's spending over the last 12 months, month by month."""
    return research.agency_trailing_year_spending(_dashboard(spark, root))


def recipient_id_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The likely contractor of every transaction that names no contractor id."""
    return contractors.recipient_id_suggestions(prepare.combine_extracts(*read_extracts(spark, root)))


def code_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Which industry and product codes contractors sell together to an agency."""
    return contractors.code_combinations(prepare.combine_extracts(*read_extracts(spark, root)))


def contractor_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """Key players among primes and subcontractors."""
    return contractors.contractor_network_rank(read_table(spark, root, "subawards"))


def saved_search_digest(spark: SparkSession, root: str) -> DataFrame:
    """The agencies that spend most on what each saved search looks for; keywords that can't be used give a warning."""
    saved = read_table(spark, root, "saved_searches")
    unusable = searches.search_keywords(saved).where("keyword is not null and not valid").select("keyword").distinct()
    for row in unusable.limit(20).collect():
        warnings.warn(f"no valid regular expression, finds nothing: {row['keyword']}", stacklevel=2)
    return searches.saved_search_digest(_dashboard(spark, root), saved)
