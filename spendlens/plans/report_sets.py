"""The two report sets: the dashboard's eight reports and the notebook's fourteen.

A report set is an insertion-ordered ``dict`` of report name to lazy
DataFrame. The cleaned base is read once, by a single grouping-sets aggregate
that is written to the checkpoint folder; every report reads its own small
slice of it. The agency scope is one k-row DataFrame shared by all scoped
reports, so the agencies are ranked once per run.

``long_form`` stacks a report set into one table of
``(report, position, row_number, key_1, key_2, total, n, percentage)``, with
``row_number`` the place of the row in its report's own order.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.order import SortKey, number_rows_counted
from spendlens.operators.scope import top_agencies
from spendlens.plans import reports
from spendlens.plans.base import dashboard_base, notebook_base
from spendlens.plans.grouped import GroupedInputs, grouped_inputs
from spendlens.session import finely_shuffled, materialized, run_concurrently
from spendlens.schema import (
    PRIME_OUTLAY,
    AGENCY,
    AWARD_TYPE,
    BUSINESS_SIZE,
    COUNT,
    FISCAL_YEAR,
    DEFAULT_PSC,
    DEFAULT_YEAR,
    FIXED_AGENCIES,
    IDC_TYPE,
    IDV_TYPE,
    NAICS,
    PRICING,
    PSC,
    PURCHASE_CARD,
    ORG_TYPE,
    RECIPIENT_NAME,
    RECIPIENT_UEI,
    SAP,
    SET_ASIDE,
    SUB_UEI,
    TOTAL,
)


@dataclass(frozen=True)
class Layout:
    """Where a report keeps its keys and measures, and its row order."""

    key_1: str
    key_2: str | None
    total: str
    n: str | None
    percentage: str | None
    order: tuple[SortKey, ...]


_AGENCY_RANK = ((TOTAL, "desc"), (COUNT, "desc"), (AGENCY, "asc"))


def _fixed_method(col: str) -> Layout:
    return Layout(AGENCY, col, TOTAL, COUNT, None, ((AGENCY, "asc"), (TOTAL, "desc"), (COUNT, "desc"), (col, "asc")))


LAYOUTS: dict[str, Layout] = {
    "agency_spending": Layout(AGENCY, None, TOTAL, COUNT, None, _AGENCY_RANK),
    "agency_naics_spending": Layout(AGENCY, NAICS, TOTAL, COUNT, None, ((AGENCY, "asc"), (NAICS, "asc"), (TOTAL, "desc"))),
    "agency_psc_spending": Layout(AGENCY, "psc_code", TOTAL, COUNT, None, ((AGENCY, "asc"), ("psc_code", "asc"), (TOTAL, "desc"))),
    "business_size_share": Layout(
        AGENCY, "business_size", TOTAL, None, "percentage_of_total",
        ((AGENCY, "asc"), ("business_size", "desc"), (TOTAL, "desc")),
    ),
    "set_aside_share": Layout(
        "agency", "set_aside", "set_aside_spending", None, "percentage_of_total_spending",
        (("agency", "asc"), ("set_aside_spending", "desc"), ("set_aside", "desc")),
    ),
    "top_recipients": Layout(RECIPIENT_UEI, None, TOTAL, COUNT, None, ((TOTAL, "desc"), (COUNT, "desc"), (RECIPIENT_UEI, "asc"))),
    "sap_utilization": Layout(
        AGENCY, SAP, TOTAL, COUNT, "percentage_of_obligation", ((AGENCY, "asc"), (SAP, "desc"), (TOTAL, "desc"))
    ),
    "award_type_spending": Layout(
        AGENCY, AWARD_TYPE, TOTAL, COUNT, None, ((AGENCY, "asc"), (AWARD_TYPE, "asc"), (TOTAL, "desc"), (COUNT, "desc"))
    ),
    "agency_spending_notebook": Layout(AGENCY, None, TOTAL, COUNT, None, _AGENCY_RANK),
    "agency_all_naics_spending": Layout(
        AGENCY, NAICS, TOTAL, COUNT, None, ((AGENCY, "desc"), (TOTAL, "desc"), (COUNT, "desc"), (NAICS, "asc"))
    ),
    "agency_single_psc_spending": Layout(AGENCY, PSC, TOTAL, COUNT, None, ((AGENCY, "desc"), (TOTAL, "desc"), (COUNT, "desc"))),
    "business_size_year_spending": Layout(
        AGENCY, BUSINESS_SIZE, TOTAL, COUNT, None, ((TOTAL, "desc"), (AGENCY, "asc"), (BUSINESS_SIZE, "asc"))
    ),
    "business_size_year_share": Layout(
        AGENCY, BUSINESS_SIZE, "size_obligation", None, "percentage_of_total", ((AGENCY, "asc"), (BUSINESS_SIZE, "desc"))
    ),
    "set_aside_pool_share": Layout(
        AGENCY, SET_ASIDE, TOTAL, None, "percentage_of_total", ((TOTAL, "desc"), (AGENCY, "asc"), (SET_ASIDE, "asc"))
    ),
    "top_recipients_notebook": Layout(RECIPIENT_UEI, None, TOTAL, COUNT, None, ((TOTAL, "desc"), (COUNT, "desc"), (RECIPIENT_UEI, "asc"))),
    "subcontract_opportunities": Layout(SUB_UEI, None, TOTAL, COUNT, None, ((TOTAL, "desc"), (COUNT, "desc"), (SUB_UEI, "asc"))),
    "idv_type_spending": _fixed_method(IDV_TYPE),
    "idc_type_spending": _fixed_method(IDC_TYPE),
    "contract_pricing_spending": _fixed_method(PRICING),
    "purchase_card_spending": _fixed_method(PURCHASE_CARD),
}

# Fixed place of each report in its set.
NOTEBOOK_ORDER = (
    "agency_spending_notebook",
    "agency_all_naics_spending",
    "agency_single_psc_spending",
    "business_size_year_spending",
    "business_size_year_share",
    "set_aside_pool_share",
    "top_recipients_notebook",
    "subcontract_opportunities",
    "sap_utilization",
    "award_type_spending",
    "idv_type_spending",
    "idc_type_spending",
    "contract_pricing_spending",
    "purchase_card_spending",
)

# Display names of the dashboard reports, in order, and their column labels.
DASHBOARD_NAMES = {
    "agency_spending": "Agency Spendings",
    "agency_naics_spending": "Agency Spending on NAICS Codes",
    "agency_psc_spending": "Agency Spending on PSC Codes",
    "business_size_share": "Agency Small Business Spending",
    "set_aside_share": "Agency Set-Aside Spending",
    "top_recipients": "Top Primes",
    "sap_utilization": "Agency SAP Utility",
    "award_type_spending": "Agency Preferred Buying Methods",
}
DASHBOARD_LABELS = {
    "agency_spending": ["Awarding Agency", "Total Spending", "Number of Transactions"],
    "agency_naics_spending": ["Awarding Agency", "NAICS Code", "Total Spending", "Number of Transactions"],
    "agency_psc_spending": ["Awarding Agency", "PSC Code", "Total Spending", "Number of Transactions"],
    "business_size_share": ["Awarding Agency", "Business Size", "Total Spending", "Percentage of Total Spending"],
    "set_aside_share": ["Awarding Agency", "Set-Aside", "Total Spending", "Percentage of Total Spending"],
    "top_recipients": [
        "Recipient Name", "Recipient UEI", "Total Spending", "Number of Transactions", "Business Size", "Organizational Type",
    ],
    "sap_utilization": ["Awarding Agency", "SAP Utility", "Total Spending", "Number of Transactions", "Percentage of Obligation"],
    "award_type_spending": ["Awarding Agency", "Award Type", "Number of Transactions", "Total Obligation"],
}

# The key sets the reports read: each report runs on one slice of a single
# grouping-sets aggregate of the base.
DASHBOARD_SETS = {
    "agency": (AGENCY,),
    "naics": (AGENCY, NAICS),
    "psc": (AGENCY, PSC),
    "size": (AGENCY, BUSINESS_SIZE),
    "set_aside": (AGENCY, SET_ASIDE),
    "recipient": (RECIPIENT_UEI, RECIPIENT_NAME, BUSINESS_SIZE, ORG_TYPE),
    "sap": (AGENCY, SAP),
    "award_type": (AGENCY, AWARD_TYPE),
}
NOTEBOOK_SETS = {
    "agency": (AGENCY,),
    "naics": (AGENCY, NAICS),
    "psc": (AGENCY, PSC),
    "size_year": (AGENCY, BUSINESS_SIZE, FISCAL_YEAR),
    "set_aside": (AGENCY, SET_ASIDE),
    "recipient": (RECIPIENT_UEI, RECIPIENT_NAME, BUSINESS_SIZE, ORG_TYPE),
    "sap": (AGENCY, SAP),
    "award_type": (AGENCY, AWARD_TYPE),
    "idv": (AGENCY, IDV_TYPE),
    "idc": (AGENCY, IDC_TYPE),
    "pricing": (AGENCY, PRICING),
    "card": (AGENCY, PURCHASE_CARD),
}


def dashboard_reports(
    naics: DataFrame,
    psc: DataFrame | None = None,
    keywords: str | Iterable[str] | None = None,
    k: int = 3,
) -> dict[str, DataFrame]:
    """The dashboard's eight reports over the (optionally keyword-filtered) base.

    The base is read once: one grouping-sets aggregate (see ``plans.grouped``)
    feeds every report. The agency scope is ranked on the filtered base; the
    NAICS and PSC code sets come from the unfiltered downloads. A report whose
    input column is absent is left out; if the filter leaves no rows, the set
    is empty.
    """
    return dashboard_reports_of(dashboard_inputs(dashboard_base(naics, psc, keywords)), naics, psc, k)


def dashboard_inputs(base: DataFrame) -> GroupedInputs:
    """The sums that the dashboard's reports read, from one pass over its base."""
    for c in (RECIPIENT_NAME, ORG_TYPE):
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    return grouped_inputs(base, DASHBOARD_SETS)


def dashboard_reports_of(
    inputs: GroupedInputs, naics: DataFrame, psc: DataFrame | None, k: int = 3, scope: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The dashboard's reports from its sums; of the downloads only their codes are read.

    ``scope`` holds the agencies to report on, by default the ``k`` top ones.
    """
    agencies = inputs.slice("agency")
    if agencies.isEmpty():
        return {}
    # The k-row scope is written once, so the reports read it instead of re-ranking.
    scope = scope if scope is not None else materialized(top_agencies(agencies, k), "scope")
    build = {
        "agency_spending": ("agency", lambda s: reports.agency_spending(s)),
        "agency_naics_spending": ("naics", lambda s: reports.agency_naics_spending(s, naics, scope, k)),
        "agency_psc_spending": ("psc", lambda s: reports.agency_psc_spending(s, psc, scope, k)),
        "business_size_share": ("size", lambda s: reports.business_size_share(s, scope, k)),
        "set_aside_share": ("set_aside", lambda s: reports.set_aside_share(s, scope, k)),
        "top_recipients": ("recipient", lambda s: reports.top_recipients(s)),
        "sap_utilization": ("sap", lambda s: reports.sap_utilization(s, scope, k)),
        "award_type_spending": ("award_type", lambda s: reports.award_type_spending(s, scope, k)),
    }
    return _available(build, inputs)


def _available(build: dict[str, tuple], inputs: GroupedInputs) -> dict[str, DataFrame]:
    """The reports whose columns the downloads have; a warning names each other one."""
    for name, (key, _) in build.items():
        if not inputs.has(key):
            warnings.warn(f"{name} is skipped: the downloads lack one of its columns", stacklevel=3)
    return {name: make(inputs.slice(key)) for name, (key, make) in build.items() if inputs.has(key)}


def notebook_reports(
    naics: DataFrame,
    psc: DataFrame | None = None,
    subs: DataFrame | None = None,
    agencies: Iterable[str] = FIXED_AGENCIES,
    year: int = DEFAULT_YEAR,
    psc_code: str = DEFAULT_PSC,
    k: int = 3,
) -> dict[str, DataFrame]:
    """The notebook's fourteen reports over the deduplicated base.

    The base is read once: one grouping-sets aggregate feeds every report. The
    subcontracting report runs only when ``subs`` is given. ``agencies`` is the
    fixed pool of the set-aside share and the scope of the buying method
    reports. Only the columns that the reports read go through the deduplication.
    """
    columns = [c for keys in NOTEBOOK_SETS.values() for c in keys]
    with finely_shuffled(naics.sparkSession):  # deduplication moves every row
        inputs = grouped_inputs(notebook_base(naics, psc, columns), NOTEBOOK_SETS)
    fixed = list(agencies)
    scope = materialized(top_agencies(inputs.slice("agency"), k, keep_null=False), "scope")
    build = {
        "agency_spending_notebook": ("agency", lambda s: reports.agency_spending(s, keep_null=False)),
        "agency_all_naics_spending": ("naics", lambda s: reports.agency_all_naics_spending(s, scope, k)),
        "agency_single_psc_spending": ("psc", lambda s: reports.agency_single_psc_spending(s, psc_code, scope, k)),
        "business_size_year_spending": ("size_year", lambda s: reports.business_size_year_spending(s, year, scope, k)),
        "business_size_year_share": ("size_year", lambda s: reports.business_size_year_share(s, year, scope, k)),
        "set_aside_pool_share": ("set_aside", lambda s: reports.set_aside_pool_share(s, fixed, scope, k)),
        "top_recipients_notebook": ("recipient", lambda s: reports.top_recipients(s)),
        "subcontract_opportunities": ("recipient", lambda s: reports.subcontract_opportunities(subs, s)),
        "sap_utilization": ("sap", lambda s: reports.sap_utilization(s, fixed)),
        "award_type_spending": ("award_type", lambda s: reports.award_type_spending(s, fixed)),
        "idv_type_spending": ("idv", lambda s: reports.idv_type_spending(s, fixed)),
        "idc_type_spending": ("idc", lambda s: reports.idc_type_spending(s, fixed)),
        "contract_pricing_spending": ("pricing", lambda s: reports.contract_pricing_spending(s, fixed)),
        "purchase_card_spending": ("card", lambda s: reports.purchase_card_spending(s, fixed)),
    }
    if subs is None:
        del build["subcontract_opportunities"]
    return _available(build, inputs)


def _as_text(c: str | None) -> Column:
    return F.col(c).cast("string") if c else F.lit(None).cast("string")


def _as(c: str | None, kind: str) -> Column:
    return F.col(c).cast(kind) if c else F.lit(None).cast(kind)


@dataclass(frozen=True)
class NumberedSet:
    """The reports of a set, each written once with ``row_number``, its place in its report."""

    numbered: dict[str, DataFrame]
    columns: dict[str, list[str]]
    rows: dict[str, int]

    def report(self, name: str) -> DataFrame:
        """One report in its own columns and order."""
        return self.numbered[name].orderBy("row_number").select(*self.columns[name])

    def long_form(self) -> DataFrame:
        parts = [df.select(*LONG_FORM_COLUMNS) for df in self.numbered.values()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def sizes(self) -> dict[str, int]:
        """Rows per report, counted while numbering."""
        return dict(self.rows)


LONG_FORM_COLUMNS = ["report", "position", "row_number", "key_1", "key_2", "total", "n", "percentage"]


def numbered_reports(
    report_set: dict[str, DataFrame],
    layouts: dict[str, Layout] = LAYOUTS,
    positions: dict[str, int] | None = None,
) -> NumberedSet | None:
    """Number every report of a set by its own order (see ``number_rows``).

    Each report is projected to its own columns plus the long-form columns,
    sorted and written once. ``positions`` gives each report its fixed number
    in the set (so a skipped report leaves a gap); by default reports are
    numbered in the order given. The reports are independent, so
    their jobs are submitted side by side.
    """
    if not report_set:
        return None
    names = list(report_set)
    places = positions or {name: i for i, name in enumerate(names, start=1)}

    def number(position: int, name: str) -> DataFrame:
        df, layout = report_set[name], layouts[name]
        part = df.select(
            *[F.col(c) for c in df.columns],
            F.lit(name).alias("report"),
            F.lit(position).alias("position"),
            _as_text(layout.key_1).alias("key_1"),
            _as_text(layout.key_2).alias("key_2"),
            _as(layout.total, "double").alias("total"),
            _as(layout.n, "bigint").alias("n"),
            _as(layout.percentage, "double").alias("percentage"),
        )
        return number_rows_counted(part, layout.order)

    done = run_concurrently([lambda n=n: number(places[n], n) for n in names])
    return NumberedSet(
        {n: d[0] for n, d in zip(names, done)},
        {n: list(report_set[n].columns) for n in names},
        {n: d[1] for n, d in zip(names, done)},
    )


def long_form(numbered: NumberedSet | None) -> DataFrame | None:
    """The stacked ``(report, position, row_number, key_1, key_2, total, n, percentage)`` table."""
    return None if numbered is None else numbered.long_form()


def read_download(spark, paths: str | Sequence[str]) -> DataFrame:
    """A download given by path: staged Parquet tables, or raw CSV / XLSX files.

    Raw values stay text, so that equal rows of two files compare as equal, but for the
    fiscal year, which some files write as ``2024.0``. The file a row came from is no part of it.
    """
    from spendlens.sources.extracts import FILE_COL, fiscal_year, load_extract

    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths[0].lower().endswith((".csv", ".xlsx")):
        return spark.read.parquet(*paths)
    df = load_extract(spark, paths).drop(FILE_COL)
    return df.withColumn(FISCAL_YEAR, fiscal_year()) if FISCAL_YEAR in df.columns else df


def read_subawards(spark, paths: str | Sequence[str]) -> DataFrame:
    """Subaward reports, read as ``read_download`` does, with their outlays as numbers."""
    df = read_download(spark, paths)
    return df.withColumn(PRIME_OUTLAY, F.col(PRIME_OUTLAY).try_cast("double"))


def run_dashboard(
    spark,
    naics_path: str | Sequence[str],
    psc_path: str | Sequence[str] | None = None,
    keywords: str | None = None,
    k: int = 3,
    out_root: str | None = None,
) -> DataFrame:
    """Run the dashboard from file paths; write its reports; return them in long form.

    Under ``out_root`` every non-empty report is written as a CSV folder with
    its display labels, and all reports together as a Parquet bundle with a
    manifest. An empty filtered base writes nothing and returns no rows.
    """
    from spendlens.sources.sinks import export_bundle, export_report

    naics = read_download(spark, naics_path)
    psc = read_download(spark, psc_path) if psc_path else None
    positions = {name: i for i, name in enumerate(DASHBOARD_NAMES, start=1)}
    report_set = dashboard_reports(naics, psc, keywords, k)
    numbered = numbered_reports(report_set, positions=positions)
    out = long_form(numbered)
    if out_root is not None and numbered is not None:
        ordered = {name: numbered.report(name) for name in numbered.columns}
        counts = numbered.sizes()
        labelled = {DASHBOARD_NAMES[n]: df for n, df in ordered.items()}
        run_concurrently(
            [
                lambda n=n: export_report(
                    ordered[n], f"{out_root}/csv", DASHBOARD_NAMES[n], DASHBOARD_LABELS[n], rows=counts[n]
                )
                for n in ordered
            ]
            + [
                lambda: export_bundle(
                    labelled, f"{out_root}/bundle", row_counts={DASHBOARD_NAMES[n]: c for n, c in counts.items()}
                )
            ]
        )
    return out if out is not None else spark.createDataFrame([], LONG_FORM_SCHEMA)


def run_notebook(
    spark,
    naics_path: str | Sequence[str],
    psc_path: str | Sequence[str] | None = None,
    subs_path: str | Sequence[str] | None = None,
    agencies: Iterable[str] = FIXED_AGENCIES,
    year: int = DEFAULT_YEAR,
    psc_code: str = DEFAULT_PSC,
    k: int = 3,
    out_root: str | None = None,
) -> DataFrame:
    """Run the notebook from file paths; write each report as a Parquet table; return the long form."""
    from spendlens.sources.sinks import export_report

    naics = read_download(spark, naics_path)
    psc = read_download(spark, psc_path) if psc_path else None
    subs = read_subawards(spark, subs_path) if subs_path else None
    positions = {name: i for i, name in enumerate(NOTEBOOK_ORDER, start=1)}
    report_set = notebook_reports(naics, psc, subs, agencies, year, psc_code, k)
    numbered = numbered_reports(report_set, positions=positions)
    out = long_form(numbered)
    if out_root is not None and numbered is not None:
        counts = numbered.sizes()
        run_concurrently(
            [
                lambda n=n: export_report(numbered.report(n), out_root, n, fmt="parquet", skip_empty=False, rows=counts[n])
                for n in numbered.columns
            ]
        )
    return out if out is not None else spark.createDataFrame([], LONG_FORM_SCHEMA)


LONG_FORM_SCHEMA = (
    "report string, position int, row_number int, key_1 string, key_2 string, total double, n bigint, percentage double"
)
