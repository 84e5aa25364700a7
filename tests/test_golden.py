"""Hand-computed answers on eight made-up transactions.

Rows n1-n6 form the NAICS download and p1-p2 the PSC download; p1 is an
exact copy of n1. Unlisted columns are NULL. The two profiles differ: the
dashboard counts the copy twice, turns the unparseable 'pending' into 0 and
ranks the NULL agency; the notebook drops the copy, the 'pending' row and the
NULL agency from its ranking.
"""

import pytest

from spendlens.operators.filters import filter_keywords
from spendlens.plans import reports
from spendlens.plans.base import dashboard_base, notebook_base
from spendlens.schema import BUSINESS_SIZE, FISCAL_YEAR, REPORT_COLUMNS

COLS = ["row", "awarding_agency_name", "total_dollars_obligated", "naics_code", "product_or_service_code",
        "transaction_description", "action_date_fiscal_year", "contracting_officers_determination_of_business_size",
        "type_of_set_aside", "recipient_uei", "simplified_procedures_for_certain_commercial_items"]
NAICS_ROWS = [
    ("n1", "A", "100.00", "541611", "R401", "Cloud migration", 2024, "SMALL", None, "U1", "YES"),
    ("n2", "A", "300.00", "541612", "R408", "help desk", 2023, "OTHER", "NO SET ASIDE USED.", "U2", "NO"),
    ("n3", "A", "pending", "541611", "R408", None, 2024, "SMALL", "8A", "U1", "None"),
    ("n4", "B", "50.00", "541611", "R408", "CLOUD audit", 2024, "SMALL", "8A", "U3", "YES"),
    ("n5", "B", "-50.00", None, "R408", "refund", 2024, "OTHER", None, "U2", "NO"),
    ("n6", None, "250.00", "541612", "R408", "Étude", 2024, "OTHER", None, None, None),
]
PSC_ROWS = [
    ("n1", "A", "100.00", "541611", "R401", "Cloud migration", 2024, "SMALL", None, "U1", "YES"),
    ("p2", "O'C", "200.00", "999999", "R401", "multicloud", 2024, "SMALL", "8A", "U3", None),
]


def _frame(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'action_date_fiscal_year' else 'string'}" for c in COLS))
    from pyspark.sql import functions as F

    for c in REPORT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


@pytest.fixture
def downloads(spark):
    return _frame(spark, NAICS_ROWS), _frame(spark, PSC_ROWS)


def rows(df, n_cols):
    return [tuple(r)[:n_cols] for r in df.collect()]


def test_dashboard_agency_ranking_counts_the_copy_twice(downloads):
    base = dashboard_base(*downloads)
    assert rows(reports.agency_spending(base), 3) == [("A", 500.0, 4), (None, 250.0, 1), ("O'C", 200.0, 1), ("B", 0.0, 2)]


def test_dashboard_naics_codes_come_from_the_naics_download(downloads):
    naics, psc = downloads
    out = reports.agency_naics_spending(dashboard_base(naics, psc), naics)
    assert rows(out, 4) == [("A", "541611", 200.0, 3), ("A", "541612", 300.0, 1)]


def test_dashboard_psc_codes_and_an_apostrophe(downloads):
    naics, psc = downloads
    out = reports.agency_psc_spending(dashboard_base(naics, psc), psc)
    assert rows(out, 4) == [("A", "R401", 200.0, 2), ("O'C", "R401", 200.0, 1)]


def test_dashboard_business_size_share_sorts_size_descending(downloads):
    out = reports.business_size_share(dashboard_base(*downloads))
    assert rows(out, 4) == [("A", "SMALL", 200.0, 40.0), ("A", "OTHER", 300.0, 60.0), ("O'C", "SMALL", 200.0, 100.0)]


def test_dashboard_set_aside_share_merges_null_with_the_label(downloads):
    out = reports.set_aside_share(dashboard_base(*downloads))
    assert rows(out, 4) == [("A", "NO SET ASIDE USED.", 500.0, 100.0), ("A", "8A", 0.0, 0.0), ("O'C", "8A", 200.0, 100.0)]


def test_dashboard_sap_drops_none_text_and_null(downloads):
    out = reports.sap_utilization(dashboard_base(*downloads))
    assert rows(out, 5) == [("A", "YES", 200.0, 2, 40.0), ("A", "NO", 300.0, 1, 60.0)]


def test_keyword_filter_folds_case_and_accents(downloads):
    base = dashboard_base(*downloads)
    kept = sorted(r["row"] for r in filter_keywords(base, "cloud, ,étude").select("row").collect())
    assert kept == ["n1", "n1", "n4", "n6", "p2"]


def test_notebook_ranking_drops_copy_bad_amount_and_null_agency(downloads):
    base = notebook_base(*downloads)
    assert rows(reports.agency_spending(base, keep_null=False), 3) == [("A", 400.0, 2), ("O'C", 200.0, 1), ("B", 0.0, 2)]


@pytest.mark.parametrize("columns", [None, [BUSINESS_SIZE, FISCAL_YEAR]])
def test_notebook_year_share_uses_all_years_and_guards_zero(downloads, columns):
    base = notebook_base(*downloads, columns=columns)
    out = reports.business_size_year_share(base, 2024)
    assert rows(out, 5) == [
        ("A", "SMALL", 100.0, 400.0, 25.0),
        ("B", "SMALL", 50.0, 0.0, None),
        ("B", "OTHER", -50.0, 0.0, None),
        ("O'C", "SMALL", 200.0, 200.0, 100.0),
    ]


def test_notebook_pool_share_divides_by_the_pool_total(downloads):
    base = notebook_base(*downloads)
    out = reports.set_aside_pool_share(base, pool=["A", "O'C"])
    assert rows(out, 4) == [
        ("A", "NO SET ASIDE USED.", 300.0, 50.0),
        ("O'C", "8A", 200.0, 33.33),
        ("A", None, 100.0, 16.67),
        ("B", "8A", 50.0, 8.33),
        ("B", None, -50.0, -8.33),
    ]


def test_top_three_with_fewer_agencies(spark):
    from spendlens.operators.scope import top_agencies

    df = _frame(spark, NAICS_ROWS[:2])
    out = top_agencies(dashboard_base(df), k=3)
    assert [tuple(r) for r in out.collect()] == [(1, "A", 400.0, 2)]


def test_top_three_tie_goes_to_the_lower_name(spark):
    from spendlens.operators.scope import top_agencies

    tie = [(f"t{i}", name, "10", None, None, None, 2024, None, None, None, None) for i, name in enumerate("DCBA")]
    out = top_agencies(dashboard_base(_frame(spark, tie)), k=3)
    assert [r["awarding_agency_name"] for r in out.collect()] == ["A", "B", "C"]


def test_dashboard_without_psc_download_gives_an_empty_psc_report(downloads):
    from spendlens.plans.report_sets import dashboard_reports

    naics, _ = downloads
    out = dashboard_reports(naics, None)
    assert len(out) == 8
    assert out["agency_psc_spending"].count() == 0
    assert rows(out["agency_spending"], 3)[0] == ("A", 400.0, 3)


def test_dashboard_without_set_aside_column_skips_only_that_report(downloads):
    from spendlens.plans.report_sets import dashboard_reports

    naics, psc = downloads
    out = dashboard_reports(naics.drop("type_of_set_aside"), psc.drop("type_of_set_aside"))
    assert "set_aside_share" not in out and len(out) == 7
    assert rows(out["business_size_share"], 4)[0] == ("A", "SMALL", 200.0, 40.0)


def test_skipped_report_keeps_the_other_positions(spark, downloads, scratch):
    from spendlens.plans.report_sets import DASHBOARD_NAMES, long_form, numbered_reports, dashboard_reports

    naics, psc = downloads
    report_set = dashboard_reports(naics.drop("type_of_set_aside"), psc.drop("type_of_set_aside"))
    positions = {name: i for i, name in enumerate(DASHBOARD_NAMES, start=1)}
    got = {r["report"]: r["position"] for r in long_form(numbered_reports(report_set, positions=positions)).collect()}
    assert got["award_type_spending"] == 8 and got["sap_utilization"] == 7 and "set_aside_share" not in got


def test_join_and_pool_operators_match_the_reports(downloads):
    from pyspark.sql import functions as F

    from spendlens.operators.scope import agency_totals, attach_pool_total, join_agency_totals

    base = notebook_base(*downloads)
    parts = (
        base.where(F.col("action_date_fiscal_year") == 2024)
        .groupBy("awarding_agency_name", "contracting_officers_determination_of_business_size")
        .agg(F.sum("amount").alias("total_obligation"))
    )
    joined = join_agency_totals(parts, agency_totals(base, keep_null=False))
    got = sorted((r["awarding_agency_name"], r["contracting_officers_determination_of_business_size"], r["size_obligation"], r["agency_total_obligation"]) for r in joined.collect())
    assert got == [("A", "SMALL", 100.0, 400.0), ("B", "OTHER", -50.0, 0.0), ("B", "SMALL", 50.0, 0.0), ("O'C", "SMALL", 200.0, 200.0)]
    pooled = attach_pool_total(parts, base, pool=["A", "O'C"])
    assert {r["pool_total"] for r in pooled.collect()} == {600.0}


def test_code_lists_without_a_download_or_column_are_empty(spark, downloads):
    from spendlens.operators.aggregate import distinct_naics_codes, distinct_psc_codes

    naics, psc = downloads
    assert distinct_psc_codes(None).count() == 0
    assert distinct_psc_codes(psc.drop("product_or_service_code")).count() == 0
    assert distinct_naics_codes(naics.drop("naics_code")).count() == 0
    assert [r[0] for r in distinct_naics_codes(naics).collect()] == ["541611", "541612"]


def test_label_columns_renames_by_position(spark):
    from spendlens.operators.prepare import label_columns

    df = spark.createDataFrame([("A", 1.0, 2)], "awarding_agency_name string, total_obligation double, number_of_transactions bigint")
    out = label_columns(df, ["Awarding Agency", "Total Spending", "Number of Transactions"])
    assert out.columns == ["Awarding Agency", "Total Spending", "Number of Transactions"]
    assert tuple(out.collect()[0]) == ("A", 1.0, 2)
