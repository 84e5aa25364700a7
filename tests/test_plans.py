"""The physical plans have the shapes that keep the jobs cheap at scale."""

import os

import pytest

from compare import data_dir
from spendlens import jobs
from spendlens.plans.base import notebook_base
from spendlens.schema import AGENCY, AMOUNT, AWARD_TYPE, DESCRIPTION, RECIPIENT_UEI
from spendlens.sources.tables import read_extracts

REPORTS = ["agency_spending", "business_size_share", "set_aside_share", "top_recipients", "sap_utilization",
           "award_type_spending", "agency_all_naics_spending", "subcontract_opportunities", "top_recipients_per_agency",
           "approx_obligation_quantiles_by_agency", "keyword_agency_spending"]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def tables():
    return os.path.join(data_dir(), "sf0.01")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, tables()))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_agency_list_reaches_the_scan(spark):
    plan = executed_plan(jobs.filter_agencies(spark, tables()))
    assert "PushedFilters: [In(awarding_agency_name" in plan


def test_only_needed_columns_are_read(spark):
    plan = executed_plan(jobs.agency_spending(spark, tables()))
    assert "ReadSchema: struct<awarding_agency_name:string,total_dollars_obligated:string>" in plan


def test_top_k_per_agency_limits_before_the_shuffle(spark):
    plan = executed_plan(jobs.top_recipients_per_agency(spark, tables()))
    assert "WindowGroupLimit" in plan


def test_scoped_report_reads_its_aggregate_not_the_base(spark):
    plan = executed_plan(jobs.business_size_share(spark, tables()))
    assert "naics_extract" not in plan and "psc_extract" not in plan
    assert "_all_total" in plan


def test_deduplication_shuffles_only_what_the_report_reads(spark):
    report = notebook_base(*read_extracts(spark, tables()), []).groupBy(AGENCY).sum(AMOUNT)
    exchanges = [line for line in executed_plan(report).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all(c not in line for line in exchanges for c in (RECIPIENT_UEI, AWARD_TYPE, DESCRIPTION))


def test_top_scope_is_broadcast(spark):
    plan = executed_plan(jobs.restrict_to_top_agencies(spark, tables()))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_repartitioning_changes_no_result(spark):
    from spendlens.plans import reports
    from spendlens.plans.base import dashboard_base

    naics, psc = read_extracts(spark, tables())
    a = sorted(tuple(r) for r in reports.set_aside_share(dashboard_base(naics, psc)).collect())
    b = sorted(tuple(r) for r in reports.set_aside_share(dashboard_base(naics.repartition(13), psc.repartition(5))).collect())
    assert [r[:2] for r in a] == [r[:2] for r in b]
    for x, y in zip(a, b):
        assert abs(x[2] - y[2]) <= 1e-6 * max(1.0, abs(x[2]))
