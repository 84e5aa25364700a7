"""Properties the reports must keep: declared order, totals that add up, shares that sum to 100."""

import math
import os

import pytest

from compare import data_dir
from spendlens import jobs
from spendlens.plans.report_sets import LAYOUTS


def tables(folder="sf0.01"):
    return os.path.join(data_dir(), folder)


def compare_nulls_last(a, b, descending):
    if a is None and b is None:
        return 0
    if a is None:
        return 1
    if b is None:
        return -1
    if a == b:
        return 0
    less = a < b
    return (1 if less else -1) if descending else (-1 if less else 1)


def is_sorted(rows, order):
    for prev, cur in zip(rows, rows[1:]):
        for name, direction in order:
            c = compare_nulls_last(prev[name], cur[name], direction == "desc")
            if c < 0:
                break
            if c > 0:
                return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(LAYOUTS) - {"subcontract_opportunities"}) + ["subcontract_opportunities"])
def test_reports_come_in_their_declared_order(spark, name, folder):
    job = getattr(jobs, name)
    rows = job(spark, tables(folder)).collect()
    assert is_sorted(rows, LAYOUTS[name].order), name


@pytest.mark.parametrize("name,dim", [("business_size_share", "business_size"), ("award_type_spending", "award_type")])
def test_breakdowns_add_up_to_the_agency_totals(spark, name, dim):
    totals = {r["awarding_agency_name"]: (r["total_obligation"], r["number_of_transactions"]) for r in jobs.agency_spending(spark, tables()).collect()}
    sums = {}
    for r in getattr(jobs, name)(spark, tables()).collect():
        t, n = sums.get(r["awarding_agency_name"], (0.0, 0))
        sums[r["awarding_agency_name"]] = (t + r["total_obligation"], n + (r["number_of_transactions"] if "number_of_transactions" in r else 0))
    assert len(sums) == 3
    for agency, (t, n) in sums.items():
        assert math.isclose(t, totals[agency][0], rel_tol=1e-9)
        if name == "award_type_spending":
            assert n == totals[agency][1]


@pytest.mark.parametrize("name,agency_col,pct", [
    ("business_size_share", "awarding_agency_name", "percentage_of_total"),
    ("set_aside_share", "agency", "percentage_of_total_spending"),
    ("sap_utilization", "awarding_agency_name", "percentage_of_obligation"),
])
def test_shares_sum_to_one_hundred(spark, name, agency_col, pct):
    sums, counts, totals = {}, {}, {}
    for r in getattr(jobs, name)(spark, tables()).collect():
        if r[pct] is None or math.isnan(r[pct]):
            continue
        sums[r[agency_col]] = sums.get(r[agency_col], 0.0) + r[pct]
        counts[r[agency_col]] = counts.get(r[agency_col], 0) + 1
    for agency, s in sums.items():
        # Each share is rounded to 2 places, so the sum can be off by half a cent per row.
        assert abs(s - 100.0) <= 0.005 * counts[agency] + 1e-9 or s == 0.0


def test_deduplication_is_idempotent(spark):
    from spendlens.operators.prepare import combine_extracts_distinct
    from spendlens.sources.tables import read_extracts

    naics, psc = read_extracts(spark, tables("odd"))
    once = combine_extracts_distinct(naics, psc)
    twice = combine_extracts_distinct(once, once)
    assert once.count() == twice.count() == once.distinct().count()
