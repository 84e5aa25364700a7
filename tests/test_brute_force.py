"""Queries whose answer is open or approximate, checked against brute force in pandas."""

import math
import os
import re

import pandas as pd
import pytest

from compare import data_dir
from spendlens import jobs
from spendlens.functions.text import split_keywords

FOLDERS = ["sf0.01", "odd"]


def tables(folder):
    return os.path.join(data_dir(), folder)


def downloads(folder):
    root = tables(folder)
    naics = pd.read_parquet(f"{root}/naics_extract.parquet")
    psc = pd.read_parquet(f"{root}/psc_extract.parquet")
    return naics, psc


def parse(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)", t):
        return float(t)
    if re.fullmatch(r"[+-]?(inf|infinity)", t, flags=re.IGNORECASE):
        return -math.inf if t.startswith("-") else math.inf
    return None


def dashboard_frame(folder):
    naics, psc = downloads(folder)
    df = pd.concat([naics, psc[naics.columns]], ignore_index=True)
    cap = float(2**63 - 1)
    df["amount"] = [min(0.0 if parse(v) is None else parse(v), cap) if (parse(v) or 0.0) > cap else (0.0 if parse(v) is None else parse(v)) for v in df["total_dollars_obligated"]]
    return df


def values_of(group, col):
    return {v for v in group[col] if v is not None and not (isinstance(v, float) and math.isnan(v))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_recipient_attributes_come_from_the_group(spark, folder):
    df = dashboard_frame(folder)
    groups = {k: g for k, g in df.groupby(df["recipient_uei"].fillna("\0none"), dropna=False)}
    out = jobs.recipient_attributes(spark, tables(folder)).collect()
    assert len(out) == len(groups)
    for row in out:
        g = groups[row["recipient_uei"] if row["recipient_uei"] is not None else "\0none"]
        for col, src in [("recipient_name", "recipient_name"), ("business_size", "contracting_officers_determination_of_business_size"),
                         ("organizational_type", "organizational_type")]:
            seen = values_of(g, src)
            assert (row[col] in seen) if seen else row[col] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_recipients_totals_and_order(spark, folder):
    df = dashboard_frame(folder)
    key = df["recipient_uei"].fillna("\0none")
    sums = df.groupby(key)["amount"].sum()
    counts = df.groupby(key).size()
    out = jobs.top_recipients(spark, tables(folder)).collect()
    assert len(out) == len(sums)
    for row in out:
        k = row["recipient_uei"] if row["recipient_uei"] is not None else "\0none"
        assert math.isclose(row["total_obligation"], sums[k], rel_tol=1e-9, abs_tol=1e-6)
        assert row["number_of_transactions"] == counts[k]
    order = [(-r["total_obligation"], -r["number_of_transactions"]) for r in out]
    assert order == sorted(order)


@pytest.mark.parametrize("folder", FOLDERS)
def test_subcontractor_prime_is_one_row_of_the_group(spark, folder):
    root = tables(folder)
    subs = pd.read_parquet(f"{root}/subawards.parquet")
    out = jobs.subcontract_opportunities(spark, root).collect()
    known = {r["recipient_uei"] for r in jobs.top_recipients_notebook(spark, root).collect() if r["recipient_uei"] is not None}
    kept = subs[subs["prime_awardee_uei"].isin(known)]
    groups = {k: g for k, g in kept.groupby(kept["subawardee_uei"].fillna("\0none"), dropna=False)}
    assert len(out) == len(groups)
    for row in out:
        g = groups[row["subawardee_uei"] if row["subawardee_uei"] is not None else "\0none"]
        pairs = set(zip(g["prime_awardee_uei"], g["prime_awardee_name"].where(g["prime_awardee_name"].notna(), None)))
        assert (row["prime_awardee_uei"], row["prime_awardee_name"]) in pairs
        assert row["number_of_transactions"] == len(g)
        outlay = g["prime_award_total_outlayed_amount"].dropna()
        if len(outlay):
            assert math.isclose(row["total_obligation"], outlay.sum(), rel_tol=1e-9)
        else:
            assert row["total_obligation"] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_recipient_attribute_conflicts_brute_force(spark, folder):
    naics, psc = downloads(folder)
    df = pd.concat([naics, psc[naics.columns]], ignore_index=True)
    df = df[df["recipient_uei"].notna()]
    expected = {}
    for uei, g in df.groupby("recipient_uei"):
        sets = [sorted(values_of(g, c)) for c in ["recipient_name", "contracting_officers_determination_of_business_size", "organizational_type"]]
        if any(len(s) > 1 for s in sets):
            expected[uei] = tuple(tuple(s) for s in sets)
    out = {r["recipient_uei"]: (tuple(r["names"]), tuple(r["sizes"]), tuple(r["org_types"]))
           for r in jobs.recipient_attribute_conflicts(spark, tables(folder)).collect()}
    assert out == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_match_summary_brute_force(spark, folder):
    df = dashboard_frame(folder)
    words = split_keywords(jobs.SAMPLE_KEYWORDS)
    out = [tuple(r) for r in jobs.keyword_match_summary(spark, tables(folder)).collect()]
    assert [r[:2] for r in out] == [(i + 1, w) for i, w in enumerate(words)]
    for (pos, word, n, total) in out:
        hit = [d is not None and re.search(word, d, flags=re.IGNORECASE) is not None for d in df["transaction_description"]]
        assert n == sum(hit)
        assert math.isclose(total, df["amount"][hit].sum(), rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_recipients_within_five_percent(spark, folder):
    naics, psc = downloads(folder)
    df = pd.concat([naics, psc[naics.columns]], ignore_index=True)
    exact = df.groupby(df["awarding_agency_name"].fillna("\0none"))["recipient_uei"].nunique()
    out = jobs.approx_distinct_recipients_by_agency(spark, tables(folder)).collect()
    assert len(out) == len(exact)
    for row in out:
        n = exact[row["awarding_agency_name"] if row["awarding_agency_name"] is not None else "\0none"]
        assert abs(row["approx_recipients"] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_quantiles_are_amounts_within_rank_error(spark, folder):
    naics, psc = downloads(folder)
    df = pd.concat([naics, psc[naics.columns]], ignore_index=True).drop_duplicates()
    df["amount"] = [parse(v) for v in df["total_dollars_obligated"]]
    df = df[df["amount"].notna() & df["awarding_agency_name"].notna()]
    out = jobs.approx_obligation_quantiles_by_agency(spark, tables(folder)).collect()
    assert {r["awarding_agency_name"] for r in out} == set(df["awarding_agency_name"])
    for row in out:
        amounts = sorted(df.loc[df["awarding_agency_name"] == row["awarding_agency_name"], "amount"])
        n = len(amounts)
        for q, col in [(0.5, "median_amount"), (0.9, "p90_amount"), (0.99, "p99_amount")]:
            ranks = [i + 1 for i, a in enumerate(amounts) if a == row[col]]
            assert ranks, f"{row[col]} is not an amount of the agency"
            # Below 100 amounts no value can be within 0.01 in rank; the exact
            # quantile is within 1/n.
            assert any(abs(r / n - q) <= max(0.01, 1 / n) for r in ranks)


def test_order_report_positions_follow_the_order(spark):
    out = jobs.order_report(spark, tables("sf0.01")).collect()
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    assert [r["awarding_agency_name"] for r in out] == sorted((r["awarding_agency_name"] for r in out), reverse=True)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["dashboard_reports", "notebook_reports"])
def test_report_sets_equal_their_reports(spark, name, folder):
    from spendlens.plans.report_sets import LAYOUTS

    root = tables(folder)
    long = jobs.__dict__[name](spark, root).collect()
    by_report = {}
    for r in long:
        by_report.setdefault(r["report"], []).append(r)
    assert len(by_report) == (8 if name == "dashboard_reports" else 14)
    standalone = {"agency_spending_notebook": jobs.agency_spending_notebook, "top_recipients_notebook": jobs.top_recipients_notebook}
    for report, rows in by_report.items():
        rows.sort(key=lambda r: r["row_number"])
        assert [r["row_number"] for r in rows] == list(range(1, len(rows) + 1))
        if name == "notebook_reports" and report in ("sap_utilization", "award_type_spending"):
            continue  # notebook variants use the fixed agencies; checked by the reference SQL elsewhere
        direct = standalone.get(report, jobs.__dict__[report])(spark, root).collect()
        layout = LAYOUTS[report]
        expected = [
            (
                None if d[layout.key_1] is None else str(d[layout.key_1]),
                None if layout.key_2 is None or d[layout.key_2] is None else str(d[layout.key_2]),
                d[layout.total],
                d[layout.n] if layout.n else None,
                d[layout.percentage] if layout.percentage else None,
            )
            for d in direct
        ]
        got = [(r["key_1"], r["key_2"], r["total"], r["n"], r["percentage"]) for r in rows]
        assert len(got) == len(expected), report
        for g, e in zip(got, expected):
            assert g[:2] == e[:2] and same(g[3], e[3]) and same(g[4], e[4]), (report, g, e)
            assert same(g[2], e[2]) or math.isclose(g[2], e[2], rel_tol=1e-9, abs_tol=1e-6), (report, g, e)


def same(a, b):
    """Equal, with NULL equal to NULL and NaN equal to NaN."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_upsert_keeps_latest_version_and_is_idempotent(spark, scratch):
    from spendlens.sources.tables import read_extracts
    from spendlens.sources.batches import current_rows, write_batch

    naics, psc = read_extracts(spark, tables("odd"))
    table = f"{scratch}/table"
    for batch, rows in enumerate((naics, psc)):
        write_batch(rows, table, batch)
    current = lambda: current_rows(spark, table).select(*naics.columns).collect()
    first = sorted(tuple(r) for r in current())
    for batch, rows in enumerate((psc, naics), start=2):
        write_batch(rows, table, batch)
    assert sorted(tuple(r) for r in current()) == first
    n, p = downloads("odd")
    both = pd.concat([n, p[n.columns]], ignore_index=True)
    latest = both.groupby("contract_transaction_unique_key")["last_modified_date"].max()
    got = {r["contract_transaction_unique_key"]: r["last_modified_date"] for r in current()}
    assert len(got) == len(latest)
    for key, when in latest.items():
        assert pd.Timestamp(got[key]).tz_localize("UTC") == when


def test_streaming_restart_repeats_nothing(spark, scratch):
    from spendlens.streaming import jobs as streaming

    root = tables("sf0.01")
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"

    def run():
        rows = streaming.stacked(
            streaming.download_stream(spark, root, "naics_extract.parquet"),
            streaming.download_stream(spark, root, "psc_extract.parquet"),
        )
        streaming.wait(streaming.start_keyword_alerts(rows, "cloud", ["source", "contract_transaction_unique_key"], out, checkpoint, True))

    run()
    first = spark.read.parquet(out).count()
    run()
    assert spark.read.parquet(out).count() == first > 0


def test_dashboard_with_keywords_ranks_on_the_filtered_rows(spark, scratch):
    from spendlens.plans.report_sets import run_dashboard

    root = tables("sf0.01")
    long = run_dashboard(spark, f"{root}/naics_extract.parquet", f"{root}/psc_extract.parquet", jobs.SAMPLE_KEYWORDS, 3, scratch)
    ranking = sorted((r for r in long.collect() if r["report"] == "agency_spending"), key=lambda r: r["row_number"])
    direct = jobs.keyword_agency_spending(spark, root).collect()
    assert [(r["key_1"], r["n"]) for r in ranking] == [(d["awarding_agency_name"], d["number_of_transactions"]) for d in direct]
    for got, want in zip(ranking, direct):
        assert math.isclose(got["total"], want["total_obligation"], rel_tol=1e-9, abs_tol=1e-6)
    assert os.path.isdir(os.path.join(scratch, "csv", "agency_spendings"))
    assert os.path.isdir(os.path.join(scratch, "bundle", "_manifest"))


def test_dashboard_keyword_matching_nothing_gives_no_reports(spark, scratch):
    from spendlens.plans.report_sets import run_dashboard

    root = tables("sf0.01")
    long = run_dashboard(spark, f"{root}/naics_extract.parquet", f"{root}/psc_extract.parquet", "zz-no-such-text-zz", 3, scratch)
    assert long.count() == 0
    assert not os.path.exists(os.path.join(scratch, "csv"))
