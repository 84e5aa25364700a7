"""Report sets from raw files, and CSV files that read back as they were. All rows are made up."""

import csv
import os

import pytest

from spendlens.__main__ import main
from spendlens.plans.report_sets import run_dashboard, run_notebook
from spendlens.plans.reports import recipient_retention
from spendlens.schema import AGENCY, AWARD_TYPE, DESCRIPTION, FISCAL_YEAR, RAW_AMOUNT, RECIPIENT_UEI, REPORT_COLUMNS
from spendlens.session import checkpoint_root, delete_scratch, materialized
from spendlens.sources.batches import current_rows, write_batch


def _write(path, rows, columns=REPORT_COLUMNS):
    with open(path, "w", newline="") as out:
        writer = csv.DictWriter(out, columns, extrasaction="ignore", restval="")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


SHARED = {AGENCY: "Agency A", RAW_AMOUNT: "100", FISCAL_YEAR: "2024.0", DESCRIPTION: "cloud"}
OTHER = {AGENCY: "Agency A", RAW_AMOUNT: "5", FISCAL_YEAR: "2024", DESCRIPTION: "desk"}


def test_a_row_in_both_files_counts_once_in_the_notebook_and_twice_in_the_dashboard(spark, scratch):
    naics, psc = _write(f"{scratch}/a.csv", [SHARED, OTHER]), _write(f"{scratch}/b.csv", [SHARED | {FISCAL_YEAR: "2024"}])
    once = run_notebook(spark, naics, psc).where("report = 'agency_spending_notebook'").collect()
    assert [(r["total"], r["n"]) for r in once] == [(105.0, 2)]
    twice = run_dashboard(spark, naics, psc).where("report = 'agency_spending'").collect()
    assert [(r["total"], r["n"]) for r in twice] == [(205.0, 3)]


def test_only_the_report_without_its_column_is_skipped(spark, scratch):
    path = _write(f"{scratch}/a.csv", [SHARED], [c for c in REPORT_COLUMNS if c != AWARD_TYPE])
    with pytest.warns(UserWarning, match="award_type_spending"):
        reports = {r["report"] for r in run_notebook(spark, path).select("report").distinct().collect()}
    assert "award_type_spending" not in reports and "agency_spending_notebook" in reports


def test_the_command_line_runs_on_files_with_keywords(spark, scratch, capsys):
    path = _write(f"{scratch}/a.csv", [SHARED, OTHER])
    main(["dashboard", "--naics", path, "--keywords", "cloud", "--out", f"{scratch}/out"])
    assert os.path.isdir(f"{scratch}/out/bundle") and "100.0" in capsys.readouterr().out


def test_scratch_tables_can_be_deleted(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    materialized(spark.range(5), "short-lived").count()
    assert any(name.startswith("short-lived-") for name in os.listdir(root))
    delete_scratch(spark)
    assert not any(name.startswith("short-lived-") for name in os.listdir(root))


def test_the_earliest_of_equal_versions_stays_and_a_replayed_batch_counts_once(spark, scratch):
    table = f"{scratch}/t"
    rows = lambda *r: spark.createDataFrame(r, "k string, m int, v string")
    write_batch(rows(("a", 1, "first")), table, 0)
    write_batch(rows(("b", 1, "b")), table, 1)
    for _ in range(2):
        write_batch(rows(("c", 1, "c"), ("a", 1, "tie"), ("b", 0, "late")), table, 2)
        assert spark.read.parquet(table).count() == 5
        assert sorted((r["k"], r["v"]) for r in current_rows(spark, table, "k", "m").collect()) == [("a", "first"), ("b", "b"), ("c", "c")]


def test_retention_breaks_at_a_gap_year_and_leaves_the_last_year_open(spark):
    wins = [("A", 2020, "x"), ("A", 2020, "x"), ("A", 2020, "y"), ("A", 2021, "x"), ("A", 2023, "x"), ("B", 2020, "z"), ("B", 2022, "z"), ("A", None, "x")]
    rows = spark.createDataFrame(wins, f"{AGENCY} string, {FISCAL_YEAR} int, {RECIPIENT_UEI} string")
    found = sorted(tuple(r) for r in recipient_retention(rows).collect())
    assert found == [("A", 2020, 2, 1, 50.0), ("A", 2021, 1, 0, 0.0), ("A", 2023, 1, None, None), ("B", 2020, 1, 0, 0.0), ("B", 2022, 1, 0, 0.0)]
