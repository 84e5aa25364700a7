"""Reports and alerts that grow with their input equal a run over everything at once."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from compare import assert_same_rows, data_dir
from spendlens import jobs
from spendlens.functions.amounts import dashboard_amount
from spendlens.plans.report_sets import run_dashboard
from spendlens.schema import AGENCY, MODIFIED, RAW_AMOUNT
from spendlens.streaming.alerts import start_top_agency_alerts, top_agency_alerts
from spendlens.streaming.jobs import download_stream, landed_files, wait
from spendlens.streaming.refresh import current_reports, files_set_aside, renew_reports, reports_after, start_dashboard_refresh, take_in

HEADER = (
    "awarding_agency_name,total_dollars_obligated,naics_code,product_or_service_code,type_of_set_aside,recipient_uei,recipient_name,organizational_type,"
    "contracting_officers_determination_of_business_size,simplified_procedures_for_certain_commercial_items,award_type"
)


def download(path, *rows, header=HEADER):
    """A made-up download: each row gives agency, amount and codes."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("\n".join([header, *(f"{r},SMALL,U1,Acme,CORP,SMALL BUSINESS,NO,BPA CALL" for r in rows)]) + "\n")
    return path


def test_reports_after_each_file_cover_all_files(spark, scratch):
    landing, store, checkpoint = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint"
    batches = [
        {"naics/1.csv": ["A,10,541611,R401", "B,20,541611.0,R402", "C,30,541612,", "D,5,541613,R403"], "psc/2.csv": ["D,5,541614,R401", ",100,541611,R404", "A,N/A,541614,R401"]},
        {"naics/3.csv": ["D,90,541614,R403"], "psc/4.csv": []},  # D enters the top; 541614 is selected by now
    ]
    taken = defaultdict(list)
    for batch in batches:
        for name, rows in batch.items():
            taken[name.split("/")[0]].append(download(f"{landing}/{name}", *rows))
        download(f"{landing}/naics/no_amount.csv", "A,7,541611,R401", header=HEADER.replace("total_dollars_obligated", "amount"))
        wait(start_dashboard_refresh(landed_files(spark, f"{landing}/*", None), store, checkpoint, available_now=True))
    whole, found = run_dashboard(spark, taken["naics"], taken["psc"]), current_reports(spark, store)
    assert found.columns == whole.columns
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in whole.collect()], found.columns)
    assert {tuple(map(str, r)) for r in files_set_aside(spark, store).collect()} == {("no_amount.csv", f"['{RAW_AMOUNT}']")}

    before = sorted(map(str, current_reports(spark, store).collect()))
    last = spark.read.format("binaryFile").load([f"{landing}/naics/3.csv", f"{landing}/psc/4.csv"]).select("path", "content")
    take_in(last, store, 1)  # the last batch once more, as after a stop
    renew_reports(spark, store, 1)
    assert sorted(map(str, current_reports(spark, store).collect())) == before


def test_files_taken_in_together_each_get_their_reports(spark, scratch):
    landing, store, checkpoint = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint"
    # Agencies enter the top, and codes get selected, within a batch.
    batches = [
        {"naics/9.csv": ["A,10,541611,R401", "B,20,541611.0,R402", "C,30,541612,"]},
        {"psc/8.csv": ["D,25,541614,R401", ",100,541611,R404"], "naics/7.csv": ["D,90,541614,R403", "B,-5,541612,R401"], "psc/6.csv": ["A,200,541614,R402"]},
    ]
    taken, whole, landed = {"naics": [], "psc": []}, {}, 0
    for batch in batches:
        for name, rows in batch.items():
            path = download(f"{landing}/{name}", *rows)
            landed += 1
            os.utime(path, (1_700_000_000 + landed,) * 2)
            taken[name.split("/")[0]].append(path)
            whole[os.path.basename(path)] = run_dashboard(spark, taken["naics"], taken["psc"] or None).collect()
        wait(start_dashboard_refresh(landed_files(spark, f"{landing}/*", None), store, checkpoint, available_now=True, after_each_file=True))
    for name, expected in whole.items():
        found = reports_after(spark, store, name)
        assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected], found.columns)
    assert sorted(map(str, current_reports(spark, store).collect())) == sorted(map(str, found.collect()))


def alerts_by_hand(rows) -> list[tuple]:
    days, totals, before, found = defaultdict(list), {}, None, []
    for day, agency, amount in rows:
        days[day].append((agency, Decimal(repr(amount))))
    for day in sorted(days):
        for agency, amount in days[day]:
            total, n = totals.get(agency, (Decimal(0), 0))
            totals[agency] = total + amount, n + 1
        names = lambda those: sorted(those, key=lambda a: (a is None, a or ""))
        top = sorted(totals, key=lambda a: (-totals[a][0], -totals[a][1], a is None, a or ""))[:3]
        if before is None or set(top) != set(before):
            found.append((day, top, names(set(top) - set(before or [])), names(set(before or []) - set(top))))
        before = top
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_agency_alerts_of_the_downloads(spark, folder):
    root = os.path.join(data_dir(), folder)
    rows = []
    for name in ("naics", "psc"):
        table = spark.read.parquet(f"{root}/{name}_extract.parquet").select(MODIFIED, AGENCY, dashboard_amount(RAW_AMOUNT).alias("amount"))
        rows += [(r[0].date(), r[1], r[2]) for r in table.collect()]
    assert [tuple(r) for r in jobs.streaming_top_agency_alerts(spark, root).collect()] == alerts_by_hand(rows)


def test_alerts_do_not_depend_on_the_batches(spark, scratch):
    spent = [(1, "A", 5.1), (1, None, 5.1), (2, "B", 1.0), (3, "B", 9.0), (3, "C", 2.0), (4, "C", 20.0), (5, "A", 0.2), (6, None, -5.0), (6, "D", 5.3), (8, "E", 99.0)]
    rows = [(dt.date(2024, 1, day), agency, amount) for day, agency, amount in spent]
    for batches in ([range(9)], [range(3), range(3, 5), range(5, 9)], [range(i, i + 1) for i in range(9)]):
        run = f"{scratch}/{len(batches)}"
        os.makedirs(f"{run}/in")
        for i, days in enumerate(batches):
            part = [(pd.Timestamp(d, tz="UTC"), a, str(x)) for d, a, x in rows if d.day in days]
            if part:
                pd.DataFrame(part, columns=[MODIFIED, AGENCY, RAW_AMOUNT]).to_parquet(f"{run}/in/{i}.parquet", coerce_timestamps="us")
                wait(start_top_agency_alerts(download_stream(spark, f"{run}/in"), f"{run}/out", f"{run}/checkpoint", available_now=True))
        assert [tuple(r) for r in top_agency_alerts(spark, f"{run}/out").collect()] == alerts_by_hand(rows)
