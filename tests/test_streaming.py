"""Streaming jobs over several micro-batches of made-up download rows."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from spendlens import jobs
from spendlens.streaming import jobs as streaming
from spendlens.sources.batches import current_rows, last_batch

SCHEMA = (
    "contract_transaction_unique_key string, last_modified_date timestamp, awarding_agency_name string, "
    "total_dollars_obligated string, transaction_description string"
)
T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 6, 1)
BATCHES = [
    [("k1", T1, "A", "100", "cloud work"), ("k2", T1, "B", "oops", "desk")],
    [("k1", T2, "A", "150", "cloud work, revised"), ("k3", T1, None, "5", "other")],
    # A late copy of k1's older version, and an exact repeat of k3.
    [("k1", T1, "A", "100", "cloud work"), ("k3", T1, None, "5", "other")],
]


def land(spark, folder):
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        # One Parquet file per batch, straight in the watched folder.
        part = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", part), os.path.join(folder, f"batch{i}.parquet"))


def rows_stream(spark, folder):
    return streaming.download_stream(spark, folder, "batch*.parquet", schema=SCHEMA, max_files_per_trigger=1)


def test_running_totals_after_every_batch(spark, scratch):
    folder = os.path.join(scratch, "in")
    land(spark, folder)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    rows = streaming.stacked(rows_stream(spark, folder), None)
    streaming.wait(streaming.start_agency_totals(rows, out, checkpoint, available_now=True))
    assert sorted(f for f in os.listdir(out) if f.startswith("batch=")) == ["batch=0", "batch=1", "batch=2"]
    first = {r["awarding_agency_name"]: (r["total_obligation"], r["number_of_transactions"]) for r in spark.read.parquet(f"{out}/batch=0").collect()}
    assert first == {"A": (100.0, 1), "B": (0.0, 1)}
    last = {r["awarding_agency_name"]: (r["total_obligation"], r["number_of_transactions"]) for r in last_batch(spark, out).collect()}
    assert last == {"A": (350.0, 3), "B": (0.0, 1), None: (10.0, 2)}


def test_upsert_ignores_late_older_versions_and_restarts_cleanly(spark, scratch):
    folder = os.path.join(scratch, "in")
    land(spark, folder)
    table = os.path.join(scratch, "table")
    checkpoint = os.path.join(scratch, "cp")
    streaming.wait(streaming.start_upsert(rows_stream(spark, folder), table, checkpoint, available_now=True))
    got = {r["contract_transaction_unique_key"]: (r["last_modified_date"], r["total_dollars_obligated"]) for r in current_rows(spark, table).collect()}
    assert got == {"k1": (T2, "150"), "k2": (T1, "oops"), "k3": (T1, "5")}
    before = spark.read.parquet(table).inputFiles()
    streaming.wait(streaming.start_upsert(rows_stream(spark, folder), table, checkpoint, available_now=True))
    assert spark.read.parquet(table).inputFiles() == before


def test_distinct_rows_survive_late_repeats(spark, scratch):
    folder = os.path.join(scratch, "in")
    land(spark, folder)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    streaming.wait(streaming.start_distinct_rows(rows_stream(spark, folder), out, checkpoint, available_now=True))
    got = sorted((r["contract_transaction_unique_key"], r["last_modified_date"]) for r in spark.read.parquet(out).collect())
    assert got == [("k1", T1), ("k1", T2), ("k2", T1), ("k3", T1)]


def test_distinct_rows_keep_their_state_in_rocksdb(spark, scratch):
    before = spark.conf.get(streaming.STATE_PROVIDER)
    land(spark, os.path.join(scratch, "in"))
    rows = rows_stream(spark, os.path.join(scratch, "in"))
    query = streaming.start_distinct_rows(rows, os.path.join(scratch, "out"), os.path.join(scratch, "cp"), available_now=True)
    streaming.wait(query)
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(streaming.STATE_PROVIDER) == before


@pytest.mark.parametrize("name", ["streaming_agency_spending", "streaming_distinct_transactions", "streaming_keyword_alerts", "streaming_top_agency_alerts", "streaming_upsert_transactions"])
def test_a_table_streams_as_one_file_or_as_a_folder_of_files(spark, scratch, name):
    rows = spark.createDataFrame([row for batch in BATCHES for row in batch], SCHEMA)
    one, many = os.path.join(scratch, "one"), os.path.join(scratch, "many")
    os.mkdir(one)
    for table in ("naics_extract", "psc_extract"):
        pq.write_table(rows.toArrow(), f"{one}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{many}/{table}.parquet")
    from_one, from_many = (Counter(map(str, getattr(jobs, name)(spark, root).collect())) for root in (one, many))
    assert from_one and from_one == from_many
