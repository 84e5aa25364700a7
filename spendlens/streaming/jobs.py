"""Structured Streaming versions of the download jobs.

Each builder takes streaming DataFrames (download rows or landed files) and a
folder for its output, and starts a query with its own checkpoint location,
so a stopped query restarts where it left off: Spark's offset log and state
store hold progress and state, and every sink is idempotent per micro-batch
(file sink with its commit log, or tables written under the batch id).

* ``start_agency_totals``: running sum and count per agency (stateful
  aggregation, complete snapshot per batch).
* ``start_keyword_alerts``: matching rows appended as they arrive.
* ``start_distinct_rows``: each distinct row version emitted once (streaming
  deduplication without a watermark: no row is ever too late).
* ``start_upsert``: every batch added to a table that keeps each transaction's latest version.
* ``start_file_ingest``: landed CSV / XLSX files decoded into the staging
  table, malformed records into a quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.amounts import dashboard_amount
from spendlens.functions.measures import row_count, total
from spendlens.operators.filters import filter_keywords
from spendlens.operators.prepare import tag_source
from spendlens.functions.rows import FINGERPRINT, fingerprint
from spendlens.schema import AGENCY, AMOUNT, MODIFIED, RAW_AMOUNT, TXN_KEY
from spendlens.sources.batches import write_batch
from spendlens.sources.tables import table_path

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def download_stream(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    schema=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Download rows arriving as Parquet files in ``folder`` (names matching ``glob``)."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a staged table, be it one Parquet file or a folder of them."""
    # In braces the path is a pattern; Spark streams a single file only from such a path.
    return download_stream(spark, table_path(root, f"{{{name}}}"))


def landed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw download files as they land in ``folder``, each picked up once."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).format("binaryFile")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stacked(naics: DataFrame, psc: DataFrame | None) -> DataFrame:
    """Both download streams as one, each row tagged with its ``source``."""
    out = tag_source(naics, "naics")
    return out if psc is None else out.unionByName(tag_source(psc, "psc"), allowMissingColumns=True)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, off the JVM heap; the session stays as it was."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB_STATE)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def start_agency_totals(rows: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running obligation total and transaction count per agency (NULL a group).

    Rows are cleaned as in the dashboard profile. After every batch the whole
    result (one row per agency seen) is written to ``out`` under the batch's
    number, which a replay overwrites; ``last_batch`` reads the latest.
    """
    cleaned = rows.withColumn(AMOUNT, dashboard_amount(RAW_AMOUNT))
    totals = cleaned.groupBy(AGENCY).agg(total(), row_count())
    write = lambda batch, batch_id: write_batch(batch, out, batch_id)
    return _writer(totals, checkpoint, available_now).outputMode("complete").foreachBatch(write).start()


def start_keyword_alerts(
    rows: DataFrame,
    keywords: str | Iterable[str],
    columns: Sequence[str],
    out: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append every arriving row whose description matches a keyword to a Parquet sink."""
    hits = filter_keywords(rows, keywords).select(*columns)
    w = _writer(hits, checkpoint, available_now).outputMode("append").format("parquet").option("path", out)
    return w.start()


def start_distinct_rows(
    rows: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    key: Sequence[str] = (TXN_KEY, MODIFIED),
) -> StreamingQuery:
    """Emit each distinct whole row once, to a Parquet sink, however late it arrives.

    Rows are compared on all columns: the state key is ``key`` plus a 96-bit
    fingerprint of the other columns, not the whole row. No watermark is set,
    so state keeps every row seen, in RocksDB and not on the heap.
    """
    ids = [c for c in key if c in rows.columns]
    others = [c for c in rows.columns if c not in ids]
    tagged = rows.select("*", *fingerprint(others))
    distinct = tagged.dropDuplicates([*ids, *FINGERPRINT]).drop(*FINGERPRINT)
    w = _writer(distinct, checkpoint, available_now).outputMode("append").format("parquet").option("path", out)
    with rocksdb_state(rows.sparkSession):
        return w.start()


def start_upsert(rows: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add every batch to the table ``out``, where ``current_rows`` finds each transaction's latest version.

    A batch costs as much as its own rows, and a replay overwrites it. One stream writes to one table.
    """
    write = lambda batch, batch_id: write_batch(batch, out, batch_id)
    return _writer(rows, checkpoint, available_now).foreachBatch(write).start()


def start_file_ingest(
    files: DataFrame,
    columns: Sequence[str],
    out: str,
    checkpoint: str,
    file_ids: DataFrame | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Decode every landed file and append its records to the staging table.

    Well-formed records go to ``out/transactions``, malformed ones to
    ``out/quarantine``, each batch under its own ``batch=<id>`` folder that a
    replay overwrites, so no file contributes twice.
    """
    from spendlens.sources.extracts import decoded_records, stage_transactions

    def ingest(batch: DataFrame, batch_id: int) -> None:
        landed = [r["path"] for r in batch.select("path").collect()]
        staged, quarantine = stage_transactions(decoded_records(batch.sparkSession, landed, columns), file_ids)
        staged.write.mode("overwrite").parquet(f"{out}/transactions/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    return _writer(files, checkpoint, available_now).foreachBatch(ingest).start()


def staged_table(spark: SparkSession, out: str) -> DataFrame:
    """The staging table written by ``start_file_ingest``, all batches together."""
    return spark.read.parquet(f"{out}/transactions").drop("batch")


def rows_from_sink(spark: SparkSession, out: str) -> DataFrame:
    """Rows of a Parquet sink, read through its commit log (committed batches only)."""
    return spark.read.parquet(out)


def wait(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


__all__ = [
    "download_stream",
    "table_stream",
    "landed_files",
    "stacked",
    "start_agency_totals",
    "start_keyword_alerts",
    "start_distinct_rows",
    "start_upsert",
    "start_file_ingest",
    "rocksdb_state",
]
