"""Keep the dashboard's reports up to date while download files arrive.

A file is decoded once, when it lands. What stays of it are its sums by the keys that the
reports need and its codes; both are added to those of all files before. So the
reports always cover every file, and bringing them up to date reads only the new one.

Several files that have landed meanwhile are taken in together, and still every one of them gets its own
reports: its place among them is one more key of the sums, so one pass gives the reports after each file.

Under the store's folder, each batch of files writes ``batch=<n>`` of these tables. A batch
that is repeated after a stop starts from the one before it and writes the same again.

* ``files``: the batch's files with their places; files that share a place share their reports.
* ``sums``: everything taken in up to each place.
* ``codes``: everything taken in so far, with the place from which on a code counts.
* ``set_aside``: files without an amount or an agency column, with the columns they lack.
* ``reports``: the eight reports in long form, for each place.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.measures import ROWS
from spendlens.functions.text import code_as_text
from spendlens.operators.aggregate import top_k_per_group
from spendlens.operators.scope import agency_totals, rank_order
from spendlens.plans.base import dashboard_base
from spendlens.plans.grouped import SET, GroupedInputs, grouped_inputs
from spendlens.plans.report_sets import DASHBOARD_NAMES, DASHBOARD_SETS, LAYOUTS, LONG_FORM_COLUMNS, LONG_FORM_SCHEMA, dashboard_reports_of, numbered_reports
from spendlens.schema import AGENCY, AMOUNT, NAICS, PSC, RAW_AMOUNT, RECIPIENT_UEI
from spendlens.session import materialized
from spendlens.sources import raw_files
from spendlens.sources.batches import last_batch
from spendlens.sources.extracts import DOWNLOAD_COLUMNS
from spendlens.sources.raw_files import FILE_COL

#: Columns without which a file is of no use.
NEEDED = (RAW_AMOUNT, AGENCY)

#: The place of a file in its batch, from 1.
PLACE = "place"
SETS = {name: (*keys, PLACE) for name, keys in DASHBOARD_SETS.items()}


def start_dashboard_refresh(
    files: DataFrame, store: str, checkpoint: str, k: int = 3, available_now: bool = False, after_each_file: bool = False
) -> StreamingQuery:
    """Take in every file of the stream ``files`` once and renew the reports after each batch.

    With ``after_each_file`` a batch of several files gives the reports after each of them, in the order of
    their modification. ``files`` comes from ``landed_files``, over folders called ``naics`` and ``psc``: a
    download lands in the folder of what it was selected by. File names must differ.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        take_in(batch, store, batch_id, after_each_file)
        renew_reports(batch.sparkSession, store, batch_id, k)

    writer = files.writeStream.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).foreachBatch(refresh).start()


def take_in(files: DataFrame, store: str, batch_id: int, after_each_file: bool = False) -> None:
    """Add the files of one batch, named by ``path``, to the store."""
    spark = files.sparkSession
    order = [c for c in ("modificationTime", "path") if c in files.columns]
    paths = [r["path"] for r in files.select(*order).orderBy(*order).collect()]
    places = [(raw_files.file_name(path), i if after_each_file else 1) for i, path in enumerate(paths, start=1)]
    last = max(place for _, place in places)
    spark.createDataFrame(places, f"{FILE_COL} string, {PLACE} int").coalesce(1).write.mode("overwrite").parquet(_part(store, "files", batch_id))
    placed = spark.read.parquet(_part(store, "files", batch_id))

    found = raw_files.file_headers(spark, paths)
    lacking = F.array_except(F.array(*map(F.lit, NEEDED)), F.col("header"))
    headers = found.select(FILE_COL, lacking.alias("missing_columns"))
    headers.where(F.size("missing_columns") > 0).write.mode("overwrite").parquet(_part(store, "set_aside", batch_id))
    set_aside = spark.read.parquet(_part(store, "set_aside", batch_id))

    useful = found.join(set_aside, FILE_COL, "left_anti")
    selection = F.element_at(F.split(raw_files.PATH_COL, "/"), -2)
    records = raw_files.file_records(spark, useful, DOWNLOAD_COLUMNS).withColumn("selection", selection)
    records = materialized(records.join(placed, FILE_COL), "taken-in")

    sums = grouped_inputs(dashboard_base(records), SETS).table
    codes = records.select("selection", NAICS, PSC, PLACE)
    if batch_id:
        before = spark.read.parquet(_part(store, "sums", batch_id - 1))
        before = before.where(F.col(PLACE) == before.agg(F.max(PLACE)).scalar())
        sums = sums.unionByName(before.withColumn(PLACE, F.lit(1)))
        codes = codes.unionByName(spark.read.parquet(_part(store, "codes", batch_id - 1)).withColumn(PLACE, F.lit(1)))
    keys = [c for c in sums.columns if c not in (AMOUNT, ROWS)]
    added = [F.sum(AMOUNT).alias(AMOUNT), F.sum(ROWS).alias(ROWS)]
    # A file counts at its own place and at all later ones.
    sums = sums.groupBy(*keys).agg(*added).withColumn(PLACE, F.explode(F.sequence(PLACE, F.lit(last)))).groupBy(*keys).agg(*added)
    sums.write.mode("overwrite").parquet(_part(store, "sums", batch_id))
    codes.groupBy("selection", NAICS, PSC).agg(F.min(PLACE).alias(PLACE)).write.mode("overwrite").parquet(_part(store, "codes", batch_id))


def renew_reports(spark: SparkSession, store: str, batch_id: int, k: int = 3) -> None:
    """Write the eight reports for each place of a batch, over all files taken in up to there."""
    codes = spark.read.parquet(_part(store, "codes", batch_id))
    naics, psc = (codes.where(F.col("selection") == s) for s in ("naics", "psc"))
    positions = {name: i for i, name in enumerate(DASHBOARD_NAMES, start=1)}
    inputs = stored_inputs(spark, store, batch_id)
    found = dashboard_reports_of(inputs, naics, psc, k, top_agencies_by_place(inputs, k))
    if found:
        found["agency_naics_spending"] = selected_by_then(found["agency_naics_spending"], NAICS, naics.withColumn(NAICS, code_as_text(NAICS)), NAICS)
        found["agency_psc_spending"] = selected_by_then(found["agency_psc_spending"], "psc_code", psc, PSC)
    layouts = {name: replace(LAYOUTS[name], order=((PLACE, "asc"), *LAYOUTS[name].order)) for name in found}
    found = {name: _apart(report, layouts[name].key_1) for name, report in found.items()}
    numbered = numbered_reports(found, layouts, positions)
    if numbered is None:
        reports = spark.createDataFrame([], f"{PLACE} int, {LONG_FORM_SCHEMA}")
    else:
        reports = reduce(DataFrame.unionByName, [df.select(PLACE, *LONG_FORM_COLUMNS) for df in numbered.numbered.values()])
        # The rows were numbered through all places.
        first = reports.groupBy("report", PLACE).agg(F.min("row_number").alias("_first"))
        reports = reports.join(first, ["report", PLACE]).withColumn("row_number", F.col("row_number") - F.col("_first") + 1)
    reports.select(PLACE, *LONG_FORM_COLUMNS).write.mode("overwrite").parquet(_part(store, "reports", batch_id))


def stored_inputs(spark: SparkSession, store: str, batch_id: int) -> GroupedInputs:
    """The sums up to each place of a batch, as the reports read them: agencies and recipients carry the place."""
    table = spark.read.parquet(_part(store, "sums", batch_id))
    columns = tuple(c for c in table.columns if c not in (AMOUNT, ROWS, SET))
    for c in (AGENCY, RECIPIENT_UEI):
        table = table.withColumn(c, F.struct(PLACE, F.col(c).alias("name")))
    return GroupedInputs(table, SETS, columns)


def top_agencies_by_place(inputs: GroupedInputs, k: int) -> DataFrame:
    """The ``k`` highest-spending agencies up to each place; one without a name takes a slot but has no reports."""
    totals = _apart(agency_totals(inputs.slice("agency")), AGENCY)
    top = top_k_per_group(totals, PLACE, rank_order(), k).where(F.col(AGENCY).isNotNull())
    return materialized(top.select(F.struct(PLACE, F.col(AGENCY).alias("name")).alias(AGENCY)), "scope")


def selected_by_then(report: DataFrame, code: str, codes: DataFrame, column: str) -> DataFrame:
    """The rows of a report whose code a download of the right selection held at that place already."""
    since = codes.groupBy(F.col(column).alias("_code")).agg(F.min(PLACE).alias("_since"))
    return report.join(since, (F.col(code) == F.col("_code")) & (F.col(AGENCY)[PLACE] >= F.col("_since"))).drop("_code", "_since")


def _apart(report: DataFrame, key: str) -> DataFrame:
    """The place in a column of its own again."""
    return report.withColumn(PLACE, F.col(key)[PLACE]).withColumn(key, F.col(key)["name"])


def current_reports(spark: SparkSession, store: str) -> DataFrame:
    """The reports after the last file, in long form."""
    reports = last_batch(spark, f"{store}/reports")
    return reports.where(F.col(PLACE) == reports.agg(F.max(PLACE)).scalar()).drop(PLACE)


def reports_after(spark: SparkSession, store: str, file: str) -> DataFrame:
    """The reports as they were once ``file`` had been taken in, in long form."""
    place = spark.read.parquet(f"{store}/files").where(F.col(FILE_COL) == file).select("batch", PLACE)
    return spark.read.parquet(f"{store}/reports").join(place, ["batch", PLACE], "left_semi").select(*LONG_FORM_COLUMNS)


def files_set_aside(spark: SparkSession, store: str) -> DataFrame:
    """``(source_file, missing_columns)`` of every file that was of no use."""
    return spark.read.parquet(f"{store}/set_aside").drop("batch")


def _part(store: str, table: str, batch_id: int) -> str:
    return f"{store}/{table}/batch={batch_id}"
