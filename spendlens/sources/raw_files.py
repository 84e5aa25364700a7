"""Raw CSV and XLSX download files as tables aligned by header name.

Download files differ in column order and in which columns they carry. CSV files
are read by Spark's own reader: one scan for each number of columns, so that Spark
itself marks the records that are cut short, and a join with the small table of
headers puts every field under its name. Workbooks are read with Spark's
``binaryFile`` source and decoded by the functions below, one file at a time.

Records carry their field count and their header's, so callers can quarantine
malformed ones.
"""

from __future__ import annotations

import io
import math
import sys
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import materialized

# The functions below run inside Python tasks; ship them with the task so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Missing-value tokens of common spreadsheet and CSV exports; they read as NULL.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

PATH_COL = "_path"
FILE_COL = "source_file"
RECORD_COL = "row_number"
FIELDS_COL = "_field_count"
HEADER_FIELDS_COL = "_header_count"

LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


# ---------------------------------------------------------------- headers


def file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


@contextmanager
def files_found_directly(spark: SparkSession, most: int = 1000) -> Iterator[None]:
    """Readers made inside look up to ``most`` given files up at once, not in a job with a task for each file."""
    before = spark.conf.get(LISTING_THRESHOLD)
    spark.conf.set(LISTING_THRESHOLD, max(most, int(before)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_THRESHOLD, before)


def list_files(spark: SparkSession, paths: Sequence[str] | str) -> list[str]:
    """The files that ``paths`` (files, folders or patterns) stand for; no content is read."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return [r["path"] for r in spark.read.format("binaryFile").load(paths).select("path").collect()] if paths else []


def _by_kind(paths: Sequence[str], kind: str | None) -> tuple[list[str], list[str]]:
    """CSV files and workbooks: all of one ``kind``, or told apart by a name ending in '.csv'."""
    text = [p for p in paths if (kind == "csv" if kind else p.endswith(".csv"))]
    return text, [p for p in paths if p not in set(text)]


def _plain_path() -> Column:
    """The scanned file's path as it is written, without the percent signs of a URI."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _csv_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The first line of every file, cut into names. A file's first split alone holds it."""
    lines = spark.read.text(paths).select(
        _plain_path().alias(PATH_COL), "value", F.col("_metadata.file_block_start").alias("_at"), F.monotonically_increasing_id().alias("_line")
    )
    value = F.ltrim(F.col("value"), F.lit("\ufeff"))
    first = lines.where((F.col("_at") == 0) & (value != "")).groupBy(PATH_COL).agg(F.min_by(value, "_line").alias("line"))
    names = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    plain = F.transform(names, lambda n: F.replace(F.regexp_replace(n, '^"|"$', ""), F.lit('""'), F.lit('"')))
    return first.select(PATH_COL, plain.alias("header"))


def _workbook_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    def first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(PATH_COL, pa.string()), ("header", pa.list_(pa.string()))])
        for batch in batches:
            heads = [workbook_table(content)[0] for content in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_pydict({PATH_COL: batch.column("path").to_pylist(), "header": heads}, schema=schema)

    return _contents(spark, paths).mapInArrow(first_rows, f"{PATH_COL} string, header array<string>")


def _contents(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths).select("path", "content")


def file_headers(spark: SparkSession, paths: Sequence[str] | str, kind: str | None = None) -> DataFrame:
    """``(_path, source_file, header)`` of every file, written once; an empty file has an empty header.

    ``kind`` is 'csv' or 'xlsx'; without it a name ending in '.csv' is CSV and anything else a workbook.
    """
    with files_found_directly(spark):
        files = list_files(spark, paths)
        text, books = _by_kind(files, kind)
        found = [read(spark, some) for read, some in ((_csv_headers, text), (_workbook_headers, books)) if some]
    names = spark.createDataFrame([(p, file_name(p)) for p in files], f"{PATH_COL} string, {FILE_COL} string")
    none = spark.createDataFrame([], f"{PATH_COL} string, header array<string>")
    headers = names.join(reduce(DataFrame.unionByName, found, none), PATH_COL, "left")
    return materialized(headers.withColumn("header", F.coalesce("header", F.array().cast("array<string>"))), "headers")


def header_union(headers: DataFrame, first: Sequence[str] = ()) -> list[str]:
    """The union of header names over all files.

    Names listed in ``first`` that occur come first, in that order; other names
    follow by their earliest position in any header. Only the distinct names
    (a short list) come back to the driver.
    """
    rows = (
        headers.select(F.posexplode("header").alias("pos", "name"))
        .where(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("pos").alias("pos"))
        .collect()
    )
    seen = {r["name"]: r["pos"] for r in rows}
    lead = [c for c in first if c in seen]
    rest = sorted((c for c in seen if c not in set(lead)), key=lambda c: (seen[c], c))
    return lead + rest


# ---------------------------------------------------------------- workbooks


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def number_text(value: str) -> str:
    """A numeric cell as the shortest decimal text, with no '.0' on whole numbers."""
    try:
        f = float(value)
    except ValueError:
        return value
    if not math.isfinite(f):
        return value
    if f == int(f) and abs(f) < 1e21:
        return str(int(f))
    text = repr(f)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    strings = []
    for _, elem in ElementTree.iterparse(data):
        if elem.tag == f"{_MAIN}si":
            strings.append("".join(t.text or "" for t in elem.iter(f"{_MAIN}t")))
            elem.clear()
    return strings


def xlsx_records(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet in workbook order; absent cells are None.

    The sheet is streamed out of the archive and each row is cleared once
    read, so memory stays flat however long the sheet is.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(book)
    sheet = book.open(_first_sheet_path(book))
    for _, elem in ElementTree.iterparse(sheet):
        if elem.tag != f"{_MAIN}row":
            continue
        cells: dict[int, str | None] = {}
        for pos, cell in enumerate(elem.iter(f"{_MAIN}c")):
            ref = cell.get("r")
            idx = _column_index(ref) if ref else pos
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
            else:
                v = cell.find(f"{_MAIN}v")
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    value = shared[int(v.text)]
                elif kind == "n":
                    value = number_text(v.text)
                else:
                    value = v.text
            cells[idx] = value
        elem.clear()
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]


def workbook_table(content: bytes) -> tuple[list[str], Iterator[list]]:
    """The header and the data records of a workbook's first sheet."""
    records = xlsx_records(content)
    return [name or "" for name in next(records, None) or []], records


def _workbook_records(spark: SparkSession, paths: list[str], columns: list[str], batch_rows: int = 10000) -> DataFrame:
    """Every row of the workbooks; it counts as having all of its header's fields."""
    schema = pa.schema(
        [(PATH_COL, pa.string()), (RECORD_COL, pa.int64()), (HEADER_FIELDS_COL, pa.int32())] + [(c, pa.string()) for c in columns]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                header, records = workbook_table(content)
                picks = [header.index(c) if c in header else len(header) for c in columns]
                rows = []
                for n, record in enumerate(records, start=1):
                    rows.append((path, n, len(header), *[record[i] if i < min(len(header), len(record)) else None for i in picks]))
                    if len(rows) == batch_rows:
                        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    ddl = ", ".join([f"{PATH_COL} string", f"{RECORD_COL} bigint", f"{HEADER_FIELDS_COL} int"] + [f"`{c}` string" for c in columns])
    return _contents(spark, paths).mapInArrow(decode, ddl).withColumn(FIELDS_COL, F.col(HEADER_FIELDS_COL))


# ---------------------------------------------------------------- records


def _csv_records(spark: SparkSession, headers: DataFrame, paths: list[str], width: int, columns: list[str]) -> DataFrame:
    """The records of CSV files that all have ``width`` columns.

    Spark keeps the text of a record whose field count differs from the schema's; the
    fields of such a record are counted in that text.
    """
    fields = [f"_field_{i}" for i in range(width)]
    schema = ", ".join(f"{f} string" for f in [*fields, "_malformed"])
    reader = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', columnNameOfCorruptRecord="_malformed")
    rows = reader.csv(paths).select("*", _plain_path().alias(PATH_COL), F.monotonically_increasing_id().alias(RECORD_COL))
    places = F.array(*[F.array_position("header", c) - 1 for c in columns]).cast("array<int>")
    rows = rows.join(headers.select(PATH_COL, places.alias("_places")), PATH_COL)
    commas = F.length(F.regexp_replace(F.regexp_replace("_malformed", '"[^"]*"', ""), "[^,]", ""))
    values = F.array(*fields)
    return rows.select(
        PATH_COL,
        RECORD_COL,
        F.coalesce(commas + 1, F.lit(width)).alias(FIELDS_COL),
        F.lit(width).alias(HEADER_FIELDS_COL),
        *[F.get(values, F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(columns)],
    )


def file_records(spark: SparkSession, headers: DataFrame, columns: Sequence[str], kind: str | None = None) -> DataFrame:
    """Every data record of the files in ``headers`` as text columns aligned by header name.

    Columns a file lacks are NULL, and so are those missing at the end of a short CSV
    record. Empty text and missing-value tokens are NULL; other text is as it is, but
    for quoted line ends, which are single newlines. ``row_number`` ascends within a file.
    """
    columns = list(columns)
    by_width = headers.where(F.size("header") > 0).groupBy(F.size("header").alias("width")).agg(F.collect_list(PATH_COL).alias("paths"))
    parts, workbooks = [], []
    with files_found_directly(spark):
        for row in by_width.orderBy("width").collect():
            text, books = _by_kind(row["paths"], kind)
            workbooks += books
            if text:
                parts.append(_csv_records(spark, headers, text, row["width"], columns))
        if workbooks:
            parts.append(_workbook_records(spark, workbooks, columns))
    if not parts:
        ddl = [f"{PATH_COL} string", f"{RECORD_COL} bigint", f"{FIELDS_COL} int", f"{HEADER_FIELDS_COL} int", *[f"`{c}` string" for c in columns]]
        parts = [spark.createDataFrame([], ", ".join(ddl))]
    records = null_tokens(reduce(DataFrame.unionByName, parts), columns)
    return records.withColumn(FILE_COL, F.element_at(F.split(PATH_COL, "/"), -1))


def numbered_records(records: DataFrame) -> DataFrame:
    """The records of ``file_records``, written once, with ``row_number`` counting from 1 in each file."""
    written = materialized(records, "decoded")
    first = written.groupBy(PATH_COL).agg(F.min(RECORD_COL).alias("_first"))
    numbered = written.join(first, PATH_COL).withColumn(RECORD_COL, F.col(RECORD_COL) - F.col("_first") + 1)
    return numbered.drop(PATH_COL, "_first")


def file_profiles(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """One row per file: header names, data records, and records shorter than the header.

    Short records exist only in CSV files; a workbook row simply leaves trailing cells absent.
    """
    headers = file_headers(spark, paths)
    short = F.count_if(F.col(FIELDS_COL) < F.col(HEADER_FIELDS_COL))
    # Written with one column, as Spark does not read the text of malformed records alone.
    records = materialized(file_records(spark, headers, header_union(headers)[:1]), "profiles")
    counts = records.groupBy(PATH_COL).agg(F.count("*").alias("data_rows"), short.alias("short_rows"))
    return headers.join(counts, PATH_COL, "left").fillna(0, ["data_rows", "short_rows"]).drop(PATH_COL)


def null_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Empty text and the missing-value tokens become NULL; other text is kept as is."""
    tokens = list(NULL_TOKENS)
    wanted = set(columns)
    return df.select(
        *[
            F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
            if c in wanted
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
