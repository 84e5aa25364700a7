"""Report ordering and stable, distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.session import scratch_folder

# A sort key: a column name with "asc" or "desc", or a ready Column.
SortKey = tuple[str, str] | Column


def sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    """Sort keys with NULLs last in either direction."""
    cols = []
    for key in keys:
        if isinstance(key, Column):
            cols.append(key)
            continue
        name, direction = key
        c = F.col(name)
        cols.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return cols


def order_report(df: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """Multi-key, mixed-direction sort with NULLs last."""
    return df.orderBy(*sort_columns(keys))


_LOCAL_BITS = 33


def number_rows(df: DataFrame, keys: Sequence[SortKey], name: str = "row_number") -> DataFrame:
    """Add the 1-based place of each row in the given order (see ``number_rows_counted``)."""
    return number_rows_counted(df, keys, name)[0]


def number_rows_counted(df: DataFrame, keys: Sequence[SortKey], name: str = "row_number") -> tuple[DataFrame, int]:
    """Add the 1-based place of each row in the given order; also return the row count.

    The rows are range-partitioned and sorted, tagged with an increasing id,
    and written once as a table under the session's checkpoint folder, which
    fixes the ids and cuts the lineage. The row count of each sorted partition
    (one number per partition, not data) comes back to the driver, which turns
    it into partition offsets; a broadcast of those offsets numbers every row.
    No task ever holds more than its own sorted partition, however long the
    report is, and the input is computed exactly once.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*sort_columns(keys)).withColumn("_mid", F.monotonically_increasing_id())
    folder = scratch_folder(spark, "numbered")
    tagged.write.parquet(folder)
    tagged = spark.read.parquet(folder)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted((r["_part"], r["_rows"]) for r in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect())
    offsets, running = [], 0
    for p, rows in counts:
        offsets.append((p, running))
        running += rows
    offset_table = spark.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    numbered = (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offset_table), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("int"))
    )
    return numbered.drop("_mid", "_part", "_offset"), running
