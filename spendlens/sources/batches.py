"""A table that grows by batches, each written once under its number.

Batch ``n`` is the Parquet folder ``root/batch=<n>``. Writing a batch again, as a stream
does after a failure, overwrites it, so nothing is taken in twice. No batch rewrites
another: a merge costs as much as its own rows, and the current state is worked out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.versions import latest_versions
from spendlens.schema import MODIFIED, TXN_KEY


def write_batch(rows: DataFrame, root: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/batch={batch}")


def current_rows(spark: SparkSession, root: str, key: str = TXN_KEY, modified: str = MODIFIED) -> DataFrame:
    """One row per key over all batches: the latest modified, of equal ones that of the earliest batch.

    Once old versions outweigh the current ones, write this as the first batch of a new table.
    """
    return latest_versions(spark.read.parquet(root), key, modified, ["batch"]).drop("batch")


def last_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest batch alone, for tables whose every batch holds a whole result."""
    table = spark.read.parquet(root)
    return table.where(F.col("batch") == table.agg(F.max("batch")).scalar()).drop("batch")
