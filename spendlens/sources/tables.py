"""Reading the staged Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One staged table, read as Parquet (column pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(root, name))


def read_extracts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The NAICS and the PSC transaction downloads."""
    return read_table(spark, root, "naics_extract"), read_table(spark, root, "psc_extract")
