"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def spare(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def quoted(name: str) -> Column:
    """The column called ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row of each value of the column ``key``, for rows that are equal where ``key`` is."""
    rank = spare(df, "_rank")
    order = Window.partitionBy(quoted(key)).orderBy(F.lit(0))
    return df.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).drop(rank)
