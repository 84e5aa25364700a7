"""Transaction versions: keeping the latest record per transaction id.

A transaction can reappear with a later ``last_modified_date`` and another
amount. Rows equal in id and modification time are copies of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.rows import FINGERPRINT, fingerprint
from spendlens.schema import MODIFIED, RAW_AMOUNT, TXN_KEY


def latest_versions(df: DataFrame, key: str = TXN_KEY, modified: str = MODIFIED, ties: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the latest modification time.

    Filtering ``row_number() <= 1`` lets Spark keep only the newest row per key
    within every split before the shuffle, so a key with many versions sends
    one row per split, not all of its history.
    """
    w = Window.partitionBy(key).orderBy(F.col(modified).desc_nulls_last(), *ties)
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") <= 1).drop("_version")


def transaction_corrections(
    df: DataFrame,
    key: str = TXN_KEY,
    modified: str = MODIFIED,
    amount: str = RAW_AMOUNT,
) -> DataFrame:
    """Transactions re-issued at least once, with first and latest amount text.

    Copies collapse first (a hash aggregate over id, time and amount), so the
    second, per-transaction step sees one row per version.
    """
    versions = df.select(key, modified, amount).groupBy(key, modified).agg(F.min(amount).alias("_amount"))
    g = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(modified).alias("first_modified"),
        F.max(modified).alias("last_modified"),
        F.min_by("_amount", modified).alias("first_amount"),
        F.max_by("_amount", modified).alias("last_amount"),
    )
    return g.where(F.col("versions") >= 2)


def overlap_summary(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None,
                    left_name: str = "naics", right_name: str = "psc") -> DataFrame:
    """How far two downloads overlap, in distinct rows and in raw rows.

    Both sides are stacked with a side tag and grouped once by the whole row
    (all columns, or ``columns``); each distinct row then knows how often it
    occurs on each side. The row is represented by its 96-bit fingerprint, so
    the shuffle carries two numbers per row instead of the row.
    """
    cols = sorted(columns) if columns is not None else sorted(left.columns)
    tagged = left.select(*fingerprint(cols), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*fingerprint(cols), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    rows = tagged.groupBy(*FINGERPRINT).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    category = (
        F.when((F.col("_nl") > 0) & (F.col("_nr") > 0), F.lit("both"))
        .when(F.col("_nl") > 0, F.lit(f"{left_name}_only"))
        .otherwise(F.lit(f"{right_name}_only"))
    )
    g = rows.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum(F.col("_nl") + F.col("_nr")).alias("raw_rows")
    )
    names = [f"{left_name}_only", f"{right_name}_only", "both"]
    spark = left.sparkSession
    # Every category appears, even with no rows.
    frame = spark.createDataFrame([(n,) for n in names], "category string")
    out = frame.join(g, "category", "left").select(
        "category",
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
    )
    return out.orderBy("category")
