"""Alerts when another agency enters the highest-spending ones, while transactions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.amounts import dashboard_amount
from spendlens.operators.scope import rank_order
from spendlens.schema import AGENCY, COUNT, MODIFIED, RAW_AMOUNT, TOTAL
from spendlens.session import materialized

#: Exact for cents and for the largest amounts, so that the order of additions can't decide a rank.
EXACT = "decimal(38,6)"
LOWEST = -1e30  # stands for minus infinity, which has no decimal


def start_top_agency_alerts(rows: DataFrame, store: str, checkpoint: str, k: int = 3, available_now: bool = False) -> StreamingQuery:
    """Append an alert to ``store`` for each day after which the ``k`` top agencies are others than before.

    Days are those of ``last_modified_date`` in UTC. They may come in batches of any size, in order, each
    day as a whole. A batch writes the agencies' totals so far and its alerts under its own number; repeated
    after a stop, it starts from the totals before it and writes the same again.
    """

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        amount = F.greatest(dashboard_amount(RAW_AMOUNT), F.lit(LOWEST)).cast(EXACT)
        day = F.date_from_unix_date(F.floor(F.unix_seconds(MODIFIED) / 86_400).cast("int")).alias("day")
        sums = materialized(batch.groupBy(day, AGENCY).agg(F.sum(amount).cast(EXACT).alias(TOTAL), F.count(F.lit(1)).alias(COUNT)), "agency-days")
        if batch_id:
            before = spark.read.parquet(f"{store}/totals/batch={batch_id - 1}")
            sums = sums.unionByName(before.withColumn("day", F.lit(None).cast("date")))
        totals = sums.groupBy(AGENCY).agg(F.sum(TOTAL).cast(EXACT).alias(TOTAL), F.sum(COUNT).alias(COUNT))
        totals.write.mode("overwrite").parquet(f"{store}/totals/batch={batch_id}")
        top_changes(sums, k).write.mode("overwrite").parquet(f"{store}/alerts/batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).foreachBatch(alert).start()


def top_changes(sums: DataFrame, k: int = 3) -> DataFrame:
    """``(change_date, top_agencies, entered_agencies, left_agencies)`` from sums by ``day`` and agency.

    The day NULL holds what came before. There are no more rows here than days times agencies.
    """
    days = sums.select("day").distinct().withColumn("at", F.row_number().over(Window.orderBy(F.asc_nulls_first("day"))))
    known = Window.partitionBy(AGENCY).orderBy("at")
    so_far = known.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = sums.join(days.select(F.struct("day").alias("key"), "at"), F.struct("day") == F.col("key"))
    until = F.coalesce(F.lead("at").over(known) - 1, days.agg(F.max("at")).scalar()).alias("until")
    standing = dated.select(AGENCY, "at", until, *[F.sum(c).over(so_far).alias(c) for c in (TOTAL, COUNT)])
    standing = standing.select(AGENCY, TOTAL, COUNT, F.explode(F.sequence("at", "until")).alias("at"))
    rank = F.row_number().over(Window.partitionBy("at").orderBy(*rank_order()))
    top = standing.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("at")
    top = top.agg(F.sort_array(F.collect_list(F.struct("rank", AGENCY)))[AGENCY].alias("top")).join(days, "at")
    top = top.withColumn("before", F.lag("top").over(Window.orderBy("at")))
    nobody = F.array().cast("array<string>")
    entered, gone = F.array_except("top", F.coalesce("before", nobody)), F.array_except(F.coalesce("before", nobody), "top")
    found = top.select(F.col("day").alias("change_date"), F.col("top").alias("top_agencies"), F.array_sort(entered).alias("entered_agencies"), F.array_sort(gone).alias("left_agencies"))
    return found.where("change_date is not null and (size(entered_agencies) > 0 or size(left_agencies) > 0)")


def top_agency_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts so far, by date."""
    return spark.read.parquet(f"{store}/alerts").drop("batch").orderBy("change_date")
