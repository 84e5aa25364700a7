"""Mix the sources of a corpus to target weights, by thresholds on a hash of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted, spare, word_count
from spendlens.session import materialized

#: Bits of the hash that one histogram tells apart.
STEP = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most_repeats: float) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources in code-point order, NULL last, get the weights in turn, and share
    ``budget`` times the size of the corpus by them. A target stops at
    ``most_repeats`` times its source; the others share what is over. Sources fill
    up in order of size per weight, so one running total over them finds who is full.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    everything, fill = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("per_weight", F.asc_nulls_last("source"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", most_repeats * F.col("source_size"))
    ranked = ranked.withColumn("per_weight", F.col("cap") / F.col("weight"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ranked.withColumn("level", left / open_weight)
    full = F.col("per_weight") <= F.col("level")
    last = level.withColumn("rest", F.min(F.when(~full, F.struct("per_weight", "level"))).over(everything)["level"])
    target = F.when(full, F.col("cap")).otherwise(F.col("weight") * F.col("rest"))
    return last.select("source", "source_size", target.cast("double").alias("target"))


def _leading(bits: int) -> Column:
    """The first ``bits`` bits of the hash, as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, bits, cut)``: documents whose first ``bits`` hash bits are below ``cut`` are taken once more.

    A histogram of words by leading hash bits finds the bucket in which a source's
    budget runs out. Only that bucket is looked at again, by the next bits, until no
    source has several documents in it.
    """
    state = targets.where("source_size > 0").select(
        F.col("source").alias("own"), F.lit(0).cast("long").alias("prefix"), (F.col("target") % F.col("source_size")).alias("left")
    )
    running = F.sum("words").over(Window.partitionBy("own").orderBy("bucket"))
    for bits in range(STEP, 64, STEP):
        inside = rows.join(state, F.col("source").eqNullSafe(F.col("own")) & (_leading(bits - STEP) == F.col("prefix")))
        sums = inside.groupBy("own", "left", _leading(bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("docs")
        )
        over = sums.withColumn("running", running).where("running > left")
        first = F.min(F.struct("bucket", (F.col("left") - F.col("running") + F.col("words")).alias("left"), "words", "docs"))
        found = materialized(over.groupBy("own").agg(first.alias("x")).select("own", "x.*"), "mix")
        state = found.select("own", F.col("bucket").alias("prefix"), "left")
        if not found.where("docs > 1").take(1):
            break
    more = F.when(F.col("left") * 2 >= F.col("words"), 1).otherwise(0)  # the nearer of taking and leaving the last bucket
    return found.select("own", F.lit(bits).alias("bits"), (F.col("bucket") + more).alias("cut"))


def _repeats(docs: DataFrame, rows: DataFrame, source: Column, hash_: Column, names: dict, options: tuple) -> DataFrame:
    """``docs`` with the columns of ``names`` from the plan that ``rows`` ``(source, size, hash)`` ask for."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialized(source_targets(sizes, *options), "mix")
    cuts = _thresholds(rows, targets)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("own")), "left").select(
        F.col("source").alias(names["source"]),
        F.col("source_size").alias(names["source_size"]),
        F.col("target").alias(names["target"]),
        F.struct(whole.alias("whole"), "bits", "cut").alias(names["repeats"]),
    )
    found = F.col(names["repeats"])
    below = F.call_function("shiftrightunsigned", hash_, 64 - found["bits"]) < found["cut"]
    joined = docs.join(plan, source.eqNullSafe(F.col(names["source"])))
    return joined.withColumn(names["repeats"], (found["whole"] + F.when(below, 1).otherwise(0)).cast("int"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    budget: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """``(id, source, size, source_size, target, repeats)`` for every row of ``docs``.

    ``repeats`` says how often the mix takes the document: the whole repeats that its
    source's target allows, and once more if the hash of its id lies below the source's
    threshold. A smaller budget takes a subset of what a larger one takes. NULL is a
    source of its own; texts that are NULL or have no words have size 0. Rows with one
    id share their fate. An empty table gives an empty mix.
    """
    id_, source = quoted(id_col), quoted(source_col)
    rows = docs.select(id_.alias("id"), source.alias("source"), word_count(quoted(text_col)).alias("size"), F.xxhash64(id_).alias("hash"))
    rows = materialized(rows, "mix")
    names = {"source": "_source", "source_size": "source_size", "target": "target", "repeats": "repeats"}
    mixed = _repeats(rows, rows, F.col("source"), F.col("hash"), names, (weights, budget, most_repeats))
    return mixed.select("id", "source", "size", "source_size", "target", "repeats")


def repeat_to_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    budget: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or several times; see ``mix_sources``."""
    id_, source = quoted(id_col), quoted(source_col)
    rows = materialized(docs.select(source.alias("source"), word_count(quoted(text_col)).alias("size"), F.xxhash64(id_).alias("hash")), "mix")
    names = {c: spare(docs, f"_{c}") for c in ("source", "source_size", "target", "repeats")}
    mixed = _repeats(docs, rows, source, F.xxhash64(id_), names, (weights, budget, most_repeats))
    copies = F.explode(F.array_repeat(F.lit(0), F.col(names["repeats"]))).alias(names["target"])
    return mixed.select(*[quoted(c) for c in docs.columns], copies).drop(names["target"])
