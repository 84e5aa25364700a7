"""Who the contractors are and how they work together: missing ids, partners, and codes that go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import code_as_text
from spendlens.operators.order import order_report
from spendlens.plans.research import current_transactions
from spendlens.schema import AGENCY, NAICS, PRIME_UEI, PSC, RECIPIENT_NAME, RECIPIENT_UEI, SUB_AMOUNT, SUB_UEI, TXN_KEY
from spendlens.session import materialized

#: Steps of the network ranking between two written tables.
STEPS = 8


def plain_name(name: Column) -> Column:
    """A name in lower case with one space for everything that is no letter or digit; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", " ")), F.lit(""))


def name_pieces(name: Column) -> Column:
    """The distinct runs of three characters in a name, or the name itself if it is shorter."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1))), lambda i: F.substring(name, i, 3)))


def names_that_meet(rare: DataFrame, percent: int) -> DataFrame:
    """``(left, right)`` for names with a common piece in ``rare (name, side, size, at, piece)`` that can be alike enough.

    ``at`` is the place of the piece among the ``size`` pieces of its name, the rarest first.
    """
    one, other = (
        rare.where(F.col("side") == i).select("piece", F.col("name").alias(side), F.col("size").alias(f"{side}_size"), (F.col("size") - F.col("at")).alias(f"{side}_rest"))
        for i, side in enumerate(("left", "right"))
    )
    # From the first piece that two names share on, the rest of each must hold all that they share.
    enough = F.least("left_rest", "right_rest") * (100 + percent) >= (F.col("left_size") + F.col("right_size")) * percent
    return one.join(other, "piece").where(enough).select("left", "right").distinct()


def similar_names(left: DataFrame, right: DataFrame, percent: int = 70) -> DataFrame:
    """``(left, right, score)`` for all names that share at least ``percent`` of the pieces in either.

    ``left`` and ``right`` have a column ``name`` without repeats. Two such names share one of their
    rarest pieces: of n pieces, one of the first n - percent * n + 1. So names meet only by those,
    and a piece that very many names have, such as that of " inc", brings none together.
    """
    sides = left.select("name", F.lit(0).alias("side")).unionByName(right.select("name", F.lit(1).alias("side")))
    sides = materialized(sides.withColumn("pieces", name_pieces(F.col("name"))), "names")
    pieces = sides.select("name", "side", F.explode("pieces").alias("piece"))
    common = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ranked = pieces.join(common, "piece").groupBy("name", "side").agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("p"))
    needed = F.size("p") - F.ceil(F.size("p") * percent / 100).cast("int") + 1
    rare = ranked.select("name", "side", F.size("p").alias("size"), F.posexplode(F.slice("p", F.lit(1), needed)["piece"]).alias("at", "piece"))
    # Few rows that meet in very many pairs: their number of files sets how many tasks share that work.
    rare = materialized(rare.repartition(4 * left.sparkSession.sparkContext.defaultParallelism, "piece"), "rare-pieces")
    pairs = names_that_meet(rare, percent)
    for i, side in enumerate(("left", "right")):
        pairs = pairs.join(sides.where(F.col("side") == i).select(F.col("name").alias(side), F.col("pieces").alias(f"{side}_pieces")), side)
    shared = F.size(F.array_intersect("left_pieces", "right_pieces"))
    either = F.size("left_pieces") + F.size("right_pieces") - shared
    return pairs.where(shared * 100 >= either * percent).select("left", "right", (shared / either).alias("score"))


def recipient_id_suggestions(rows: DataFrame) -> DataFrame:
    """For each current transaction without a contractor id, the known contractor whose name is most alike.

    A contractor counts with every name that stands beside its id. ``tied_contractors`` tells how many
    have the best score; the smallest id is given. Each name is compared once, however many rows have it.
    """
    named = F.col(RECIPIENT_NAME)
    known = materialized(rows.where(F.col(RECIPIENT_UEI).isNotNull()).select(RECIPIENT_UEI, named).distinct(), "known-spellings")
    known = materialized(known.select(RECIPIENT_UEI, plain_name(named).alias("right")).dropna().distinct(), "known-names")
    asked = current_transactions(rows, RECIPIENT_UEI, RECIPIENT_NAME).where(F.col(RECIPIENT_UEI).isNull())
    asked = materialized(asked.select(TXN_KEY, RECIPIENT_NAME, plain_name(named).alias("left")), "unknown-recipients")
    names = lambda df, c: df.where(F.col(c).isNotNull()).select(F.col(c).alias("name")).distinct()
    pairs = similar_names(names(asked, "left"), names(known, "right")).join(known, "right")
    scores = pairs.groupBy("left", RECIPIENT_UEI).agg(F.max("score").alias("score")).groupBy("left", "score")
    scores = scores.agg(F.min(RECIPIENT_UEI).alias("uei"), F.count(F.lit(1)).alias("n"))
    best = scores.groupBy("left").agg(F.max(F.struct("score", "uei", "n")).alias("best"))
    tied = F.coalesce("best.n", F.lit(0)).alias("tied_contractors")
    return asked.join(best, "left", "left").select(TXN_KEY, RECIPIENT_NAME, F.col("best.uei").alias("suggested_uei"), F.col("best.score").alias("score"), tied)


def code_combinations(rows: DataFrame, support: float = 0.01) -> DataFrame:
    """Which further code contractors sell to an agency along with a set of codes.

    A basket holds the industry and product codes that one contractor sells to one agency. A row needs
    at least the share ``support`` of all baskets.
    """
    codes = F.array_compact(F.array(F.concat(F.lit("naics:"), code_as_text(NAICS)), F.concat(F.lit("psc:"), F.col(PSC).cast("string"))))
    sold = rows.where(F.col(RECIPIENT_UEI).isNotNull() & F.col(AGENCY).isNotNull()).select(RECIPIENT_UEI, AGENCY, F.explode(codes).alias("code"))
    baskets = materialized(sold.groupBy(RECIPIENT_UEI, AGENCY).agg(F.collect_set("code").alias("items")), "baskets")
    every = baskets.count()
    lowest = support * (1 - 1e-12)  # a share that is met exactly must not be lost to rounding
    rules = FPGrowth(minSupport=lowest, minConfidence=0.0).fit(baskets).associationRules
    together = F.round(F.col("support") * every).cast("long")
    found = rules.select(
        F.array_join(F.array_sort("antecedent"), ", ").alias("codes"),
        F.get("consequent", F.lit(0)).alias("further_code"),
        together.alias("baskets"),
        (together / F.lit(every)).alias("support"),
        "confidence",
    )
    return order_report(found, [("confidence", "desc"), ("baskets", "desc"), ("codes", "asc"), ("further_code", "asc")])


def contractor_network_rank(subs: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Contractors by how much business they do with other well-connected ones, as prime or subcontractor.

    A contractor hands ``damping`` of its score on to its partners, in proportion to the business with each;
    the rest is shared by all. As business counts both ways, Chebyshev's iteration applies: it moves each score
    on from the last two, in far fewer steps. They end once no score can be off by more than ``tolerance`` of
    itself, which holds when none moves by more than that part of what everyone gets from the shared rest.
    Several steps run as one job. The links stay where they are; only scores are shuffled.
    """
    usable = F.when(~F.isnan(SUB_AMOUNT) & (F.abs(SUB_AMOUNT) != float("inf")), F.col(SUB_AMOUNT))
    pairs = subs.distinct().where(F.col(PRIME_UEI) != F.col(SUB_UEI)).groupBy(F.least(PRIME_UEI, SUB_UEI).alias("a"), F.greatest(PRIME_UEI, SUB_UEI).alias("b"))
    pairs = materialized(pairs.agg(F.sum(usable).alias("weight")).where("weight > 0"), "partners")
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    totals = links.groupBy("a").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("partners"))
    totals = materialized(totals.withColumn("id", F.monotonically_increasing_id()), "partner-counts")
    n = totals.count()
    links = links.join(totals, "a").select("id", "b", (F.col("weight") / F.col("total")).alias("share"), F.lit(0).alias("own"))
    links = links.join(totals.select(F.col("a").alias("b"), F.col("id").alias("to")), "b").drop("b")
    # A link to itself carries a contractor's own scores into the next step.
    links = materialized(links.unionByName(totals.select("id", F.lit(0.0).alias("share"), F.lit(1).alias("own"), F.col("id").alias("to"))), "partner-shares")
    links = links.repartition(int(subs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id").persist()
    scores = totals.select("id", F.lit(1.0 / max(n, 1)).alias("next"), F.lit(0.0).alias("last"), F.lit(0.0).alias("score"))
    moved, pull = float(n > 0), 0.0
    while moved * n > tolerance * (1 - damping):
        for _ in range(STEPS):
            pull = 1 / (1 - damping**2 * pull / (4 if pull > 1 else 2)) if pull else 1.0
            sums = [F.sum(F.col(score) * F.col(part)).alias(name) for score, part, name in (("next", "share", "given"), ("next", "own", "now"), ("last", "own", "last"))]
            given = links.join(scores, "id").groupBy(F.col("to").alias("id")).agg(*sums)
            given = given.select("id", "now", "last", (F.lit((1 - damping) / n) + damping * F.col("given")).alias("score"))
            scores = given.select("id", (pull * (F.col("score") - F.col("last")) + F.col("last")).alias("next"), F.col("now").alias("last"), "score")
        scores = materialized(scores, "scores")
        moved = scores.agg(F.max(F.abs(F.col("score") - F.col("last")))).first()[0]
    links.unpersist()
    scores = scores.join(totals, "id")
    return order_report(scores.select(F.col("a").alias("contractor_uei"), "score", "partners"), [("score", "desc"), ("contractor_uei", "asc")])
