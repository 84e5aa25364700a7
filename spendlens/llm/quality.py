"""Quality rules with thresholds that adapt to each language and source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted, spare
from spendlens.session import materialized

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Ratios that the adaptive rules judge. For each, the quantile of a group that marks its outer edge, and how many
#: times as far from the median as that edge a text may lie. Repetition is rare, so only its last percent shows it.
RATIOS = {"word_length": (0.9, 5), "symbol_share": (0.9, 5), "dup_share": (0.99, 2), "repeat_share": (0.99, 2)}
#: What is allowed beyond, so that one symbol does not condemn a text where the others have none.
GRAIN = 0.02
#: Documents with which a source's own limits count as much as those of its whole language; more count more.
EVEN_WEIGHT = 500


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i")),
    )

    def covered(by_hash: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            return (x["h"] == F.get(by_hash, k - 1)["h"]) | (x["h"] == F.get(by_hash, k + 1)["h"])

        starts = F.sort_array(F.transform(F.filter(by_hash, twice), lambda x: x["i"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(-2).alias("last"))
        step = lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, state, step, lambda s: s["n"])

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.sort_array(windows), covered))


def with_measures(docs: DataFrame, text_col: str, out: str) -> DataFrame:
    """``docs`` with the struct column ``out`` of ``MEASURES``, from built-in functions on each row alone."""
    text = F.coalesce(quoted(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeats")))
    measures = {
        "n_words": F.col(out)["n"],
        "word_chars": F.col(out)["chars"],
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": F.col(out)["repeats"],
    }
    struct = F.struct(*[measures[m].cast("long").alias(m) for m in MEASURES], F.size(lines).cast("long").alias("n_lines"))
    return docs.withColumn(out, counts).withColumn(out, struct)


def _ratios(m: Column) -> dict[str, Column]:
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "word_length": m["word_chars"] / words,
        "symbol_share": m["n_symbols"] / words,
        "dup_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeat_share": m["n_repeat_words"] / words,
    }


def _fences(measured: DataFrame, lang: Column, source: Column, m: Column) -> DataFrame:
    """``(lang, source, <ratio>_low, <ratio>_high)`` per language and source.

    Each group is summed up in one quantile sketch per ratio, and the sketches of a
    language's sources merge into one for the language. Limits come from both, a source's
    own weighing the more the more documents it has.
    """
    passing = measured.where(~base_failed(m)).select(lang.alias("lang"), source.alias("source"), *[r.alias(k) for k, r in _ratios(m).items()])
    own = materialized(passing.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(r, 4096).alias(r) for r in RATIOS]), "quality")
    whole = own.groupBy(F.col("lang").alias("all_lang")).agg(*[F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATIOS])
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("all_lang")))
    n = F.kll_sketch_get_n_double(F.col("word_length"))
    weight = n / (n + EVEN_WEIGHT)

    def limit(ratio: str, edge: float, reach: int) -> Column:
        def of(sketch: str) -> Column:
            middle, outer = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, edge))
            return middle + reach * (outer - middle)

        return weight * of(ratio) + (1 - weight) * of(f"all_{ratio}")

    limits = []
    for ratio, (edge, reach) in RATIOS.items():
        limits.append(F.round(limit(ratio, round(1 - edge, 2), reach) - GRAIN, 2).alias(f"{ratio}_low"))
        limits.append(F.round(limit(ratio, edge, reach) + GRAIN, 2).alias(f"{ratio}_high"))
    return materialized(both.select("lang", "source", *limits), "quality")


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly made of phrases that it repeats."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def with_verdict(measured: DataFrame, measures: str, out: str, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``measured`` with the boolean column ``out``: whether the rules keep the row.

    ``measures`` names the column that ``with_measures`` made. A row is kept if it
    passes the base rules and none of its ratios lies far outside what is usual for
    its language and source. ``measured`` is read twice, so hand in a written table.
    NULL is a language and a source like any other.
    """
    m, (lang, source) = F.col(measures), (quoted(lang_col), quoted(source_col))
    fences = _fences(measured, lang, source, m)
    names = {c: spare(measured, f"_{c}") for c in fences.columns}
    fences = fences.withColumnsRenamed(names)
    same = lang.eqNullSafe(F.col(names["lang"])) & source.eqNullSafe(F.col(names["source"]))
    inside = [r.between(F.col(names[f"{k}_low"]), F.col(names[f"{k}_high"])) for k, r in _ratios(m).items()]
    verdict = ~base_failed(m) & reduce(lambda a, b: a & b, inside)
    return measured.join(fences, same, "left").withColumn(out, F.coalesce(verdict, F.lit(False))).drop(*names.values())


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(id, MEASURES..., base_failed, kept)`` for every row of ``docs``, repeated ones included; no rows for no rows.

    NULL texts count as empty.
    """
    narrow = docs.select(quoted(id_col).alias("id"), quoted(lang_col).alias("lang"), quoted(source_col).alias("source"), quoted(text_col).alias("text"))
    measured = materialized(with_measures(narrow, "text", "m").drop("text"), "quality")
    judged = with_verdict(measured, "m", "kept")
    return judged.select("id", *[F.col("m")[c].alias(c) for c in MEASURES], base_failed(F.col("m")).alias("base_failed"), "kept")


def keep_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are."""
    measures, kept = spare(docs, "_measures"), spare(docs, "_kept")
    measured = materialized(with_measures(docs, text_col, measures), "quality")
    return with_verdict(measured, measures, kept, lang_col, source_col).where(F.col(kept)).select(*[quoted(c) for c in docs.columns])
