"""Cut a corpus into shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted, spare
from spendlens.session import materialized

#: Hash bits by which a crowded bucket is looked at more closely in one pass.
STEP = 8


def shard_directory(sizes: DataFrame, limit_bytes: int) -> DataFrame:
    """``(bits, prefix, depth, shard_bytes, parts)`` from the rows ``(hash, bytes)`` of a corpus.

    All documents start in one bucket. A bucket over the limit is split by the next
    bit of the hash, the others stay. Sizes are summed once by as many leading bits as
    an even spread would need and two more; the sums of all shorter prefixes follow
    from these, and the shortest prefix that fits is the shard. Only what is still over
    the limit is summed again, by further bits. The rows of a bucket that no bit can split
    (those with one hash) are dealt to ``parts`` of four limits or so, to be cut into pages;
    other buckets, and single documents over the limit, have 0 parts.
    """
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    first, bits, directory = 0, max(0, math.ceil(math.log2(max(1.0, total / limit_bytes)))) + 2, None
    while True:
        cells = sizes.groupBy(F.shiftrightunsigned("hash", 64 - bits).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("docs"), (F.min("hash") == F.max("hash")).alias("one_hash")
        )
        cells = materialized(cells, "directory")
        above = cells.select("prefix", "bytes", F.explode(F.sequence(F.lit(first), F.lit(bits))).alias("depth"))
        above = above.withColumn("node", F.expr(f"shiftrightunsigned(prefix, {bits} - depth)"))
        nodes = above.groupBy("depth", "node").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit_bytes)
        fits = above.join(nodes, ["depth", "node"]).groupBy("prefix").agg(F.min(F.struct("depth", "shard_bytes")).alias("x"))
        fits = fits.select("prefix", "x.*", F.lit(0).alias("parts"))
        stuck = F.col("one_hash") | F.lit(bits + STEP > 63)
        parts = F.when(F.col("docs") == 1, 0).otherwise(F.ceil(F.col("bytes") / (4 * limit_bytes))).cast("int")
        crowded = cells.where(F.col("bytes") > limit_bytes)
        alone = crowded.where(stuck).select("prefix", F.lit(bits).alias("depth"), F.col("bytes").alias("shard_bytes"), parts.alias("parts"))
        found = fits.unionByName(alone).select(F.lit(bits).alias("bits"), "*")
        directory = found if directory is None else directory.unionByName(found)
        crowded = crowded.where(~stuck).select("prefix")
        if not crowded.take(1):
            return directory
        inside = F.shiftrightunsigned("hash", 64 - bits) == F.col("prefix")
        sizes, first, bits = sizes.join(crowded, inside, "left_semi"), bits + 1, bits + STEP


def assign_shards(
    docs: DataFrame, limit_bytes: int, id_col: str = "doc_id", text_col: str = "text", out: str = "shard"
) -> DataFrame:
    """``docs`` with the columns ``out``, ``<out>_bytes`` (of the shard) and ``<out>_doc_bytes`` (of the row).

    A shard is named by the hash bits that its documents share (``root`` for none), and
    holds ``limit_bytes`` of UTF-8 text or less; only a single longer document goes over.
    NULL texts count 0 bytes. Rows that agree in id and text have one hash: if they alone
    are over the limit, they fill several pages (``0110.3.1``), each a shard within the
    limit, and ``<out>_bytes`` is that of all pages. If ``docs`` has one of the new names
    already, the new column gets a leading underscore.
    """
    shard, shard_bytes, size = (spare(docs, n) for n in (out, f"{out}_bytes", f"{out}_doc_bytes"))
    hash_ = spare(docs, "_hash")
    keyed = docs.withColumn(size, F.coalesce(F.octet_length(quoted(text_col).cast("string")), F.lit(0)).cast("long"))
    keyed = keyed.withColumn(hash_, F.xxhash64(quoted(id_col), quoted(text_col)))
    sizes = materialized(keyed.select(F.col(hash_).alias("hash"), F.col(size).alias("bytes")), "directory")
    directory = shard_directory(sizes, limit_bytes)
    # One entry for each prefix of the first level holds the deeper ones below it.
    top = directory.agg(F.min("bits")).first()[0] or 2
    cell, found = spare(keyed, "_cell"), spare(keyed, "_found")
    entry = F.struct("bits", "prefix", "depth", "shard_bytes", "parts")
    cells = directory.groupBy(F.expr(f"shiftrightunsigned(prefix, bits - {top})").alias(cell)).agg(F.collect_list(entry).alias(found))
    joined = keyed.join(cells, F.shiftrightunsigned(F.col(hash_), 64 - top) == F.col(cell))
    joined = joined.withColumn(found, F.expr(f"filter({found}, x -> shiftrightunsigned({hash_}, 64 - x.bits) = x.prefix)[0]"))
    name = F.expr(f"if({found}.depth = 0, 'root', lpad(bin(shiftrightunsigned({found}.prefix, {found}.bits - {found}.depth)), {found}.depth, '0'))")
    joined = joined.withColumn(shard, name).withColumn(shard_bytes, F.col(found)["shard_bytes"])
    if directory.where("parts > 0").take(1):
        paged = _in_pages(joined.where(F.col(found)["parts"] > 0), F.col(found)["parts"], shard, size, limit_bytes)
        joined = joined.where(F.col(found)["parts"] == 0).unionByName(paged.select(*joined.columns))
    return joined.select(*[quoted(c) for c in docs.columns], shard, shard_bytes, size)


def _in_pages(rows: DataFrame, parts: Column, shard: str, size: str, limit_bytes: int) -> DataFrame:
    """``rows`` with their page added to their shard: numbered within their part, as many to a page as surely fit."""
    deal, part, page = (spare(rows, n) for n in ("_deal", "_part", "_page"))
    dealt = rows.withColumn(deal, F.rand(42)).withColumn(part, F.floor(F.col(deal) * parts))
    alike = Window.partitionBy(shard, part)
    room = F.greatest(F.lit(1), F.floor(limit_bytes / F.max(size).over(alike)))
    numbered = dealt.withColumn(page, F.floor((F.row_number().over(alike.orderBy(deal)) - 1) / room))
    return numbered.withColumn(shard, F.concat_ws(".", shard, part, page))
