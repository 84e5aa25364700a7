"""The trie of shared conversation beginnings, for caching prompts and saving tokens."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted
from spendlens.session import materialized

#: Turns in one column block. A longer conversation goes on in further blocks, keyed by the node it has reached.
WIDTH = 8
_T = [f"t{i}" for i in range(1, WIDTH + 1)]


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def _node(prior: Column, turns: list[Column]) -> Column:
    """The id of the node that ``turns`` lead to from the node ``prior``; missing turns are skipped."""
    return F.when(turns[0].isNull(), prior).otherwise(_digest(F.concat(prior, *[F.coalesce(t, F.lit(b"")) for t in turns])))


def _paths(messages: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str) -> DataFrame:
    """``(conv, ids, sizes)``: the turns of each conversation in order, as digests, and the bytes in their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.struct(quoted(turn_col).alias("turn"), _digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = messages.select(quoted(conv_col).alias("conv"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(quoted(conv_col).alias("conv")), allowMissingColumns=True)
    turns = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    return turns.select("conv", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def _blocks(paths: DataFrame) -> DataFrame:
    """One row for every ``WIDTH`` turns of a conversation: its block, the node before it and its turns as columns."""
    turn = lambda block, i: F.get("ids", block * WIDTH + i)
    more = F.slice(F.sequence(F.lit(0), F.ceil(F.size("ids") / WIDTH).cast("int")), 2, F.greatest(F.ceil(F.size("ids") / WIDTH).cast("int") - 1, F.lit(0)))
    reached = lambda nodes, block: F.concat(nodes, F.array(_node(F.element_at(nodes, -1), [turn(block - 1, i) for i in range(WIDTH)])))
    starts = paths.select("*", F.posexplode(F.aggregate(more, F.array(F.lit(b"")), reached)).alias("block", "prior"))
    return starts.select("*", *[turn(F.col("block"), i).alias(t) for i, t in enumerate(_T)])


def _rolled_up(blocks: DataFrame, values: str) -> DataFrame:
    """``values`` summed up for every node: all prefixes in each block at once. ``steps`` counts a node's turns in its block."""
    turns = ", ".join(_T)
    rolled = blocks.sparkSession.sql(
        f"SELECT block, prior, {turns}, {WIDTH} - bit_count(grouping_id()) AS steps, {values} FROM {{blocks}} GROUP BY block, prior, ROLLUP ({turns})",
        blocks=blocks,
    )
    # A conversation that ends within the block has no node there; the start of a later block is the end of the one before.
    return rolled.where(F.when(F.col("steps") == 0, F.col("block") == 0).otherwise(F.get(F.array(*_T), F.col("steps") - 1).isNotNull()))


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` from ``(node, conv)``: the digest of the ids, ascending and joined by commas.

    A node where very many conversations end is joined in pieces, which one task then only streams through.
    """
    piece = ends.groupBy("node", F.shiftright("conv", 16).alias("piece")).agg(F.sort_array(F.collect_list("conv")).alias("convs"))
    piece = piece.select("node", "piece", F.array_join(F.col("convs").cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["node"], batch["ids"], strict=True):
                if at == node:
                    digest.update(b"," + ids.encode())
                else:
                    done += [] if digest is None else [(node, digest.hexdigest())]
                    node, digest = at, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return piece.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInPandas(hashed, "node binary, ends_sha256 string")


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    ``messages`` has ``role`` and ``text`` beside the two named columns; a conversation's
    turns follow by ``turn_col``, NULL first, and those of one turn by a hash of what they say.
    NULL roles and texts count as empty, rows with a NULL conversation are left out, other
    columns are ignored. ``conversations`` may list more ids, so that those without a
    message count too. An empty table has no nodes.

    Columns: ``conv_id``, the smallest conversation that starts this way; ``depth``, the number
    of turns; ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``,
    conversations that start this way; ``n_children``; ``n_leaves``, childless nodes at or below
    this one; ``saved_tokens``, the bytes of text at or below this node that need not be
    read again if every node is read once; ``ends_sha256``, a digest of the ids that end here.

    All prefixes are summed up by one ROLLUP over the columns of ``WIDTH`` turns. A
    conversation *owns* the nodes where it is the smallest; these are the end of its
    path. So a second ROLLUP over one number for each conversation, the text before its own
    nodes, gives what every subtree saves, however deep it is.
    """
    paths = materialized(_paths(messages, conversations, conv_col, turn_col), "trie-paths")
    turns = [F.col(t) for t in _T]
    nodes = _rolled_up(_blocks(paths), "min(conv) AS conv_id, count(*) AS n_convs")
    last = lambda i, steps: F.when(F.lit(i) < steps, turns[i])
    parent = _node(F.col("prior"), [last(i, F.col("steps") - 1) for i in range(WIDTH)])
    depth = F.col("block") * WIDTH + F.col("steps")
    nodes = nodes.select(_node(F.col("prior"), turns).alias("node"), F.when(depth > 0, parent).alias("parent"), depth.cast("long").alias("depth"), "conv_id", "n_convs")
    nodes = materialized(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialized(nodes.join(children, "node", "left").na.fill(0, ["n_children"]), "trie-nodes")

    own = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.min("depth").alias("first"), (F.max_by("n_children", "depth") == 0).cast("long").alias("leaf"))
    shared = F.slice("sizes", 1, F.greatest(F.coalesce(F.col("first") - 1, F.size("sizes")), F.lit(0)).cast("int"))
    total = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    told = _blocks(paths.join(own, "conv", "left").withColumn("shared", total(shared)))
    before = F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda i: total(F.slice("sizes", F.lit(1), F.col("block") * WIDTH + i)))
    sums = _rolled_up(told.withColumn("before", before), "sum(leaf) AS n_leaves, sum(shared) AS shared, min(struct(conv, shared, before)) AS own, count(*) AS n")
    above = F.coalesce(F.get("own.before", F.col("steps") - 1), F.lit(0))
    saved = F.col("shared") - F.col("own.shared") - (F.col("n") - 1) * above
    sums = sums.select(_node(F.col("prior"), turns).alias("node"), "n_leaves", saved.alias("saved_tokens"))

    ends = _blocks(paths).where(F.col("block") == F.greatest(F.ceil(F.size("ids") / WIDTH) - 1, F.lit(0)))
    ends = _hashed_ends(ends.select(_node(F.col("prior"), turns).alias("node"), "conv"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
    none = F.lit(hashlib.sha256().hexdigest())
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"))
