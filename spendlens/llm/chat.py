"""Turn reply trees into chat training texts with a loss mask."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted
from spendlens.session import materialized

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates. Inside a text, a backslash after the first character disarms them.
CONTROL = r"\|[^|<>\s]+\||/?s|</?SYS>"
_ARMED = re.compile(rf"(<)(\\*)((?:{CONTROL})>)|(\[)(\\*)(/?INST\])")
_DISARMED = re.compile(rf"(<)\\(\\*)((?:{CONTROL})>)|(\[)\\(\\*)(/?INST\])")
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    return _ARMED.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def unescape(text: str) -> str:
    return _DISARMED.sub(lambda m: f"{m[1] or m[4]}{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def render(roles: list[str], texts: list[str], learn: str = "assistant") -> tuple[str, list[int]]:
    """The formatted conversation, and start and end of every text to learn from, in turn."""
    parts, mask, at = [], [], 0
    for role, text in zip(roles, texts, strict=True):
        head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == learn:
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` was given."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(plain(role), unescape(text)) for role, text in TURN.findall(formatted)]


def in_turn_order(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """``(conv, node, parent, role, text, score)``: a plain conversation as a tree with one branch.

    Each row answers the one before it; rows of one turn follow by role and text, NULLs
    first. NULL roles and texts count as empty.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = messages.select(quoted(conv_col).alias("conv"), quoted(turn_col).alias("turn"), "role", "text")
    node = F.row_number().over(order).cast("long")
    rows = rows.withColumn("node", node).withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))
    return rows.select("conv", "node", "parent", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.lit(0.0).alias("score"))


def chains(tree: DataFrame) -> DataFrame:
    """Every node with its chain: nodes in a row, each the only reply to the one before it.

    ``last`` is the chain's last node, the only one that other chains can answer; ``place``
    counts from the first node, ``steps`` and ``total`` are the chain's length and sum of scores.
    """
    by_node = Window.partitionBy("conv").orderBy("node")
    rows = tree.select("conv", "node", "parent", "score", F.lag("node").over(by_node).alias("before"))
    rows = rows.withColumn("replies", F.count("*").over(Window.partitionBy("conv", "parent")))
    follows = F.coalesce((F.col("parent") == F.col("before")) & (F.col("replies") == 1), F.lit(False))
    rows = rows.withColumn("first", F.last(F.when(~follows, F.col("node")), ignorenulls=True).over(by_node))
    chain = Window.partitionBy("conv", "first").orderBy("node")
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = F.last("node").over(whole).alias("last"), F.count("*").over(whole).alias("steps"), F.sum("score").over(whole).alias("total")
    return rows.select("conv", "node", "parent", F.row_number().over(chain).alias("place"), *sums)


def best_paths(tree: DataFrame, branches: int = 1) -> DataFrame:
    """``(conv, branch, depth, node)`` of the ``branches`` best root-to-leaf paths of every tree.

    ``tree`` has ``(conv, node, parent, score)``, nodes unique within a conversation. A
    path's score is the mean of its nodes'; ties go to the smaller leaf. A node whose
    parent is missing is a root. Replies that form a cycle have no root and no path.
    Chains count as one node, so a plain conversation needs no joins. Each self-join doubles
    the distance to the known ancestor, so their number grows with the logarithm of the
    most chains on a path.
    """
    members = materialized(chains(tree), "paths")
    tree = members.where("place = 1").select("conv", F.col("last").alias("node"), "parent", "total", "steps")
    known = tree.select("conv", F.col("node").alias("parent"))
    jumps = tree.join(known, ["conv", "parent"], "left_semi").select("conv", "node", "parent", "total", "steps")
    roots = tree.join(jumps, ["conv", "node"], "left_anti").select("conv", "node", F.lit(None).cast("long").alias("parent"), "total", "steps")
    known = jumps.unionByName(roots).select("conv", "node", F.col("parent").cast("long").alias("up"), "total", F.col("steps").alias("depth"))
    moved = known = materialized(known, "paths")
    state, levels, left = moved.where("up is null"), [], moved.where("up is not null").count()
    while left:
        below = moved.where("up is not null")
        levels.append(below.select("conv", "node", "up"))
        # Only nodes that others still point to are looked up, so one long path doesn't carry all short ones along.
        known = materialized(known.join(below.select("conv", F.col("up").alias("node")).distinct(), ["conv", "node"], "left_semi"), "paths")
        above = known.select("conv", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("steps"))
        total, depth = (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("steps")).alias("depth")
        moved = materialized(below.join(above, ["conv", "up"]).select("conv", "node", F.col("next").alias("up"), total, depth), "paths")
        known, state = moved.unionByName(known.where("up is null")), state.unionByName(moved.where("up is null"))
        before, left = left, moved.where("up is not null").count()
        if left == before:  # only cycles are left
            break
    leaves = state.join(jumps.select("conv", F.col("parent").alias("node")).distinct(), ["conv", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv").orderBy(F.desc(F.col("total") / F.col("depth")), "node"))
    path = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("conv", "branch", "node")
    for level in reversed(levels):  # every distance to the leaf is a sum of different powers of two
        both = F.explode(F.array_compact(F.array("node", "up"))).alias("node")
        path = path.join(level, ["conv", "node"], "left").select("conv", "branch", both)
    path = path.join(state.select("conv", "node", "depth"), ["conv", "node"]).withColumnRenamed("node", "last")
    depth = (F.col("depth") - F.col("steps") + F.col("place")).alias("depth")
    return path.join(members.select("conv", "last", "node", "steps", "place"), ["conv", "last"]).select("conv", "branch", depth, "node")


def format_chats(tree: DataFrame, branches: int = 1) -> DataFrame:
    """``(conv, branch, formatted, mask)``: one training text for each of the best paths.

    ``tree`` adds ``role`` and ``text`` to what ``best_paths`` needs. ``mask`` holds start
    and end, in characters, of every assistant text. ``read_back`` gives the turns again.
    NULL is a conversation like any other.
    """
    tree = materialized(tree.withColumn("conv", F.struct("conv")), "chats")  # structs are equal even if they hold NULL
    turns = best_paths(tree, branches).join(tree.select("conv", "node", "role", "text"), ["conv", "node"])
    turns = turns.groupBy("conv", "branch").agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("t"))

    @F.pandas_udf("formatted string, mask array<int>")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(list(r), list(t)) for r, t in zip(roles, texts, strict=True)], columns=["formatted", "mask"])

    return turns.select("conv", "branch", rendered("t.role", "t.text").alias("x")).select("conv.conv", "branch", "x.*")


def digests(formatted: DataFrame) -> DataFrame:
    """``(conv, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``, all read back from the output."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def summed(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks, strict=True):
            turns, loss = read_back(text), "".join(unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2], strict=True))
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), _sha256(told), len(loss), _sha256(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv", summed("formatted", "mask").alias("x")).select("conv", "x.*")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
