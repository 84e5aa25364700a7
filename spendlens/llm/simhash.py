"""SimHash near-duplicate groups, linked by a self-join of the fingerprints' binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.columns import one_row_per_key, quoted, spare
from spendlens.llm.components import connected_components
from spendlens.session import materialized

#: Fingerprints that one task compares at most, unless they agree in too many leading bits to part.
TASK_FINGERPRINTS = 16_384
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n]
    ends = ends[len(words) - n :]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        for byte, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * byte : 8 * byte + 8] += np.bincount(column, minlength=256) @ BITS
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text_col: str, out: str, shingle_words: int = 3) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.withColumn(out, simhash(quoted(text_col).cast("string")))


def _split(lo: np.ndarray, hi: np.ndarray, values: np.ndarray, bit: int) -> np.ndarray:
    """Where the children of the trie nodes ``values[lo:hi]`` part at ``bit``."""
    first = values[np.minimum(lo, len(values) - 1)]
    return np.clip(np.searchsorted(values, (first >> np.uint64(bit) | np.uint64(1)) << np.uint64(bit)), lo, hi)


def _close_pairs(a: np.ndarray, b: np.ndarray, same: bool, max_bits: int, leaf: int = 16) -> Iterator[tuple]:
    """Positions in the sorted arrays ``a`` and ``b`` of fingerprints that differ in ``max_bits`` or fewer.

    Pairs of trie nodes go down together, one bit at a time. A pair whose paths
    already differ in more bits than allowed is dropped with all that is below it;
    small nodes are compared directly. With ``same``, ``a`` is ``b``.
    """
    todo = [(63, np.array([[0, len(a), 0, len(b), 0]]))]
    while todo:
        bit, nodes = todo.pop()
        if len(nodes) > BLOCK:
            todo += [(bit, part) for part in np.array_split(nodes, len(nodes) // BLOCK + 1)]
            continue
        sizes = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        done = (sizes <= leaf * leaf) | (bit < 0)
        ends, run = nodes[done], sizes[done]
        for part in np.array_split(np.arange(len(ends)), int(run.sum()) // (BLOCK * 16) + 1):
            k, n = ends[part], run[part]
            row = np.repeat(np.arange(len(k)), n)
            i = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            width = k[row, 3] - k[row, 2]
            x, y = k[row, 0] + i // np.maximum(width, 1), k[row, 2] + i % np.maximum(width, 1)
            near = np.bitwise_count(a[x] ^ b[y]) <= max_bits
            near &= (x < y) if same else True
            yield x[near], y[near]
        if len(rest := nodes[~done]):
            (al, ah, bl, bh, e), children = rest.T, []
            am, bm = _split(al, ah, a, bit), _split(bl, bh, b, bit)
            for p, q, r, s, more in ((al, am, bl, bm, 0), (am, ah, bm, bh, 0), (al, am, bm, bh, 1), (am, ah, bl, bm, 1)):
                keep = (p < q) & (r < s) & (e + more <= max_bits)
                if same:  # of two mirrored node pairs one is enough
                    keep &= p <= r
                children.append(np.column_stack([p, q, r, s, e + more])[keep])
            todo.append((bit - 1, np.concatenate(children)))


def _forest(values: np.ndarray, pairs: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs: each linked value with the smallest value it reaches here."""
    root = np.arange(len(values))
    for x, y in pairs:
        while len(x):
            rx, ry = root[x], root[y]
            open_ = rx != ry
            x, y, rx, ry = x[open_], y[open_], rx[open_], ry[open_]
            np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
            while not np.array_equal(root, root[root]):
                root = root[root]
    child = np.flatnonzero(root != np.arange(len(values)))
    return values[child], values[root[child]]


def trie_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` of each other, few per fingerprint.

    ``prints`` holds distinct fingerprints in column ``fp``. The top of the trie is
    cut into node pairs that can hold close fingerprints; a pair with too many rows
    for one task is cut again, further down. Each task then goes down its node pair.
    """
    step = 4
    count = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / (TASK_FINGERPRINTS / 4)))))
    near = [m for m in range(1 << depth) if m.bit_count() <= max_bits]
    top = F.shiftrightunsigned("fp", 64 - depth) if depth else F.lit(0).cast("long")
    pairs = F.explode(F.array(*[F.lit(m).cast("long") for m in near])).alias("m")
    parts = prints.select("fp", top.alias("own"), pairs).select(
        "fp", F.least("own", F.col("own").bitwiseXOR(F.col("m"))).alias("a"), F.greatest("own", F.col("own").bitwiseXOR(F.col("m"))).alias("b")
    )

    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        depth_, left, right = key[0], key[1], key[2]
        values = np.sort(rows["fp"].to_numpy().astype(np.int64).view(np.uint64))
        if left == right:
            found = _close_pairs(values, values, True, max_bits)
        else:
            cut = int(np.searchsorted(values, np.uint64(int(right) << (64 - int(depth_)))))
            found = ((x, y + cut) for x, y in _close_pairs(values[:cut], values[cut:], False, max_bits))
        child, parent = _forest(values, found)
        return pd.DataFrame({"a": child.view(np.int64), "b": parent.view(np.int64)})

    links = None
    while parts is not None:
        sizes = materialized(parts.groupBy("a", "b").count().where(F.col("count") > TASK_FINGERPRINTS).select("a", "b"), "trie")
        crowded = depth + step <= 60 and not sizes.isEmpty()
        small = parts.join(sizes, ["a", "b"], "left_anti") if crowded else parts
        more = small.groupBy(F.lit(depth).alias("depth"), "a", "b").applyInPandas(linked, "a long, b long")
        links = more if links is None else links.unionByName(more)
        if not crowded:
            break
        split, depth = parts.join(sizes, ["a", "b"], "left_semi"), depth + step
        own = F.shiftrightunsigned("fp", 64 - depth)
        other = F.when(F.shiftrightunsigned("own", step) == F.col("a"), F.col("b")).otherwise(F.col("a"))
        tails = F.array(*[F.lit(t).cast("long") for t in range(1 << step)])
        parts = (
            split.withColumn("own", own)
            .select("fp", "own", F.explode(F.transform(tails, lambda t: F.shiftleft(other, step).bitwiseOR(t))).alias("other"))
            .where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= max_bits)
            .select("fp", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        )
    return links


def _first_of_groups(rows: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``(fp, group, first)``: each fingerprint of ``rows`` with the name of its group, and the least ``first`` of its rows.

    Equal fingerprints are summed up first, so a text copied a million times is one node.
    """
    prints = materialized(rows.groupBy("fp").agg(F.min(first).alias("first")), "fingerprints")
    member = connected_components(trie_links(prints.select("fp"), max_bits), "a", "b").withColumnsRenamed({"node": "fp", "component": "group"})
    return prints.join(member, "fp", "left").select("fp", F.coalesce("group", "fp").alias("group"), "first")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, fp, component_id)`` per row: its fingerprint and the smallest id of its group.

    Two documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; a group is everything reachable over links. NULL, empty and blank texts
    have fingerprint 0 and are linked like any other. Repeated rows stay, in one group.
    A group without any id has a NULL ``component_id``. Other columns of ``docs`` are not
    read.
    """
    narrow = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    rows = materialized(with_fingerprint(narrow, "text", "fp", shingle_words).select("id", "fp"), "fingerprints")
    member = materialized(_first_of_groups(rows, F.col("id"), max_bits), "fingerprints")
    smallest = member.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(member.join(smallest, "group").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id, NULL last.

    Different texts under one id are judged apart, each in its own group. Of rows that
    share id and group, a hash of the whole row decides, so reruns agree.
    """
    id_ = quoted(id_col)
    key = F.struct(F.xxhash64(id_).alias("id_hash"), F.xxhash64(*map(quoted, docs.columns)).alias("row_hash"))
    narrow = docs.select(id_.alias("id"), key.alias("key"), quoted(text_col).alias("text"))
    rows = materialized(with_fingerprint(narrow, "text", "fp", shingle_words).select("id", "key", "fp"), "fingerprints")
    groups = _first_of_groups(rows, F.struct(F.col("id").isNull(), "id", "key"), max_bits)
    kept = spare(docs, "_kept")
    first = groups.groupBy("group").agg(F.min("first")["key"].alias(kept)).select(kept)
    return one_row_per_key(docs.withColumn(kept, key).join(first, kept, "left_semi"), kept).drop(kept)
