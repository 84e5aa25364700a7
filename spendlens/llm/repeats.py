"""Remove long passages that stand elsewhere in the corpus too, found by sparse suffix arrays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted
from spendlens.llm.phrases import BLOCK
from spendlens.session import materialized

#: Bytes to which suffixes are compared in the arrays. Every repeated string has a shared suffix start within it.
DEPTH = 32
#: Batches in which a corpus enters the index.
BATCHES = 4
#: Different surroundings of one suffix that a task compares at most, about 25 MB of text.
CROWD = 32_768
#: Rows that a task hands on at once.
ROWS = 20_000
_ODD = 0xD6E8FEB86659FD93
_VALUE = np.random.default_rng(5).integers(1, 1 << 64, 256, dtype=np.uint64)
_POWER = np.full(BLOCK, _ODD, np.uint64)
_POWER[0] = 1
_POWER = np.multiply.accumulate(_POWER)
_INVERSE = np.full(BLOCK, pow(_ODD, -1, 1 << 64), np.uint64)
_INVERSE[0] = 1
_INVERSE = np.multiply.accumulate(_INVERSE)


def suffix_starts(data: bytes, length: int) -> np.ndarray:
    """Places in ``data`` so chosen that every string of ``length`` bytes has one, the same wherever it occurs.

    It is the place with the least hash of the ``DEPTH`` bytes from there on, the first of equals.
    """
    step, found = BLOCK - length, []
    for at in range(0, max(1, len(data) - length + 1), step):
        value = _VALUE[np.frombuffer(data[at : at + BLOCK - 1], np.uint8)]
        if len(value) < length:
            break
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * _POWER[: len(value)], dtype=np.uint64)])
        hashes = (total[DEPTH:] - total[:-DEPTH]) * _INVERSE[: len(total) - DEPTH]
        hashes = ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(_ODD)) >> np.uint64(32) << np.uint64(32)
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        # The least of each run of ``width``, from running minima to both sides of fixed borders.
        width = length - DEPTH + 1
        rows = np.concatenate([hashes, np.full(-len(hashes) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
        right = np.minimum.accumulate(rows, axis=1).ravel()
        left = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        runs = len(hashes) - width + 1
        least = np.minimum(left[:runs], right[width - 1 : width - 1 + runs])
        found.append(np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64) + at)
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


class SuffixIndex:
    """Suffix arrays of the batches seen so far, in levels whose sizes grow geometrically.

    An array holds the sorted distinct suffixes of its texts, cut to ``DEPTH`` bytes.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Merge-scan a batch (column ``suffix``) against every level, then let it join them."""
        runs = materialized(suffixes.groupBy("suffix").count().sortWithinPartitions("suffix"), "suffixes")
        self.repeated.append(runs.where("count > 1").select("suffix"))
        batches, array = 1, runs.select("suffix")
        for _, level in self.levels:
            self.repeated.append(materialized(level.join(array, "suffix"), "suffixes"))
        while self.levels and self.levels[-1][0] == batches:
            batches, array = 2 * batches, self.levels.pop()[1].unionByName(array).distinct().sortWithinPartitions("suffix")
            array = materialized(array, "suffixes")
        self.levels.append((batches, array))

    def repeated_suffixes(self) -> DataFrame:
        found = self.repeated[0]
        for more in self.repeated[1:]:
            found = found.unionByName(more)
        return found.distinct()


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[list[list[tuple]]]:
    """The groups of rows with one ``key`` from sorted batches, many at a time."""
    last: list[tuple] = []
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
        rows = list(zip(*(batch[c].tolist() for c in batch.columns), strict=True))
        at = batch.columns.get_loc(key)
        if last and rows and rows[0][at] != last[0][at]:
            yield [last]
            last = []
        edges = [0, *cuts.tolist(), len(rows)]
        groups = [rows[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        groups[0] = last + groups[0]
        last = groups.pop()
        yield groups
    if last:
        yield [last]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _surroundings(data: bytes, at: int, length: int) -> tuple[bytes, int]:
    """All strings of ``length`` bytes around the suffix at ``at``, as one string, and where in it the suffix starts."""
    start = max(0, at - length + DEPTH)
    return data[start : at + length], at - start


def _common(around: bytes, at: int, first: int, last: int, length: int) -> bytes:
    """What the strings that start ``first`` to ``last`` bytes before the suffix all contain."""
    return around[at - first : at - last + length]


def _span(around: bytes, at: int, first: int, last: int, length: int) -> tuple[int, int]:
    """``first`` and ``last``, less the strings that would leave the text."""
    return max(first, at + length - len(around)), min(last, at)


def repeated_strings(members: list[tuple[bytes, int, int]], first: int, last: int, length: int) -> dict[int, list[tuple[int, int]]]:
    """For each member the distances before the suffix at which a string starts that another member has too.

    ``members`` are ``(around, at, copies)``. Strings at distances ``first`` to ``last`` are
    taken together: members that agree in all of them are done, members that don't agree
    in what these strings have in common part, and the others look at each half.
    """
    found: dict[int, list[tuple[int, int]]] = defaultdict(list)
    todo = [(first, last, list(range(len(members))))]
    while todo:
        first, last, group = todo.pop()
        alike = defaultdict(list)
        for k in group:
            around, at, _ = members[k]
            a, b = _span(around, at, first, last, length)
            if a <= b:
                alike[a, b, around[at - b : at - a + length]].append(k)
        for (a, b, _), same in alike.items():
            if len(same) > 1 or members[same[0]][2] > 1:
                for k in same:
                    found[k].append((a, b))
        if len(alike) < 2 or first == last:
            continue
        middle = (first + last) // 2
        for a, b in ((first, middle), (middle + 1, last)):
            parts = defaultdict(list)
            for same in alike.values():
                around, at, _ = members[same[0]]
                if (span := _span(around, at, a, b, length))[0] <= span[1]:
                    parts[_common(around, at, a, b, length)].append(same[0])
            todo += [(a, b, part) for part in parts.values() if len(part) > 1]
    return found


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """``(id, kept, n_bytes, removed)`` for every row: the bytes that stay, and the removed runs.

    A byte goes if a string of ``length`` bytes covers it that also starts anywhere else, in
    the same text or another. Texts are UTF-8 bytes, NULL is empty; all is judged on the texts
    as they come. ``removed`` lists ``(start, end)`` of the runs. Repeated rows repeat each other,
    rows without an id count like any other.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(quoted(id_col).alias("id"), F.coalesce(quoted(text_col).cast("string"), F.lit("")).alias("text"))
    # Rows with one key and content have the same text, and so the same repeats.
    texts = texts.withColumn("key", F.xxhash64("id")).withColumn("content", F.xxhash64("text"))
    place = "key long, content long, pos int"
    reach = length - DEPTH

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, content in zip(batch["key"], batch["text"], batch["content"], strict=True):
                data = _bytes(text)
                for pos in suffix_starts(data, length).tolist():
                    around, at = _surroundings(data, pos, length)
                    rows.append((key, content, pos, data[pos : pos + DEPTH], xxhash.xxh3_64_intdigest(around, at) - (1 << 63)))
            yield pd.DataFrame(rows, columns=["key", "content", "pos", "suffix", "around"])

    suffixes = materialized(texts.mapInPandas(starts, f"{place}, suffix binary, around long"), "suffixes")
    index = SuffixIndex()
    for batch in range(BATCHES):
        index.add(suffixes.where(F.pmod("content", F.lit(BATCHES)) == batch).select("suffix"))
    # Joins with written tables can split the rows of one very common suffix.
    repeated = materialized(index.repeated_suffixes(), "suffixes")
    shared = materialized(suffixes.join(repeated, "suffix", "left_semi"), "suffixes")

    # Suffixes with the same surroundings repeat all strings around them. The others are compared with all different ones.
    kinds = shared.groupBy("suffix", "around").agg(F.count("*").alias("copies"), F.min(F.struct("key", "content", "pos")).alias("x"))
    kinds = materialized(kinds, "suffixes")
    twins = shared.join(kinds.where("copies > 1").select("suffix", "around"), ["suffix", "around"], "left_semi")
    whole = twins.select("key", "content", "pos", F.lit(0).alias("first"), F.lit(reach).alias("last"))
    mixed = materialized(kinds.where("copies = 1").select("suffix").distinct(), "suffixes")
    wanted = kinds.join(mixed, "suffix", "left_semi").select("x.key", "x.content", F.struct("x.pos", "copies").alias("y"))
    wanted = wanted.groupBy("key", "content").agg(F.collect_list("y").alias("y"))
    member = f"{place}, copies long, first int, last int, part long, alike long, around binary, at int"
    columns = ["key", "content", "pos", "copies", "first", "last", "part", "alike", "around", "at"]

    def keyed(key, content, pos, copies, first, last, around, at) -> tuple:
        a, b = _span(around, at, first, last, length)
        part = xxhash.xxh3_64_intdigest(_common(around, at, first, last, length), first * length + last)
        return key, content, pos, copies, first, last, part - (1 << 63), xxhash.xxh3_64_intdigest(around[at - b : at - a + length], a * length + b) - (1 << 63), around, at

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for key, content, text, pos, copies in zip(*(batch[c] for c in ("key", "content", "text", "pos", "copies")), strict=True):
                data = _bytes(text)
                rows += [keyed(key, content, p, n, 0, reach, *_surroundings(data, p, length)) for p, n in zip(pos.tolist(), copies.tolist(), strict=True)]
                if len(rows) >= ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                middle = (r.first + r.last) // 2
                for a, b in ((r.first, middle), (middle + 1, r.last)):
                    span = _span(r.around, r.at, a, b, length)
                    if span[0] <= span[1]:
                        rows.append(keyed(r.key, r.content, r.pos, r.copies, a, b, r.around, r.at))
            yield pd.DataFrame(rows, columns=columns)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in _groups(batches, "part"):
            found = []
            for rows in groups:
                spans = repeated_strings([r[7:] for r in rows], rows[0][4], rows[0][5], length)
                found += [(*rows[k][:3], a, b) for k, own in spans.items() for a, b in own]
            yield pd.DataFrame(found, columns=["key", "content", "pos", "first", "last"])

    with_text = texts.dropDuplicates(["key", "content"]).join(wanted, ["key", "content"])
    open_ = materialized(with_text.select("key", "content", "text", "y.pos", "y.copies").mapInPandas(members, member), "suffixes")
    while True:
        crowded = materialized(open_.groupBy("part").count().where(F.col("count") > CROWD).select("part"), "suffixes")
        some = bool(crowded.take(1))
        calm = open_.join(crowded, "part", "left_anti") if some else open_
        whole = whole.unionByName(
            calm.select("key", "content", "pos", "part", "first", "last", "alike", "around", "at", "copies")
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInPandas(compared, f"{place}, first int, last int")
        )
        if not some:
            break
        parts = materialized(open_.join(crowded, "part", "left_semi").mapInPandas(halves, member), "suffixes")
        alike = parts.groupBy("part", "alike").agg(F.sum("copies").alias("n"), F.min(F.struct("key", "content", "pos")).alias("one"))
        parts = parts.join(materialized(alike, "suffixes"), ["part", "alike"])
        whole = whole.unionByName(parts.where("n > 1").select("key", "content", "pos", "first", "last"))
        one = (F.col("key") == F.col("one.key")) & (F.col("content") == F.col("one.content")) & (F.col("pos") == F.col("one.pos"))
        open_ = materialized(parts.where(one).withColumn("copies", F.col("n")).select(*columns), "suffixes")

    runs = whole.select("key", "content", (F.col("pos") - F.col("last")).alias("start"), (F.col("pos") - F.col("first") + length).alias("end"))
    runs = runs.groupBy("key", "content").agg(F.collect_set(F.struct("start", "end")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, text, first, last in zip(*(batch[c] for c in ("id", "text", "start", "end")), strict=True):
                data = _bytes(text)
                merged: list[list[int]] = []
                for a, b in sorted(zip(first, last, strict=True)) if first is not None else ():
                    a, b = max(0, a), min(len(data), b)
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                edges = [0, *(e for run in merged for e in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((id_, kept, len(data), [{"start": a, "end": b} for a, b in merged]))
            yield pd.DataFrame(rows, columns=["id", "kept", "n_bytes", "removed"])

    judged = texts.join(runs, ["key", "content"], "left").select("id", "text", "runs.start", "runs.end")
    return judged.mapInPandas(cut, f"id {id_type}, kept binary, n_bytes long, removed array<struct<start:int,end:int>>")
