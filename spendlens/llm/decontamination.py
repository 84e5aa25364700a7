"""Find benchmark items in a corpus by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted
from spendlens.llm.phrases import PhraseIndex, words_of
from spendlens.session import materialized

#: Characters of benchmark text that are sent to the tasks at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 8_000_000


def tiles(item: np.ndarray, text: np.ndarray, starts: list[tuple[int, int]], n: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of ``item`` by pieces of ``text``: ``(text_at, item_at, length)``, longest first.

    ``starts`` are the places ``(text_at, item_at)`` where both have the same ``n``
    words. Each round takes the longest match of unmarked words, the earliest among
    equals, and marks it on both sides, until no match of ``n`` words is left.
    """
    runs: dict[int, list[int]] = {}
    matches = []
    for t, i in sorted(starts):  # neighbours on a diagonal are one longer match
        if (run := runs.get(t - i)) and t <= run[0] + run[2] - n + 1:
            run[2] = t - run[0] + n
        else:
            runs[t - i] = run = [t, i, n]
            matches.append(run)
    free_item, free_text, found = np.ones(len(item), bool), defaultdict(lambda: True), []
    waiting = [(-length, t, i) for t, i, length in matches]
    heapify(waiting)
    while waiting:
        length, t, i = heappop(waiting)
        length = -length
        free = [free_item[i + k] and free_text[t + k] for k in range(length)]
        if all(free):
            found.append((t, i, length))
            free_item[i : i + length] = False
            free_text.update(dict.fromkeys(range(t, t + length), False))
            continue
        at = 0  # what is still free of it waits for its turn
        for k, is_free in enumerate([*free, False]):
            if not is_free:
                if k - at >= n:
                    heappush(waiting, (at - k, t + at, i + at))
                at = k + 1
    return found


def item_indexes(items: list[str | None], n: int) -> list[PhraseIndex]:
    """Indexes of the items' phrases of ``n`` words; an item of fewer words is one phrase of an index of its own length.

    Every index numbers the items as ``items`` does.
    """
    seeds = [min(n, len(words_of(t or "").hashes)) for t in items]
    return [PhraseIndex([t if k == seed else None for t, k in zip(items, seeds, strict=True)], seed) for seed in sorted({*seeds} - {0})]


def _search(indexes: list[PhraseIndex], text: str, coverage: float) -> Iterator[tuple[int, int, int, list]]:
    """``(item number, its words, covered words, tiles)`` of the items of which ``text`` covers enough."""
    words = words_of(text).hashes
    for index in indexes:
        for item, covered, found in _search_one(index, words, coverage):
            yield item, len(index.texts[item]), covered, found


def _search_one(index: PhraseIndex, words: np.ndarray, coverage: float) -> Iterator[tuple[int, int, list]]:
    at, first = index.seeds(words)
    if not len(at):
        return
    reach: dict[int, set[int]] = defaultdict(set)
    for f in np.unique(first).tolist():
        for item, place in index.places(f):
            reach[item].update(range(place, place + index.n))
    # No tiling covers more of an item than all shared phrases together do.
    wanted = {item for item, covered in reach.items() if len(covered) >= coverage * len(index.texts[item])}
    starts = defaultdict(list)
    for t, f in zip(at.tolist(), first.tolist(), strict=True) if wanted else ():
        for item, place in index.places(f):
            if item in wanted:
                starts[item].append((t, place))
    for item in sorted(starts):
        found = tiles(index.texts[item], words, starts[item], index.n)
        if (covered := sum(length for _, _, length in found)) >= coverage * len(index.texts[item]):
            yield item, covered, found


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = 5,
    coverage: float = 0.8,
) -> DataFrame:
    """``(id, item, coverage, tiles)`` for every document that holds a benchmark item.

    An item counts as held when passages of ``n`` words or more, in any order, cover
    ``coverage`` of its words. Words are compared without case and punctuation. An item
    shorter than ``n`` words must stand in the text as it is. NULL and empty items and
    texts match nothing; repeated rows are reported once each. Tiles give word positions in text and item, and lengths.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, coverage double, tiles array<struct<text_word:int,item_word:int,words:int>>"
    texts = docs.select(quoted(id_col).alias("id"), quoted(text_col).cast("string").alias("text"))
    found = None
    for rows in _blocks(benchmark.select(quoted(item_col).alias("item"), quoted(item_text_col).cast("string").alias("text"))):
        indexes, items = item_indexes([r["text"] for r in rows], n), [r["item"] for r in rows]

        def search(batches: Iterator[pd.DataFrame], indexes=indexes, items=items) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [
                    (id_, items[item], covered / size, [dict(zip(("text_word", "item_word", "words"), t, strict=True)) for t in tiled])
                    for id_, text in zip(batch["id"], batch["text"], strict=True)
                    for item, size, covered, tiled in _search(indexes, text or "", coverage)
                ]
                yield pd.DataFrame(hits, columns=["id", "item", "coverage", "tiles"])

        part = materialized(texts.mapInPandas(search, schema), "contamination")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def _free_of(indexes: list[PhraseIndex], text: Column, coverage: float) -> Column:
    @F.pandas_udf("boolean")
    def free(texts: pd.Series) -> pd.Series:
        return pd.Series([next(_search(indexes, t or "", coverage), None) is None for t in texts], dtype="bool")

    return free(text)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text", n: int = 5, coverage: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, see ``find_contamination``.

    Each row is judged by its own text, so no row moves between tasks.
    """
    for rows in _blocks(benchmark.select(quoted(item_text_col).cast("string").alias("text"))):
        docs = docs.where(_free_of(item_indexes([r["text"] for r in rows], n), quoted(text_col).cast("string"), coverage))
    return docs
