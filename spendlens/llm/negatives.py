"""Hard negatives for training an embedding model: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.columns import quoted
from spendlens.session import materialized

#: Candidates in one tree, and anchors that one task searches it for.
TREE_ROWS, TASK_ANCHORS = 16_384, 16_384
#: A node this small, or whose points lie within so small an angle, is not divided further.
LEAF, NARROW = 64, 0.005
#: Anchors that go down a tree together, and points they are compared with at once.
BATCH, STRIP = 512, 4096
SLACK = 0.001  # radians, more than the cosines' rounding errors
_FOUND = pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


class CoverTree:
    """Points under nodes whose covering radii halve from level to level.

    A further coordinate gives all points the length of the longest, ``reach``, and leaves their
    inner products with a query as they are. So a query at the angle ``a`` from a node's
    centre scores between ``cos(a + radius)`` and ``cos(a - radius)`` times both lengths.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        squares = np.einsum("ij,ij->i", points, points)
        self.reach = float(np.sqrt(squares.max(initial=0))) or 1.0
        self.around = np.column_stack([points, np.sqrt(np.maximum(self.reach**2 - squares, 0))]).astype(np.float32) / np.float32(self.reach)
        self.nodes, order, todo = [], [], [(0, np.pi, np.arange(len(points)), None)]
        held = 0
        while todo:
            centre, radius, members, parent = todo.pop()
            if parent is not None:
                self.nodes[parent][3].append(len(self.nodes))
            if len(members) > LEAF and radius > NARROW:
                groups = self._cover(members, radius / 2)
                todo += [(c, self._radius(c, m), m, len(self.nodes)) for c, m in groups if len(m) > LEAF // 8]
                members = np.concatenate([m for _, m in groups if len(m) <= LEAF // 8] or [members[:0]])
            order.append(members[np.argsort(ids[members], kind="stable")])
            self.nodes.append((centre, radius, (held, held + len(members)), []))
            held += len(members)
        order = np.concatenate(order)
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]

    def _radius(self, centre: int, members: np.ndarray) -> float:
        return float(np.arccos(np.clip((self.around[members] @ self.around[centre]).min(), -1, 1))) + SLACK

    def _cover(self, members: np.ndarray, radius: float) -> list[tuple[int, np.ndarray]]:
        """Centres further apart than ``radius``, each with the members within it; every member has one."""
        groups, near = [], np.float32(np.cos(radius))
        while len(members):
            head = members[:256]
            close = self.around[head] @ self.around[head].T >= near
            free, centres = np.ones(len(head), bool), []
            for i in range(len(head)):
                if free[i]:
                    centres.append(i)
                    free &= ~close[i]
            cosines = self.around[members] @ self.around[head[centres]].T
            cosines[centres, range(len(centres))] = 2  # a centre belongs to itself
            nearest, inside = cosines.argmax(1), cosines.max(1) >= near
            by_centre = np.argsort(nearest[inside], kind="stable")
            ends = np.cumsum(np.bincount(nearest[inside], minlength=len(centres)))[:-1]
            groups += zip(head[centres], np.split(members[inside][by_centre], ends), strict=True)
            members = members[~inside]
        return groups

    def search(self, queries: np.ndarray, best: Best) -> None:
        """Offer ``best`` every point that can still be among the best, the most promising nodes first."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        ahead = (queries / np.maximum(lengths, 1e-9)[:, None]).astype(np.float32)
        scale = lengths * self.reach
        everyone = np.arange(len(queries))
        todo = [(0.0, 0, everyone, np.full(len(queries), np.inf), np.full(len(queries), -np.inf))]
        while todo:
            _, node, who, high, low = heapq.heappop(todo)
            left = best.open(who, high, low)
            who = who[left]
            if not len(who):
                continue
            _, _, (start, end), children = self.nodes[node]
            for at in range(start, end, STRIP):
                part = slice(at, min(at + STRIP, end))
                best.offer(who, queries[who] @ self.points[part].T, self.ids[part], self.labels[part])
            if children:
                centres, radii = [self.nodes[c][0] for c in children], np.array([self.nodes[c][1] for c in children])
                angles = np.arccos(np.clip(ahead[who] @ self.around[centres, :-1].T, -1, 1))
                high = scale[who, None] * np.cos(np.maximum(angles - radii - SLACK, 0))
                low = scale[who, None] * np.cos(np.minimum(angles + radii + SLACK, np.pi))
                for i, child in enumerate(children):
                    heapq.heappush(todo, (-high[:, i].max(), child, who, high[:, i], low[:, i]))


class Best:
    """The ``k`` best points for every query and score range; higher scores first, then smaller ids."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, lowest: np.ndarray, highest: np.ndarray, same: bool, k: int):
        self.own, self.owned, self.same, self.k = ids, labels, same, k
        self.lowest, self.highest = lowest, highest
        self.scores = np.full((*lowest.shape, k), -np.inf)
        self.ids = np.full((*lowest.shape, k), np.iinfo(np.int64).max)

    def open(self, who: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        needed = np.maximum(self.lowest[who], self.scores[who, :, -1])
        return ((high[:, None] >= needed) & (low[:, None] <= self.highest[who])).any(1)

    def offer(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """``scores`` has a row for each of the queries ``who`` and a column for each point, by ascending id."""
        other = ((self.owned[who, None] == labels) != self.same) | (self.own[who, None] == ids)
        scores[other] = -np.inf
        for place in range(self.lowest.shape[1]):
            needed = np.maximum(np.maximum(self.lowest[who, place], self.scores[who, place, -1]), np.finfo(scores.dtype).min).astype(scores.dtype)[:, None]
            fits = (scores >= needed) & (scores <= self.highest[who, place, None])
            if fits.sum() > 4 * self.k * len(who):
                ranged = np.where(fits, scores, -np.inf)
                last = np.partition(ranged, -self.k, axis=1)[:, -self.k, None] if len(ids) > self.k else needed
                ties = fits & (ranged == last)
                fits = fits & (ranged > last) | ties & (np.cumsum(ties, 1) <= self.k)
            row, column = np.nonzero(fits)
            if not len(row):
                continue
            some, row = np.unique(row, return_inverse=True)
            at = who[some]
            rows = np.concatenate([np.repeat(np.arange(len(some)), self.k), row])
            score = np.concatenate([self.scores[at, place].ravel(), scores[some[row], column]])
            point = np.concatenate([self.ids[at, place].ravel(), ids[column]])
            order = np.lexsort((point, -score, rows))
            firsts = np.searchsorted(rows[order], np.arange(len(some)))
            chosen = order[firsts[:, None] + np.arange(self.k)]
            self.scores[at, place], self.ids[at, place] = score[chosen], point[chosen]

    def table(self) -> pa.Table:
        query, place, rank = np.nonzero(np.isfinite(self.scores))
        found = self.own[query], place.astype(np.int32), self.ids[query, place, rank], self.scores[query, place, rank].astype(np.int64)
        return pa.table([pa.array(f) for f in found], schema=_FOUND)


def _matrix(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(column), -1)


def _search_cell(points: pa.Table, anchors: pa.Table, scale: float, same: bool, k: int) -> pa.Table:
    """The best of a block of points for each of a block of anchors."""
    if not len(points) or not len(anchors):
        return _FOUND.empty_table()
    vectors, queries = _matrix(points["vector"], scale), _matrix(anchors["vector"], scale)
    # Whole numbers: their products are exact in single precision below 2^24, in double precision below 2^53.
    small = np.sqrt((vectors**2).sum(1).max() * (queries**2).sum(1).max()) < 1 << 24
    vectors, queries = (v.astype(np.float32 if small else np.float64) for v in (vectors, queries))
    numbers = lambda table, name: table[name].to_numpy()
    tree = CoverTree(vectors, numbers(points, "id"), numbers(points, "label"))
    found = []
    for start in range(0, len(queries), BATCH):
        part = anchors.slice(start, BATCH)
        ranges = part["ranges"].combine_chunks()
        widths = np.diff(ranges.offsets.to_numpy())
        held = np.arange(widths.max()) < widths[:, None]
        low, high = np.full(held.shape, np.inf), np.full(held.shape, -np.inf)  # ranges that nothing fits
        low[held], high[held] = (ranges.flatten().field(i).to_numpy() for i in (0, 1))
        best = Best(numbers(part, "id"), numbers(part, "label"), low, high, same, k)
        tree.search(queries[start : start + BATCH], best)
        found.append(best.table())
    return pa.concat_tables(found)


def _best(points: DataFrame, anchors: DataFrame, blocks: int, scale: float, same: bool, k: int) -> DataFrame:
    """``(anchor, place, id, score)``: the best ``k`` of each block of points, for every anchor and each of its ranges."""
    cells = max(1, -(-anchors.count() // TASK_ANCHORS))
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    key = [F.size("vector").alias("size"), "block", "cell"]
    left = points.withColumn("block", dealt(blocks)).withColumn("cell", numbered(cells))
    right = anchors.withColumn("cell", dealt(cells)).withColumn("block", numbered(blocks))
    search = partial(_search_cell, scale=scale, same=same, k=k)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "anchor long, place int, id long, score long")


def _usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.select(quoted(id_col).cast("long").alias("id"), F.xxhash64(quoted(label_col)).alias("label"), quoted(vector_col).alias("vector"), quoted(label_col).isNotNull().alias("labelled"))
    return rows.where("labelled and id is not null and size(vector) > 0").where(F.forall("vector", finite)).drop("labelled")


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchor`` says which rows are anchors. The score of two rows is the inner product of
    their vectors, each component times ``scale`` and rounded down; it is exact up to
    2^53. An anchor's positives are the best other rows of its label. For each of them, the best rows
    of other labels follow whose score lies within ``percent`` of the positive's. Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a component that is NULL or not finite, take
    no part; vectors of different lengths never meet. A repeated id counts as often as it
    stands there, and once as an anchor. An empty table gives no rows.

    The points are dealt to blocks. For each block and as many anchors as a task can hold, a
    task builds a cover tree and searches it; the best of all blocks are merged.
    """
    points = materialized(_usable(rows, id_col, vector_col, label_col), "vectors")
    anchors = _usable(rows.where(anchor), id_col, vector_col, label_col).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*")
    anchors = materialized(anchors, "anchors")
    blocks = max(1, -(-points.count() // TREE_ROWS))
    whole = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = _ranked(_best(points, anchors.withColumn("ranges", whole), blocks, scale, True, positives), ["anchor"], positives)
    near = materialized(near, "positives")
    bound = lambda share, rounded: rounded(F.col("score") * share / 100).cast("double")
    ranges = F.sort_array(F.collect_list(F.struct("rank", bound(percent[0], F.ceil).alias("low"), bound(percent[1], F.floor).alias("high"))))
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.transform(ranges, lambda r: F.struct(r["low"].alias("low"), r["high"].alias("high"))).alias("ranges"))
    far = _ranked(_best(points, anchors.join(ranges, "id"), blocks, scale, False, negatives), ["anchor", "place"], negatives)
    near = near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(near, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
