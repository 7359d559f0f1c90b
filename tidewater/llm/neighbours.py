"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on many directions, and each projection is kept as one sorted
array. A query opens a window around its own projection in every array, and widens all of
them together (virtual rehashing) instead of building another table for each radius.
Vectors that lie in enough windows are verified by their true inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.llm.vectors import is_finite, longest, matrix

#: Rows of one index: a table is cut into about BLOCKS, but within these sizes.
BLOCKS, LEAST_ROWS, MOST_BYTES = 64, 8192, 64 << 20
#: Each round widens the windows by this factor, if no better bound is known.
WIDEN = 1.5


def collision_threshold(projections: int, width: float, missed: float) -> int:
    """The windows that a vector at the searched distance lies in, but for ``missed`` of such vectors.

    ``width`` is half a window's width as a multiple of that distance.
    """
    inside = math.erf(width / math.sqrt(2))
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * inside**count * (1 - inside) ** (projections - count)
        if below > missed:
            return count
    return projections


def directions(projections: int, width: int, seed: int = 0) -> np.ndarray:
    """Random directions as columns, at right angles as far as there is room for them."""
    random, parts = np.random.default_rng(seed), []
    while sum(p.shape[1] for p in parts) < projections:
        parts.append(np.linalg.qr(random.standard_normal((width, width)))[0])
    return np.hstack(parts)[:, :projections] * math.sqrt(width)


class CollisionIndex:
    """The sorted projections of one block of vectors.

    Vectors get one more entry that makes them equally long, so that the nearest are those
    with the largest inner product with the query.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, width: float, threshold: int, k: int):
        self.ids, self.vectors, self.axes, self.width, self.threshold, self.k = ids, vectors, axes, width, threshold, k
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        rest = np.sqrt(np.maximum(1 - (lengths / self.longest) ** 2, 0))
        projected = ((vectors / self.longest) @ axes[:-1] + rest[:, None] * axes[-1]).T
        order = np.argsort(projected, axis=1, kind="stable")
        # The arrays follow each other in one, each moved beyond the one before, so one search finds all windows.
        self.step = 4 * (1 + np.abs(projected).max()) + 4 * width
        self.shifts = np.arange(len(projected)) * self.step
        self.order = order.ravel()
        self.sorted = (np.take_along_axis(projected, order, axis=1) + self.shifts[:, None]).ravel()
        self.first = self._first_radius()

    def _first_radius(self, tried: int = 16) -> float:
        """Somewhat less than the usual distance of a k-th neighbour here, by a few of the vectors."""
        few = self.vectors[:: -(-len(self.ids) // tried)]
        products = np.sort(few @ self.vectors.T / np.linalg.norm(few, axis=1)[:, None] / self.longest, axis=1)
        distances = np.sqrt(np.maximum(2 - 2 * products[:, -min(self.k + 1, len(self.ids))], 0))
        return float(np.clip(0.95 * np.median(distances), 0.05, 2))

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products, summed alike for every row, so equal vectors tie exactly."""
        return np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)

    def nearest(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors found, best first, ties to smaller ids."""
        size, k, order = len(self.ids), self.k, self.order
        length = np.linalg.norm(query)
        centre = (query / length) @ self.axes[:-1] + self.shifts
        left = right = np.searchsorted(self.sorted, centre)
        collisions, waiting = np.zeros(size, dtype=np.int64), self.ids != query_id
        found, scores, radius = np.zeros(0, dtype=np.int64), np.zeros(0), self.first
        while True:
            # No window reaches into the next array: they lie further apart than any is wide.
            reach = min(radius * self.width, self.step / 2)
            lower, upper = np.searchsorted(self.sorted, centre - reach), np.searchsorted(self.sorted, centre + reach, "right")
            added = [order[a:b] for a, b in zip([*lower.tolist(), *right.tolist()], [*left.tolist(), *upper.tolist()])]
            collisions += np.bincount(np.concatenate(added), minlength=size)
            left, right = lower, upper
            fresh = np.flatnonzero(waiting & (collisions >= self.threshold))
            waiting[fresh] = False
            found, scores = np.append(found, fresh), np.append(scores, self.scores(query, fresh))
            if len(found) > k:
                # All that tie with the last one stay, so the smallest ids among them can be chosen.
                kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                found, scores = found[kept], scores[kept]
            bound = math.sqrt(max(0.0, 2 - 2 * scores.min() / (self.longest * length))) if len(found) >= k else math.inf
            if bound <= radius or len(order) == (upper - lower).sum():
                break
            radius = min(radius * WIDEN, bound)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    projections: int = 32,
    width: float = 1.0,
    missed: float = 0.05,
    block_rows: int | None = None,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, ties by id; a row with the
    query's own id isn't its neighbour. Every row is indexed, in blocks of ``block_rows``, and
    every query searches all of them, until vectors as near as its k-th best are missed with a
    chance of at most ``missed``.

    Vectors that are NULL, zero, or hold NULL or not finite entries take no part; shorter ones
    end in zeros. Rows that repeat an id and vector count once, and rows without an id are left
    out. Other columns are ignored, and an empty table gives an empty result.
    """
    part = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), is_query.alias("q"))
    part = part.filter(F.col("id").isNotNull() & is_finite("v") & F.exists("v", lambda x: x != 0)).distinct()
    part = saved(part, "searched-vectors")
    size, dimensions = max(part.count(), 1), max(longest(part, "v"), 1)
    rows = block_rows or max(LEAST_ROWS, min(-(-size // BLOCKS), MOST_BYTES // (8 * dimensions)))
    blocks = -(-size // rows)
    axes = directions(projections, dimensions + 1)
    threshold = collision_threshold(projections, width, missed)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's vectors come first and are indexed; then its queries stream past."""
        block, held, index = None, [], None
        for batch in batches:
            at = batch.column("block").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(at) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, len(at)]):
                ids, values = batch.column("id").to_numpy()[start:end], matrix(batch.column("v").slice(start, end - start), dimensions)
                if at[start] != block:
                    block, held, index = at[start], [], None
                if not asks[start]:
                    held.append((ids, values))
                    continue
                if index is None and held:
                    index = CollisionIndex(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), axes, width, threshold, k)
                    held = []
                if index is not None:
                    found = [index.nearest(i, v) for i, v in zip(ids, values)]
                    counts = [len(i) for i, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, counts)), pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                        names=["query_id", "id", "score"],
                    )

    dealt = part.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "v")
    asking = part.filter("q").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "v")
    together = dealt.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = saved(together.mapInArrow(search, "query_id long, id long, score double"), "neighbours-by-block")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
