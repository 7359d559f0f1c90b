"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by id. Exact bytes below candidate
boundaries are counted across all partitions, and the candidates are refined around every
wanted boundary until they meet the tolerance. Then the documents are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.tables import saved

HALF = 1 << 63
#: Candidates for each wanted boundary in one counting pass.
PROBES = 32


def places(bounds: list[int], hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How many of the sorted bounds are at or below each key (hash, id).

    A bound is one number: the hash in its high 64 bits and the id in its low ones, both
    moved up so that none is negative.
    """
    high = np.array([(b >> 64) - HALF for b in bounds], dtype=np.int64)
    low = np.array([(b & (2 * HALF - 1)) - HALF for b in bounds], dtype=np.int64)
    found = np.searchsorted(high, hashes, side="left")
    tied = np.append(high, 0)[found] == hashes
    tied &= found < len(high)
    for value in np.unique(hashes[tied]):
        same = hashes == value
        found[same] += np.searchsorted(low[high == value], ids[same], side="right")
    return found


def _counts(keys: DataFrame, bounds: list[int]) -> tuple[list[int], list[int]]:
    """Exact bytes and rows below each bound."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(bounds) + 1, dtype=np.int64), np.zeros(len(bounds) + 1, dtype=np.int64)
        for batch in batches:
            h, i, s = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_h", "_i", "_size"))
            at = places(bounds, h, i)
            np.add.at(size, at, s)
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, size[used], rows[used])], names=["at", "size", "rows"])

    sums = keys.mapInArrow(count, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows"))
    found = {at: (size, rows) for at, size, rows in sums.collect()}
    each = [found.get(i, (0, 0)) for i in range(len(bounds))]
    return list(accumulate(s for s, _ in each)), list(accumulate(r for _, r in each))


def find_bounds(
    keys: DataFrame, wanted: list[int], allowed: int, total: int, rows: int, by_rows: bool = False, together: int = 0
) -> list[tuple[int, int]]:
    """For each wanted number of bytes the key below which about as many lie, and its rows.

    ``by_rows`` asks for numbers of rows instead. A bound may miss its number by ``allowed``.
    Bounds between different texts are tried first. Where none is near enough, the copies of
    one text are parted, but only if they hold more than ``together``; else the nearest
    bound beside them is taken.
    """
    measure = 2 if by_rows else 1
    # Below and above every wanted place: a key, the bytes and the rows below it.
    around = [((0, 0, 0), (4 * HALF * HALF - 1, total, rows)) for _ in wanted]
    while True:
        probes: set[int] = set()
        for (low, high), want in zip(around, wanted):
            near = min(abs(low[measure] - want), abs(high[measure] - want))
            width = high[0] - low[0]
            one_text = width <= 2 * HALF
            # A narrower range lies within a text that is being parted.
            stays_whole = 2 * HALF - 1 <= width <= 2 * HALF and high[measure] - low[measure] <= together
            if near > allowed and high[2] - low[2] > 1 and width > 1 and not stays_whole:
                unit = 1 if one_text else 2 * HALF
                first, last = low[0] // unit + 1, -(-high[0] // unit) - 1
                step = max(1, -(-(last - first + 1) // PROBES))
                probes.update(k * unit for k in range(first, last + 1, step))
        if not probes:
            break
        bounds = sorted(probes)
        known = list(zip(bounds, *_counts(keys, bounds)))
        around = [
            (
                max([low, *(k for k in known if low[0] < k[0] < high[0] and k[measure] <= want)]),
                min([high, *(k for k in known if low[0] < k[0] < high[0] and k[measure] > want)]),
            )
            for (low, high), want in zip(around, wanted)
        ]
    return [(best[0], best[2]) for best in (min(pair, key=lambda k: abs(k[measure] - want)) for pair, want in zip(around, wanted))]


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    size_column: str | None = None,
    tolerance: float = 0.001,
    parted_share: float = 0.1,
    part_rows: int = 500_000,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the document's place there from 0 without gaps.

    The shards' bytes differ by about ``tolerance`` of a shard, or by the size of one
    document where documents are larger than that. A document counts the UTF-8 bytes of its
    text plus one, or ``size_column``. Copies of a text share a shard, which then differs by
    their size; only those that hold over ``parted_share`` of a shard together are parted.

    NULL texts are empty, NULL ids come first, and repeated rows lie together. Columns of
    ``docs`` with the two names are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    size = F.col(size_column) if size_column else F.coalesce(F.octet_length(text_column), F.lit(0)) + 1
    lowest = F.lit(-HALF)
    keyed = docs.withColumns(
        {"_h": F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))), "_i": F.coalesce(F.col(id_column).cast("long"), lowest)}
    )
    keys = saved(keyed.select("_h", "_i", size.cast("long").alias("_size")), "shard-keys")
    total, rows = keys.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count(F.lit(1))).first()

    even = [total * i // shards for i in range(1, shards)]
    edges = [(0, 0), *find_bounds(keys, even, int(total / shards * tolerance), total, rows, together=int(total / shards * parted_share))]
    # Each shard is sorted in parts of about as many rows; these may part copies, as they are put together again.
    ends = [*(below for _, below in edges[1:]), rows]
    inner = [at for (_, start), end in zip(edges, ends) for at in range(start + part_rows, end - part_rows // 2, part_rows)]
    found = sorted({*edges, *find_bounds(keys, inner, part_rows // 5, total, rows, by_rows=True)})
    bounds = [b for b, _ in found]
    shard_of = [sum(edge <= b for edge, _ in edges) - 1 for b in bounds]

    @F.pandas_udf("int")
    def part_of(h: pd.Series, i: pd.Series) -> pd.Series:
        return pd.Series(places(bounds, h.to_numpy(), i.to_numpy()) - 1)

    offsets = docs.sparkSession.createDataFrame(
        [(i, shard, below - edges[shard][1]) for i, (shard, (_, below)) in enumerate(zip(shard_of, found))], "_part int, shard int, _first long"
    )
    within = Window.partitionBy("_part").orderBy("_h", "_i")
    placed = keyed.withColumn("_part", part_of("_h", "_i")).withColumn("_n", F.row_number().over(within))
    # The offsets are one row for each part.
    return placed.join(F.broadcast(offsets), "_part").select(*docs.columns, "shard", (F.col("_first") + F.col("_n") - 1).alias("slot"))
