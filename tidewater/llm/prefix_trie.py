"""The prefix trie of conversations: which ones begin with the same turns.

Every distinct sequence of first turns is a node. What lies below a node is added up by
centroid decomposition: a part of the tree is split at the node that leaves at most half
of it on any side, the total below that node is added to the nodes from there to the part's
top, and the pieces are split in turn. So the number of rounds grows with the logarithm of
the tree's size, however long its branches or popular its first turns are. Large
parts are split by joins; parts that fit a task are finished there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved

ROOT = "0-0"


def _carried(rows: DataFrame, key: str, value: str, combine: Callable[[str], Column]) -> DataFrame:
    """For keys whose rows lie in several sorted parts: what the parts before hold together."""
    totals = rows.groupBy(key, "_part").agg(combine(value).alias("_before"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return saved(totals.withColumn("_before", combine("_before").over(before)).filter(F.col("_before").isNotNull()), "carried")


def number_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """Columns ``conv_id``, ``at`` (the turn's place from 1), ``role`` and ``text``.

    Turns are ordered by their number, NULL first, and by role and text where it repeats.
    NULL roles and texts become empty. A conversation that holds many of the rows is
    sorted in several parts; only the parts' lengths are brought together.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = turns.select(
        F.col(id_column).cast("long").alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).filter(F.col("conv_id").isNotNull())
    # The last part of the key deals out rows that are equal in all columns.
    spread = rows.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reached = None, 0
        for batch in batches:
            ids = batch.column("conv_id").to_numpy()
            if not len(ids):
                continue
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            places = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
            if ids[0] == last:
                places[: starts[1] if len(starts) > 1 else len(ids)] += reached
            last, reached = ids[-1], int(places[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], names=[*batch.schema.names, "at"])

    sorted_rows = spread.select("conv_id", "role", "text", F.spark_partition_id().alias("_part"))
    numbered = saved(sorted_rows.mapInArrow(number, "conv_id long, role string, text string, _part int, at long"), "numbered-turns")
    longest = numbered.groupBy("conv_id", "_part").agg(F.max("at").alias("_length"))
    joined = numbered.join(_carried(longest, "conv_id", "_length", F.sum), ["conv_id", "_part"], "left")
    return joined.select("conv_id", (F.col("at") + F.coalesce("_before", F.lit(0))).alias("at"), "role", "text", "_part")


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's way down the trie: ``conv_id``, ``depth``, ``node``, ``parent`` and ``bytes``.

    A node is named by its turns: their 128-bit hashes, each taken with the turn's place,
    are combined by exclusive or, so a long conversation's names can be worked out in parts.
    """
    body = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = number_turns(turns).select("conv_id", "_part", F.col("at").alias("depth"), body.alias("body"), F.octet_length("text").alias("bytes"))
    local = Window.partitionBy("conv_id", "_part").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = saved(rows.withColumns({"a": F.xxhash64("depth", "body"), "b": F.xxhash64("body", "depth")}), "turn-hashes")
    names = rows
    for half in ("a", "b"):
        carried = _carried(rows, "conv_id", half, F.bit_xor).withColumnRenamed("_before", f"_{half}")
        names = names.join(carried, ["conv_id", "_part"], "left")
    full = {half: F.bit_xor(half).over(local).bitwiseXOR(F.coalesce(f"_{half}", F.lit(0))).alias(half) for half in ("a", "b")}
    full |= {f"parent_{half}": full[half].bitwiseXOR(F.col(half)).alias(f"parent_{half}") for half in ("a", "b")}
    names = names.select("conv_id", "depth", "bytes", *full.values())
    steps = names.select(
        "conv_id", "depth", F.concat_ws("-", F.hex("a"), F.hex("b")).alias("node"), F.concat_ws("-", F.hex("parent_a"), F.hex("parent_b")).alias("parent"), "bytes"
    )
    known = rows.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null"))
    roots = known.distinct().select("conv_id", F.lit(0).cast("long"), F.lit(ROOT), F.lit(None).cast("string"), F.lit(0))
    return saved(steps.union(roots), "trie-steps")


def sum_below(parents: list[int], weights: list[int], values: np.ndarray) -> np.ndarray:
    """For every node the sum of ``values`` over its subtree, by centroid decomposition.

    ``parents`` holds places, -1 for a top. ``weights`` are sums over whole subtrees of
    something positive; they say where a part splits in halves.
    """
    weights, gone, sums = list(weights), [False] * len(parents), np.zeros_like(values)
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)

    def solve(top: int) -> np.ndarray:
        whole, centre = weights[top], top
        while (heavy := next((x for x in children[centre] if not gone[x] and 2 * weights[x] > whole), None)) is not None:
            centre = heavy
        gone[centre] = True
        total = values[centre].copy()
        for child in children[centre]:
            if not gone[child]:
                total += solve(child)
        sums[centre] += total
        if centre == top:
            return total
        node = centre
        while node != top:
            node = parents[node]
            sums[node] += total
            weights[node] -= weights[centre]
        return total + solve(top)

    for top in [i for i, parent in enumerate(parents) if parent < 0]:
        solve(top)
    return sums


def _finish_parts(tree: DataFrame, values: list[str]) -> DataFrame:
    """The sums within each part, for parts that fit a task."""
    out = ", ".join(["node string", *(f"{v} long" for v in values)])

    def sums_of(rows: pa.Table) -> pa.RecordBatch:
        names = rows.column("node").to_pylist()
        places = {name: i for i, name in enumerate(names)}
        tops = rows.column("part").to_pylist()
        parents = [-1 if name == top else places[parent] for name, top, parent in zip(names, tops, rows.column("parent").to_pylist())]
        table = np.column_stack([rows.column(v).to_numpy() for v in values])
        sums = sum_below(parents, rows.column("weight").to_pylist(), table)
        return pa.RecordBatch.from_arrays([pa.array(names), *(pa.array(s) for s in sums.T)], names=["node", *values])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            parts = batch.column("part")
            if not len(parts):
                continue
            # All parts but the last one are complete.
            ended = parts.index(parts[-1]).as_py()
            if held and (ended or held[-1].column("part")[-1] != parts[-1]):
                yield sums_of(pa.Table.from_batches([*held, batch.slice(0, ended)]))
                held, batch = [], batch.slice(ended)
            elif ended:
                yield sums_of(pa.Table.from_batches([batch.slice(0, ended)]))
                batch = batch.slice(ended)
            held.append(batch)
        if held:
            yield sums_of(pa.Table.from_batches(held))

    return tree.repartition("part").sortWithinPartitions("part", "depth").mapInArrow(run, out)


def sums_over_subtrees(nodes: DataFrame, steps: DataFrame, values: list[str], part_weight: int = 50_000) -> DataFrame:
    """``node`` and each of ``values`` summed over the node's subtree.

    ``nodes`` names a conversation below each node, so ``steps`` tells in which branch it lies.
    Parts of the tree that weigh more than ``part_weight`` are split here.
    """
    tree = nodes.select("node", "parent", "conv_id", "depth", "weight", *values, F.lit(ROOT).alias("part"))
    found = []
    while True:
        heavy = tree.filter((F.col("node") == F.col("part")) & (F.col("weight") > part_weight))
        large = saved(heavy.select("part", F.col("weight").alias("whole"), F.col("depth").alias("top")), "large-parts")
        if large.isEmpty():
            break
        inside = tree.join(large, "part")
        # Nodes that hold over half of a part lie on one branch; the lowest is the centroid.
        about = ["node", "conv_id", "depth", "weight"]
        centres = inside.filter("2 * weight > whole").groupBy("part", "top").agg(F.max_by(F.struct(*about), "depth").alias("c"))
        centres = saved(centres.select("part", "top", *[F.col(f"c.{x}").alias(f"c_{x}") for x in about]), "centroids")
        branches = steps.select("conv_id", F.col("depth").alias("_depth"), F.col("node").alias("_branch"), F.col("parent").alias("_above"))
        placed = (
            inside.drop("top", "whole")
            .join(centres, "part")
            .withColumn("_depth", F.when(F.col("depth") > F.col("c_depth"), F.col("c_depth") + 1))
            .join(branches, ["conv_id", "_depth"], "left")
            .withColumn("_below", F.coalesce(F.col("_above") == F.col("c_node"), F.lit(False)))
        )
        placed = saved(placed, "placed-nodes")
        total = placed.filter("_below or node = c_node").groupBy("part").agg(*[F.sum(v).alias(v) for v in values])
        way = steps.select("node", F.col("conv_id").alias("c_conv_id"), "depth").join(centres, "c_conv_id").filter("depth between top and c_depth")
        way = saved(way.join(total, "part").select("node", *values, "c_weight"), "ways-to-tops")
        found.append(way.select("node", *values))
        above = placed.filter("not _below and node <> c_node").drop("c_weight").join(way.select("node", "c_weight"), "node", "left")
        kept = ["node", "parent", "conv_id", "depth", "weight", *values, "part"]
        split = above.withColumn("weight", F.col("weight") - F.coalesce("c_weight", F.lit(0))).select(*kept).union(
            placed.filter("_below").withColumn("part", F.col("_branch")).select(*kept)
        )
        tree = saved(tree.join(large, "part", "left_anti").select(*kept).union(split), "tree-parts")
    found.append(_finish_parts(tree, values))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


@dataclass
class Trie:
    """``nodes`` of the trie, and for each conversation the node at which it ends (``ends``)."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_weight: int = 50_000) -> Trie:
    """The trie of conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    ``nodes`` has for each distinct sequence of first turns its ``node`` and ``parent``, its
    ``depth``, the smallest ``conv_id`` that begins so and that of its parent, the number of
    such conversations (``n_convs``), of longer sequences by one turn (``n_children``), of
    leaves below it (``n_leaves``, itself if it is one), and ``saved_bytes``: the text bytes
    that needn't be processed again if every node below is processed once.

    ``conversations`` lists ids that may be without turns; they end at the root. Turns are
    ordered as by ``number_turns``, so repeated rows are repeated turns. NULL ids are left
    out, and other columns ignored. Without conversations there are no nodes.
    """
    steps = _steps(turns, conversations)
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))
    ways = steps.join(lengths, "conv_id")
    nodes = ways.groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("bytes").alias("bytes"),
        # The nodes below, each counted as often as conversations pass it.
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = saved(nodes, "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    valued = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_bytes": (F.col("n_convs") - 1) * F.col("bytes")})
    valued = saved(valued, "valued-nodes")
    sums = sums_over_subtrees(valued, steps, ["n_leaves", "saved_bytes"], part_weight)
    above = valued.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = valued.drop("n_leaves", "saved_bytes", "weight", "bytes").join(sums, "node").join(above, "parent", "left")
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return Trie(full.select(*columns), ways.filter("depth = length").select("node", "conv_id"))
