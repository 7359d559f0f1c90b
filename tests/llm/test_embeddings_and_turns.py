"""Whitening, neighbour search and the prefix trie against brute force, with odd rows.

All vectors and chat turns are made up for these tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.neighbours import nearest_neighbours
from tidewater.llm.prefix_trie import number_turns, prefix_trie, sum_below
from tidewater.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, whitened string, rank string"
ODD = [None, [None, 1.0, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTORS).repartition(5)


def test_whitened_vectors_have_unit_covariance(spark):
    values = np.random.default_rng(1).standard_normal((2500, 5)) @ np.diag([9, 4, 2, 1, 0.1]) + 1000
    values[:400] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    found = whiten(vectors(spark, rows + [(9000 + i, v) for i, v in enumerate(ODD)]), components=3)
    assert found.vectors.columns == ["vec_id", "embedding", "rank", "whitened"] and found.n == 2500
    got = np.array([r["whitened"] for r in sorted(found.vectors.collect())])
    centred = values - values.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(values))
    want = centred @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found.explained, variances[::-1][:3] / variances.sum()) and found.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    alike = whiten(vectors(spark, [(i, [1.0, 2.0]) for i in range(5)] + [(9, None)]))
    assert [r["whitened"] for r in alike.vectors.collect()] == [[]] * 5 and alike.identity_error is None
    line = whiten(vectors(spark, [(i, [float(i), 2.0 * i, 0.0][: 2 + i % 2]) for i in range(9)]))
    assert len(line.explained) == 1 and line.explained[0] == pytest.approx(1)
    assert whiten(vectors(spark, [])).vectors.count() == 0
    assert whiten(vectors(spark, [(1, []), (2, [])])).vectors.count() == 2


def test_neighbours_are_found_over_blocks_and_lengths(spark):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((12, 16)) * 3
    values = (centres[np.arange(1500) % 12] + random_.standard_normal((1500, 16))) * random_.uniform(0.2, 3, (1500, 1))
    values[600:700] = values[3]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    table = vectors(spark, rows + [(9000 + i, v) for i, v in enumerate([*ODD, [0.0] * 5])] + [rows[10], (None, rows[1][1])])
    found = defaultdict(list)
    for query, rank, i, score in sorted(map(tuple, nearest_neighbours(table, F.col("vec_id") % 25 == 0, k=10, block_rows=400).collect())):
        found[query].append((i, score))
        assert rank == len(found[query])
    assert set(found) == set(range(0, 1500, 25))
    products = np.einsum("ik,jk->ij", values, values)
    hits = 0
    for query, got in found.items():
        want = np.lexsort((np.arange(1500), -products[query]))
        want = want[want != query][:10]
        hits += len({i for i, _ in got} & set(want.tolist()))
        assert [(i, s) for i, s in got] == sorted(got, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in got], products[query][[i for i, _ in got]])
    assert hits / (10 * len(found)) >= 0.95


def test_few_vectors_give_all_others(spark):
    few = nearest_neighbours(vectors(spark, [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [-9.0]), (4, None)]), F.lit(True), k=5)
    assert sorted(map(tuple, few.collect())) == [(1, 1, 2, -1.0), (1, 2, 3, -9.0), (2, 1, 3, 9.0), (2, 2, 1, -1.0), (3, 1, 2, 9.0), (3, 2, 1, -9.0)]
    assert nearest_neighbours(vectors(spark, []), F.lit(True)).count() == 0


def test_sums_below_equal_plain_recursion():
    rng = random.Random(4)
    for shape in ("any", "chain", "star"):
        parents = [-1, *({"any": lambda i: rng.randrange(i), "chain": lambda i: i - 1, "star": lambda i: 0}[shape](i) for i in range(1, 300)), -1]
        values = np.array([[rng.randrange(9), 1] for _ in parents])
        want = values.copy()
        for node in range(len(parents) - 1, 0, -1):
            if parents[node] >= 0:
                want[parents[node]] += want[node]
        assert (sum_below(parents, want[:, 1].tolist(), values) == want).all()


TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def made_turns():
    rng = random.Random(6)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], "hello" if turn == 0 and conv % 3 else rng.choice("abé") * 3))
    rows += [(200, t, "user", "a long one") for t in range(700)]
    rows += [(201, t, "user", "a long one") for t in range(650)]
    return rows + [(300, None, None, None), (301, None, "", ""), (302, 1, "x", "y"), (302, 1, "x", "y"), (303, 5, "us", "er"), (304, 5, "user", ""), (None, 1, "a", "b")]


def plain_trie(rows, others):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [] for c in others} | {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
            if depth:
                children[tuple(path[: depth - 1])].add(tuple(path[:depth]))
    below, nodes = {}, {}
    for path in sorted(members, key=len, reverse=True):
        size = len(path[-1][1].encode()) if path else 0
        under = [below[c] for c in children[path]]
        below[path] = (sum(n for n, _ in under) or 1, (len(members[path]) - 1) * size + sum(s for _, s in under))
        parent = min(members[path[:-1]]) if path else None
        nodes[len(path), min(members[path])] = (parent, len(members[path]), len(children[path]), *below[path])
    return nodes, {c: len(path) for c, path in paths.items()}


@pytest.fixture
def many_parts(spark):
    """Keeps sorted parts small, so that long conversations lie in several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("part_weight", [20, 3000, 10**9])
def test_trie_equals_plain_prefixes(spark, many_parts, part_weight):
    rows = made_turns()
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(6)
    others = spark.createDataFrame([(5,), (900,), (None,)], "conv_id long")
    trie = prefix_trie(table, others, part_weight)
    nodes, depths = plain_trie(rows, [5, 900])
    found = trie.nodes.collect()
    assert len(found) == len(nodes)
    assert {(r["depth"], r["conv_id"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_bytes"]) for r in found} == nodes
    at = {r["node"]: r["depth"] for r in found}
    assert {r["conv_id"]: at[r["node"]] for r in trie.ends.collect()} == depths


def test_turns_are_numbered_across_parts(spark, many_parts):
    rows = made_turns()
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(6)
    found = defaultdict(list)
    numbered = number_turns(table)
    assert numbered.filter("conv_id = 200").select("_part").distinct().count() > 1
    for r in numbered.collect():
        found[r["conv_id"]].append((r["at"], r["role"], r["text"]))
    for conv, got in found.items():
        want = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert sorted(got) == [(i + 1, r, x) for i, (_, _, r, x) in enumerate(want)]


def test_no_turns_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).nodes.count() == 0
