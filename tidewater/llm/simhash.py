"""Near-duplicate documents by SimHash fingerprints, found with pivot distance tables.

A table holds each fingerprint's Hamming distance to many reference fingerprints. Two
fingerprints within k bits differ by at most k in every such distance, and, where the
references' bits don't overlap, in at most k of them. So candidates are the pairs that
agree on enough of these distances; pairs with a larger difference in any of the broader
references are discarded, and the survivors' own distance decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import saved, with_text_columns

SEED = 42
#: Words of a text that are hashed at once.
BLOCK_WORDS = 1 << 16
#: References with two bits each, none shared, and with eight bits each.
NARROW = [3 << i for i in range(0, 64, 2)]
BROAD = [255 << i for i in range(0, 64, 8)]
#: The narrow references are dealt into this many bands.
BANDS = 5


def simhash(text: str, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text.

    ASCII letters are lower-cased; words are what ASCII white space separates. Every
    shingle counts as often as it occurs. A text with fewer words is one shingle, and one
    without words has fingerprint zero. A bit is set if it is in over half of the hashes.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, dtype=np.int64), 0
    size = min(shingle_words, len(words))
    for hashes in _shingle_hashes(words, size):
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def _shingle_hashes(words: list[bytes], size: int) -> Iterator[list[int]]:
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(words) - size + 1, BLOCK_WORDS):
        block = words[at : at + BLOCK_WORDS + size - 1]
        text = b" ".join(block)
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)) + 1) - 1
        starts = np.concatenate([[0], ends[: len(block) - size] + 1])
        yield [digest(text[i:j], SEED) for i, j in zip(starts.tolist(), ends[size - 1 :].tolist())]


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """Each document's id and ``fingerprint`` as a signed long; NULL texts count as empty."""

    def compute() -> Callable[[pa.Array], dict]:
        def run(texts: pa.Array) -> dict:
            found = np.array([simhash(t, shingle_words) for t in texts.to_pylist()], dtype=np.uint64)
            return {"fingerprint": found.view(np.int64)}

        return run

    return with_text_columns(docs, text_column, "fingerprint long", compute, [id_column])


def similar_fingerprints(prints: DataFrame, max_bits: int = 2, crowd: int = 500) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` rows within ``max_bits`` (0 to 2).

    ``prints`` holds distinct signed longs. Every link is between fingerprints within the
    distance, and any two within it are connected by links, though not always directly:
    where over ``crowd`` fingerprints agree on the same distances, each is linked through
    the values one bit away instead of being compared with all others.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits is 0, 1 or 2")
    # At most max_bits narrow distances differ, so the others' bands agree as a whole.
    bands = [NARROW[band::BANDS] for band in range(BANDS)]
    keys = [_packed([r for band in chosen for r in band]) for chosen in combinations(bands, BANDS - max_bits)]
    broad = [_distance(r).cast("tinyint").alias(f"d{i}") for i, r in enumerate(BROAD)]
    table = saved(prints.select("fingerprint", *broad, F.posexplode(F.array(*keys)).alias("bands", "key")), "distances")
    crowded = saved(table.groupBy("bands", "key").count().filter(F.col("count") > crowd).select("bands", "key"), "crowded")
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    apart = F.greatest(*[F.abs(F.col(f"x.d{i}") - F.col(f"y.d{i}")) for i in range(len(BROAD))])
    same = (F.col("x.bands") == F.col("y.bands")) & (F.col("x.key") == F.col("y.key"))
    sparse = table.join(crowded, ["bands", "key"], "left_anti")
    pairs = (
        sparse.alias("x")
        .join(sparse.alias("y"), same & (F.col("x.fingerprint") < F.col("y.fingerprint")) & (apart <= max_bits) & near)
        .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    )
    dense = table.join(crowded, ["bands", "key"], "left_semi").select("fingerprint").distinct()
    return pairs.union(_through_midpoints(dense, max_bits)).distinct()


def _distance(reference: int) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(reference))))


def _packed(references: list[int]) -> Column:
    """Distances to two-bit references, relative to the zero fingerprint, two bits for each."""
    zero = F.bit_count("fingerprint")
    parts = [F.shiftleft(((zero + 2 - _distance(r)) / 2).cast("long"), 2 * i) for i, r in enumerate(references)]
    packed = F.lit(0).cast("long")
    for part in parts:
        packed = packed.bitwiseOR(part)
    return packed


def _through_midpoints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among crowded fingerprints, 65 for each at most.

    Two fingerprints within two bits share a value within one bit of both, so each is
    linked to the smallest that shares it. Those within one bit are such values themselves.
    """
    flips = F.array(*[F.lit(_signed(f)) for f in [0, *(1 << i for i in range(64))]])
    around = prints.select(F.col("fingerprint").alias("a"), F.explode(flips).alias("flip"))
    around = around.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("value"))
    if max_bits < 2:
        links = around.join(prints.select(F.col("fingerprint").alias("value")), "value").select("a", F.col("value").alias("b"))
        return links.filter("a < b").limit(0) if max_bits == 0 else links.filter("a < b")
    least = around.groupBy("value").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("value", "b")
    return around.join(least, "value").select("a", "b").filter("a <> b")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Each document's id, ``fingerprint`` (signed long) and ``component_id``.

    Documents link when their fingerprints differ in ``max_bits`` or fewer;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Empty and NULL texts have fingerprint zero and link like others. Rows that repeat an id
    are returned each. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(id_column).alias("least_id")), "distinct-fingerprints")
    links = similar_fingerprints(nodes.select("fingerprint"), max_bits)
    parts = connected_components(links)
    # A component's name is its smallest fingerprint; the smallest id comes from its members.
    member = F.coalesce("component", "fingerprint")
    joined = nodes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", member)
    joined = saved(joined, "members")
    smallest = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = saved(joined.join(smallest, "component").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
