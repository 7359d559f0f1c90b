"""Packing documents' tokens into training sequences of a fixed length, with little padding.

Sum-of-squares packing: a piece goes where the squared counts of open sequences per
remaining gap stay smallest, which keeps gaps of all sizes at hand for the pieces to come.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bpe import word_encoder
from tidewater.llm.tables import saved, with_text_columns, word_codes


def cut_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    length: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Encode documents and cut those of more than ``length`` tokens.

    Returns per piece the document's id, ``piece`` (from 0), ``start`` (its tokens before
    it), ``length`` and ``ids_crc32``, and the ``token_ids`` if asked for. ``end_id`` ends
    every document, so NULL and empty texts have one token. Repeated rows are cut each.
    """

    def compute():
        encoder = word_encoder(tokenizer_json)

        def run(texts: pa.Array) -> dict:
            words, codes, starts = word_codes(texts)
            ids, counts = encoder.encode_words(words.to_pylist()) if len(codes) else (np.empty(0, np.uint32), np.zeros(1, np.int64))
            at = np.concatenate([[0], np.cumsum(counts)])
            found = []
            for first, last in zip(starts, starts[1:]):
                mine = codes[first:last]
                size = counts[mine]
                before = np.cumsum(size) - size
                own = ids[np.repeat(at[mine] - before, size) + np.arange(size.sum())]
                own = np.append(own, end_id).astype("<u4")
                parts = [own[i : i + length] for i in range(0, len(own), length)]
                found.append(
                    [
                        {"piece": i, "start": i * length, "length": len(p), "ids_crc32": zlib.crc32(p.tobytes())}
                        | ({"token_ids": p.astype(np.int32)} if with_ids else {})
                        for i, p in enumerate(parts)
                    ]
                )
            return {"_pieces": found}

        return run

    fields = "piece: int, start: long, length: long, ids_crc32: long" + ", token_ids: array<int>" * with_ids
    cut = with_text_columns(docs, text_column, f"_pieces array<struct<{fields}>>", compute, [id_column])
    return cut.select(id_column, F.inline("_pieces"))


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces one by one; returns each one's sequence (from 0) and offset there.

    ``open_by_gap[g]`` lists the sequences with g tokens left. Moving one of them from gap
    g to g - n changes the sum of squares by 2 (count[g - n] - count[g] + 1); a new
    sequence adds 2 count[capacity - n] + 1; a full one counts no more.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    total = 0
    for i, n in enumerate(lengths.tolist()):
        change = 2 * (counts[: capacity - n + 1] - counts[n:] + 1)
        change[0] = 1 - 2 * counts[n]
        change[counts[n:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if n < capacity and change[best] <= 2 * counts[capacity - n] + 1:
            gap = best + n
            own = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, own, total = capacity, total, total + 1
        sequence[i], offset[i] = own, capacity - gap
        if gap > n:
            open_by_gap[gap - n].append(own)
            counts[gap - n] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_pieces: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which hold ``length`` (1 to capacity).

    Pieces are dealt at random into groups of about ``group_pieces`` that are packed in
    parallel, the longest pieces first, so each group leaves a few sequences unfilled and
    their share doesn't grow with the input. Equal lengths are placed in the order of the
    other columns. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, round(pieces.count() / group_pieces))
    names = pieces.columns

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *[c for c in names if c != "length"]], ascending=False)
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows.pop("_group") * (1 << 40) + sequence
        rows["offset"] = offset
        return rows

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    out = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"
    return dealt.groupBy("_group").applyInPandas(pack, out)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Where each piece of each document lies among sequences of ``length`` tokens.

    See ``cut_pieces`` and ``pack_pieces`` for the columns and for odd rows.
    """
    return pack_pieces(saved(cut_pieces(docs, tokenizer_json, length, end_id, id_column, text_column), "pieces"), length)
