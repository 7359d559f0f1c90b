"""Encoding documents to token ids and back with a byte-level BPE tokenizer file.

Ordinary texts are encoded whole, each in its task. Long ones are cut anywhere into leaves
that different executors encode in parallel. The ids are then joined pairwise: around each
join a growing window is encoded again until it agrees with both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.bpe import byte_encoder
from tidewater.llm.tables import saved, sized_slices, with_text_columns

#: Ids are decoded in slices of about this many, so memory doesn't grow with a batch.
SLICE_TOKENS = 1 << 20


def encode_texts(
    docs: DataFrame,
    tokenizer_json: str,
    text_column: str = "text",
    returned: list[str] | None = None,
    leaf_chars: int = 32_768,
) -> DataFrame:
    """Add ``token_ids`` (array of int) to the ``returned`` columns (all by default).

    The ids are those of the tokenizers library without added special tokens. NULL and
    empty texts have no ids. Texts over ``leaf_chars`` characters are encoded in parallel
    leaves of that size. Repeated rows are encoded each; a ``token_ids`` column of
    ``docs`` is replaced. An empty table gives an empty result.
    """
    returned = [c for c in (returned or docs.columns) if c.lower() != "token_ids"]
    docs = docs.select(*dict.fromkeys([*returned, text_column]))
    length = F.coalesce(F.length(text_column), F.lit(0))

    def whole():
        encoder = byte_encoder(tokenizer_json)
        # Arrays take a ninth of the memory that lists of numbers do.
        return lambda texts: {"token_ids": [np.array(encoder.encode(t), dtype=np.int32) for t in texts.to_pylist()]}

    short = with_text_columns(docs.filter(length <= leaf_chars), text_column, "token_ids array<int>", whole, returned)
    long = _in_leaves(docs.filter(length > leaf_chars), tokenizer_json, text_column, returned, leaf_chars)
    return short.unionByName(long)


def _in_leaves(docs: DataFrame, tokenizer_json: str, text_column: str, returned: list[str], size: int) -> DataFrame:
    def cut():
        encoder = byte_encoder(tokenizer_json)
        return lambda texts: {"leaves": [encoder.leaves(t, size) for t in texts.to_pylist()]}

    def encode():
        encoder = byte_encoder(tokenizer_json)
        return lambda leaves: {"ids": [np.array(encoder.encode(x), dtype=np.int32) for x in leaves.to_pylist()]}

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        leaves = [ids.tolist() for ids in rows.sort_values("at")["ids"]]
        return pd.DataFrame({"_row": [rows["_row"].iloc[0]], "token_ids": [byte_encoder(tokenizer_json).join_all(leaves)]})

    # Rows get a key of their own, saved so that a repeated task can't change it.
    cut_docs = with_text_columns(docs, text_column, "leaves array<string>", cut, returned)
    cut_docs = saved(cut_docs.withColumn("_row", F.expr("uuid()")), "long-texts")
    leaves = cut_docs.select("_row", F.posexplode("leaves").alias("at", "leaf")).repartition("_row", "at")
    encoded = with_text_columns(leaves, "leaf", "ids array<int>", encode, ["_row", "at"])
    joined = encoded.groupBy("_row").applyInPandas(join, "_row string, token_ids array<int>")
    return cut_docs.select("_row", *returned).join(joined, "_row").drop("_row")


def decode_ids(tokens: DataFrame, tokenizer_json: str, text_column: str = "text") -> DataFrame:
    """Replace ``token_ids`` by the text they stand for, special tokens included.

    No ids give an empty text. Bytes that are no UTF-8 become replacement characters.
    """
    names = [c for c in tokens.columns if c.lower() not in ("token_ids", text_column.lower())]
    out = T.StructType([*(tokens.schema[c] for c in names), T.StructField(text_column, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_json)
        for batch in batches:
            for part in sized_slices(batch, pc.list_value_length(batch.column("token_ids")), SLICE_TOKENS):
                lists = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in part.column("token_ids"))
                texts = [encoder.decode(ids) for ids in lists]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(texts, pa.string())], [*names, text_column])
                lists = texts = None
            part = batch = None
            pa.default_memory_pool().release_unused()

    return tokens.select(*names, "token_ids").mapInArrow(run, out)
