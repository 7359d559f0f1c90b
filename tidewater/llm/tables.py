"""Helpers shared by the corpus operators: saved steps and Arrow batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.session import workspace

#: Texts are worked on in slices of about this many bytes, so memory doesn't grow with a batch.
SLICE_BYTES = 8 << 20


def scratch_path(df: DataFrame, name: str) -> str:
    """A fresh path for one step's table in the shared workspace."""
    return f"{workspace(df.sparkSession)}/tidewater/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared workspace and read them back.

    This cuts the lineage, so a lost executor repeats only what came after, and it gives
    Spark the table's true size, by which it decides whether a join may broadcast it.
    """
    path = scratch_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    yield from sized_slices(batch, pc.binary_length(batch.column(column)), limit)


def sized_slices(batch: pa.RecordBatch, lengths: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose lengths add up to about ``limit``, one row at least."""
    sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_columns(
    docs: DataFrame,
    text_column: str,
    added: str,
    compute: Callable[[], Callable[[pa.Array], dict]],
    returned: list[str] | None = None,
) -> DataFrame:
    """Add columns computed in Python from a text column, slice by slice.

    ``added`` is a DDL schema. ``compute`` runs once per task and returns the function that
    turns an array of texts (NULL as empty) into one array or list per added column.
    ``returned`` names the columns of ``docs`` handed back (all by default). Columns of
    ``docs`` that have the name of an added one are replaced.
    """
    new = T.StructType.fromDDL(added)
    taken = {n.lower() for n in new.names}
    names = [c for c in (docs.columns if returned is None else returned) if c.lower() not in taken]
    out = T.StructType([docs.schema[c] for c in names] + new.fields)
    source = docs.select(*dict.fromkeys([*names, text_column]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        function = compute()
        kinds = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            for part in text_slices(batch, text_column):
                found = function(pc.fill_null(part.column(text_column), ""))
                arrays = [part.column(n) for n in names]
                arrays += [pa.array(found[f.name], type=k) for f, k in zip(new.fields, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, *new.names])
                found = arrays = None
            # Workers are reused, so what a batch took goes back to the system.
            part = batch = None
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, out)


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of many texts, coded by their place in the list of distinct words.

    Returns the distinct words, the code of each word in order, and the position in the
    codes where each text begins, with the total at the end. Words are what ASCII white
    space (space, tab to carriage return) separates.
    """
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:
        kept = codes != empty
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return coded.dictionary, codes, starts.astype(np.int64)
