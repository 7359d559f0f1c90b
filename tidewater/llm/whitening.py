"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors become a distributed block matrix. Its transpose times itself gives the
scatter, whose eigenvectors are found on the driver (it has one row for each dimension),
and a second product with the whitening matrix projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.llm.vectors import is_finite, longest, matrix

ROWS_PER_BLOCK = 1024
COLUMNS_PER_BLOCK = 1024


@dataclass
class Whitening:
    """Whitened vectors and what they were made with.

    ``explained`` is each component's share of the total variance, and ``identity_error``
    the largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    vectors: DataFrame
    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def numbered_rows(df: DataFrame) -> tuple[DataFrame, int]:
    """The table, saved with a number ``_row`` for every row from 0 without gaps, and its size.

    Rows are numbered within the tasks that write them; only the tasks' counts are gathered.
    """
    table = saved(df.withColumn("_id", F.monotonically_increasing_id()), "numbered-vectors")
    task = F.shiftright("_id", 33)
    counts = sorted(table.groupBy(task).count().collect())
    starts = np.cumsum([0, *(n for _, n in counts)])
    first = df.sparkSession.createDataFrame([(t, int(s)) for (t, _), s in zip(counts, starts)], "_task long, _first long")
    within = F.col("_id") - F.shiftleft("_task", 33)
    rows = table.withColumn("_task", task).join(F.broadcast(first), "_task").withColumn("_row", F.col("_first") + within)
    return rows.drop("_id", "_task", "_first"), int(starts[-1])


def column_sums(df: DataFrame, vector_column: str, width: int) -> np.ndarray:
    """The sum of every dimension over all rows."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            total += matrix(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total)], names=["at", "total"])

    sums = df.select(vector_column).mapInArrow(add, "at int, total double").groupBy("at").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(sums)])


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix itself, as a local matrix of its columns.

    The inner dimension is split over many tasks, which add up what they multiplied; the
    Python method of the same name would send all rows to one.
    """
    flipped = rows.transpose()._java_matrix_wrapper._java_model
    blocks = -(-rows.numRows() // rows.rowsPerBlock)
    product = flipped.multiply(rows._java_matrix_wrapper._java_model, min(blocks, 10_000))
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, vector_column: str = "embedding", components: int | None = None) -> Whitening:
    """Add ``whitened``, each vector's leading ``components`` (all by default) scaled to variance 1.

    Rows whose vector is NULL or has an entry that is NULL or not finite are dropped.
    Vectors shorter than the longest end in zeros. Components come by falling variance;
    those without any are left out, so equal vectors get an empty list. Repeated rows each
    count. A column of that name is replaced, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    kept, n = numbered_rows(vectors.filter(is_finite(vector_column)).drop("whitened"))
    names = [c for c in kept.columns if c != "_row"]
    width = longest(kept, vector_column)
    if not width:
        bare = kept.select(*names, F.array().cast("array<double>").alias("whitened"))
        return Whitening(bare, n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)

    mean = column_sums(kept, vector_column, width) / n
    padded = F.concat(F.col(vector_column).cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector_column)))
    centred = F.zip_with(padded, F.lit(mean.tolist()), lambda x, m: x - m)
    indexed = kept.select(F.col("_row").alias("index"), array_to_vector(centred).alias("vector"))
    columns = min(width, COLUMNS_PER_BLOCK)
    rows = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n, width).toBlockMatrix(ROWS_PER_BLOCK, columns)
    rows.persist(StorageLevel.MEMORY_AND_DISK)

    found, axes = np.linalg.eigh(scatter(rows) / n)
    found, axes = found[::-1], axes[:, ::-1]
    used = np.flatnonzero(found > max(found[0], 0) * width * np.finfo(float).eps)[:components]
    variances, axes, explained = found[used], axes[:, used], found[used] / max(found.sum(), np.finfo(float).tiny)
    if not len(used):
        bare = kept.select(*names, F.array().cast("array<double>").alias("whitened"))
        return Whitening(bare, n, mean, axes, variances, explained, None)

    weights = axes / np.sqrt(variances)
    slices = [weights[i : i + columns] for i in range(0, width, columns)]
    blocks = [((i, 0), Matrices.dense(*part.shape, part.ravel(order="F").tolist())) for i, part in enumerate(slices)]
    projected = rows.multiply(BlockMatrix(spark.sparkContext.parallelize(blocks, 1), columns, len(used), width, len(used)))
    projected = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = saved(projected.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened")), "whitened")
    rows._java_matrix_wrapper._java_model.blocks().unpersist(False)

    again = projected.select(F.col("_row").alias("index"), array_to_vector("whitened").alias("vector"))
    again = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(again, "vector"), n, len(used)).toBlockMatrix(ROWS_PER_BLOCK, len(used))
    error = float(np.abs(scatter(again) / n - np.eye(len(used))).max())
    return Whitening(kept.join(projected, "_row").select(*names, "whitened"), n, mean, axes, variances, explained, error)
