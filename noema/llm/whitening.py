"""Embeddings along the principal components of all distinct ones, scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noema import session
from noema.llm.feast import largest_eigenpairs
from noema.llm.vectors import matrix

# Components with less than this share of the variance can't be told from rounding errors.
NO_VARIANCE = 1e-13

COLUMNS = (
    "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def covariance(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of vectors ``x`` of whole numbers, all of length ``width``.

    Vectors are centred on the rounded mean before they are multiplied. Sums of whole numbers are
    exact, so the covariance doesn't depend on how Spark spreads the rows.
    """
    sums = np.zeros(width, np.int64)
    for at, total in vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[at] = total
    n = vectors.count()
    centre = np.rint(sums / n).astype(np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), np.int64)
        for batch in batches:
            y = matrix(batch.column("x"), width) - centre
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], names=["i", "row"])

    squares = np.zeros((width, width), np.int64)
    cells = vectors.mapInArrow(products, "i int, row array<bigint>").select("i", F.posexplode("row").alias("j", "v"))
    for i, j, total in cells.groupBy("i", "j").agg(F.sum("v")).collect():
        squares[i, j] = total
    rest = (sums - n * centre) / n
    return n, sums, squares / n - np.outer(rest, rest)


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for every row and component.

    ``vectors`` holds ``id, x`` with vectors of whole numbers (``vectors.whole_vectors``). Components are
    the unit eigenvectors of the covariance of all ``n`` distinct vectors, numbered from 1 by falling
    eigenvalue. ``whitened`` is a row's centred vector projected on one of them and divided by its standard
    deviation, ``explained`` that component's share of the total variance, ``deviation`` the squared
    distance of ``n * x`` from the sum of the distinct vectors, and ``identity_error`` how far the
    covariance of all whitened coordinates is from the identity at most.

    Repeated rows each get their result but count once in the covariance. Only vectors of the commonest
    length take part (the longest of equally common ones). Components without variance are left out, so
    fewer than ``components`` may come back, and none if all vectors are equal. The covariance matrix,
    which doesn't grow with the rows, is the only thing that the driver holds.
    """
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 0
    if not width:
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    vectors = vectors.filter(F.size("x") == width)
    n, sums, spread = covariance(session.pin(vectors.select("x").distinct()), width)
    values, axes = largest_eigenpairs(spread, components)
    known = values > NO_VARIANCE * np.trace(spread)
    values, axes = values[known], axes[:, known]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ spread @ scaled - np.eye(len(values))).max(initial=0))
    explained = values / max(np.trace(spread), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * matrix(batch.column("x"), width) - sums
            rows, count = len(off), len(values)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("id").to_numpy(), count)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, n)), pa.array(np.repeat((off**2).sum(axis=1), count)), pa.array((off / n @ scaled).ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error)),
            ], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, COLUMNS)
