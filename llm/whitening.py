"""Whitening of embeddings with MLlib's distributed ``BlockMatrix``.

Entries are rounded down to whole steps of 1 / ``STEPS``, so all sums are exact
and reruns agree, whatever the order of the rows. The distinct vectors are
centred and laid out as blocks of rows. The transpose times the matrix itself
gives their scatter, of which the driver decomposes the d x d sum. A second
product projects all vectors.

A tall matrix of one block column has one block of products, which a
single task would compute, and Spark spreads a column of blocks over few tasks.
So blocks are dealt over a grid: for the scatter each one gets a row and
a column of its own choice, such that the blocks of the product are partial sums; for the
projection the whitening matrix stands once in each column of the grid. Blocks are
filled up with rows of zeros, which add nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.staging import stage

#: Steps per unit of an entry, and the number added to make entries positive.
STEPS, SHIFT = 64, 1_000_000
#: Vectors of a block.
ROWS = 1024
#: Part of the total variance below which a component is taken for rounding error.
NOTHING = 1e-12

RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def _blocks(vectors: DataFrame, purpose: str) -> DataFrame:
    """Pack up to ``ROWS`` vectors into each row: ``block``, ``ids`` and ``x``."""
    parts = vectors.rdd.getNumPartitions()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId()
        ids: list[int | None] = []
        rows: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            x = np.concatenate(rows).astype(np.int64).tobytes()
            return pa.RecordBatch.from_pydict({"block": [block], "ids": pa.array([ids], pa.list_(pa.int64())), "x": [x]})

        for batch in batches:
            for start in range(0, len(batch), ROWS):
                piece = batch.slice(start, ROWS)
                for vec_id, x in zip(piece["vec_id"].to_pylist(), piece["x"], strict=True):
                    ids.append(vec_id)
                    rows.append(x.values.to_numpy())
                    if len(ids) == ROWS:
                        yield packed()
                        ids, rows, block = [], [], block + parts
        if ids:
            yield packed()

    return stage(vectors.select("vec_id", "x").mapInArrow(pack, "block long, ids array<long>, x binary"), purpose)


def _matrix(blocks: RDD, place: Callable[[int], tuple[int, int]], width: int) -> BlockMatrix:
    """Matrix of the numbered ``blocks``, each at the row and column that ``place`` gives."""

    def placed(block: tuple[int, np.ndarray]) -> tuple[tuple[int, int], DenseMatrix]:
        k, values = block
        filled = np.zeros((ROWS, width))
        filled[: len(values)] = values
        return place(k), DenseMatrix(ROWS, width, filled.ravel(order="F"))

    return BlockMatrix(blocks.map(placed), ROWS, width)


def _scatter(blocks: RDD, width: int, grid: int) -> np.ndarray:
    """Sum of the products of each row with itself, in ``grid`` x ``grid`` parts."""
    left = _matrix(blocks, lambda k: (k, k % grid), width).transpose()
    right = _matrix(blocks, lambda k: (k, k // grid % grid), width)
    parts = left.multiply(right).blocks.map(lambda part: part[1].toArray())
    return parts.treeReduce(np.add)


def _projected(blocks: RDD, weights: np.ndarray, grid: int) -> RDD:
    """Each numbered block times ``weights``."""
    spark = blocks.context
    once = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    repeated = BlockMatrix(spark.parallelize([((k, k), once) for k in range(grid)], 1), *weights.shape)
    product = _matrix(blocks, lambda k: (k // grid, k % grid), len(weights)).multiply(repeated)
    return product.blocks.map(lambda part: (part[0][0] * grid + part[0][1], part[1].toArray()))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on the principal components of the distinct ones, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows whose embedding is null
    or empty, or holds null or non-finite entries, are left out, and so are those of another
    length than most (of equally frequent lengths the greatest counts). An entry c counts as
    floor(64 * c) + 1,000,000. Repeated vectors count once for means
    and covariances; all rows are projected, repeated and null ids too.

    Returns one row per vector and component, by falling variance, for
    up to ``components`` of them; components without variance are left out, so
    a table of equal vectors gives no rows.

    * ``n``: number of distinct vectors.
    * ``deviation``: sum over entries of (n * entry - sum of entries) squared, exactly.
    * ``whitened``: the centred vector on the component, by its standard deviation.
    * ``explained``: the component's part of the variance.
    * ``identity_error``: greatest difference between the covariance of the whitened vectors and the identity.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    rows = vectors.where((F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long"), whole.alias("x"))
    rows = stage(rows, "vectors")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    width = lengths.width
    rows = rows.where(F.size("x") == width)

    distinct = stage(rows.groupBy("x").agg(F.lit(0).cast("long").alias("vec_id")), "distinct-vectors")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    sums = sorted(sums.collect())
    n, total = sums[0]["n"], np.array([row["sum"] for row in sums], np.int64)

    def centred(row) -> tuple[int, np.ndarray]:
        x = np.frombuffer(row.x, np.int64).reshape(-1, width)
        return row.block, (n * x - total) / n

    # the number of tasks that the session plans for a shuffle, as a square
    grid = math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1) + 1
    fitted = _blocks(distinct, "distinct-blocks").rdd.map(centred)
    covariance = _scatter(fitted, width, grid) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variance = float(np.trace(covariance))
    best = [k for k in np.argsort(-values)[:components] if values[k] > NOTHING * variance]
    if not best:
        return spark.createDataFrame([], RESULT)
    weights, explained = axes[:, best] / np.sqrt(values[best]), values[best] / variance

    def columns(blocks: RDD) -> int:
        """Columns of a grid that holds all blocks in about as many rows."""
        return math.isqrt(blocks.map(lambda block: block[0]).max()) + 1

    white = _projected(fitted, weights, columns(fitted))
    error = float(np.abs(_scatter(white, len(best), grid) / n - np.eye(len(best))).max())

    packed = _blocks(rows, "vector-blocks")
    every = packed.rdd.map(centred)
    white = _projected(every, weights, columns(every)).map(lambda part: (part[0], bytearray(part[1].tobytes())))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, found in zip(*(batch[c].to_pylist() for c in ("ids", "x", "whitened")), strict=True):
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": pa.array(np.repeat(np.array(ids, object), len(best)), pa.int64()),
                        "component": pa.array(np.tile(np.arange(1, len(best) + 1, dtype=np.int32), len(ids))),
                        "n": pa.array(np.full(len(ids) * len(best), n)),
                        "deviation": deviations(np.frombuffer(x, np.int64).reshape(-1, width), n, total).take(
                            pa.array(np.repeat(np.arange(len(ids)), len(best)))
                        ),
                        "whitened": pa.array(np.frombuffer(found, np.float64)[: len(ids) * len(best)]),
                        "explained": pa.array(np.tile(explained, len(ids))),
                        "identity_error": pa.array(np.full(len(ids) * len(best), error)),
                    }
                )

    white = spark.createDataFrame(white, "block long, whitened binary")
    return packed.join(white, "block").mapInArrow(unpack, RESULT)


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Sum over each row of (n * x - total) squared, exactly, also beyond 64 bits."""
    apart = n * x - total
    if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] >= 2**63:
        apart = apart.astype(object)
    return pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
