"""Compare the rows of a group pairwise, however large the group is.

A group of rows that share a key is cut into chunks of bounded size, and
every pair of chunks meets in a block. Blocks are spread over the cluster, and
inside a task NumPy goes through the pairs of many blocks at once. Pairs are
never rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a chunk, about.
CHUNK = 512
#: Pairs looked at together.
PAIRS = 1 << 17


def deal(rows: DataFrame, key: str, node: str, details: DataFrame | None = None) -> DataFrame:
    """Give each row the blocks where it meets the rows of the same ``key``; rows alone with their key go.

    Adds ``block``, ``chunk`` and ``inner``. Two rows of a block are a pair if
    ``inner`` is true or their chunks differ; each pair occurs in one block.
    Columns of ``details`` are looked up by ``node`` once per row, before rows
    of large groups are repeated for their blocks.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1")
    chunks = F.ceil(F.col("rows") / CHUNK).cast("int")
    chunk = F.pmod(F.xxhash64(node), F.col("chunks")).cast("int")
    low, high = F.least("chunk", "other"), F.greatest("chunk", "other")
    placed = rows.join(sizes, key).withColumn("chunks", chunks).withColumn("chunk", chunk)
    if details is not None:
        placed = placed.join(details, node)
    return (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("block", F.xxhash64(key, low, high))
        .withColumn("inner", F.col("chunk") == F.col("other"))
        .drop(key, "rows", "chunks", "other")
    )


def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by ``block`` so that no block is torn."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        block = batch["block"].to_numpy()
        if rest and rest[-1]["block"][0].as_py() != block[0]:
            yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
            rest = []
        last = int(np.flatnonzero(block != block[-1])[-1]) + 1 if block[0] != block[-1] else 0
        if last:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)]).combine_chunks().to_batches()[0]
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]


def pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs in a batch from :func:`whole_blocks`, some at a time."""
    block, chunk = batch["block"].to_numpy(), batch["chunk"].to_numpy()
    inner = batch["inner"].to_numpy(zero_copy_only=False)
    n = len(block)
    ends = np.append(np.flatnonzero(block[1:] != block[:-1]) + 1, n)
    partners = ends[np.searchsorted(ends, np.arange(n), side="right")] - np.arange(n) - 1
    before = np.concatenate(([0], np.cumsum(partners)))
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS, side="right")) - 1)
        left = np.repeat(np.arange(start, stop), partners[start:stop])
        right = np.arange(len(left)) + before[start] - before[left] + left + 1
        wanted = inner[left] | (chunk[left] != chunk[right])
        yield left[wanted], right[wanted]
        start = stop


def lowest_linked(n: int, left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest of ``ids`` that links lead to."""
    low = ids.copy()
    while len(left):
        least = np.minimum(low[left], low[right])
        changed = (low[left] != least) | (low[right] != least)
        if not changed.any():
            break
        np.minimum.at(low, left, least)
        np.minimum.at(low, right, least)
    return low
