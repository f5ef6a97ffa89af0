"""Near copies among embeddings, found with lattice hashing.

Unit vectors are rotated at random and cut into projections of 8 dimensions.
Each projection is a hash table of its own, whose cells are those of the E8
lattice, the densest in 8 dimensions. Two vectors at distance d are within
``d / sqrt(tables)`` of each other in at least one table, so they are either in
the same cell there or each lies that close to the border between the cells.
A vector therefore also looks into the neighbouring cells whose border is that
near, and no link is missed. Candidates are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.blocks import deal, lowest_linked, pairs, whole_blocks
from llm.components import components
from llm.staging import stage
from llm.words import mix

#: Size of the lattice for vectors of 64 dimensions; it follows the spread of the projections for
#: others. Larger cells hold more vectors, smaller ones have more near borders.
CELL = 0.35


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: integers of even sum, or halves of even sum."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.round(x)
        odd = near.sum(axis=1) % 2 != 0
        off = x - near
        worst = np.argmax(np.abs(off), axis=1)
        rows = np.flatnonzero(odd)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


@cache
def steps() -> np.ndarray:
    """One of each pair of opposite steps to the cells around: lattice vectors of squared length 2 and 4."""
    found = [np.array(v) / 2 for v in product((-1, 1), repeat=8) if v.count(-1) % 2 == 0]
    for n in (2, 4):
        for at in combinations(range(8), n):
            for signs in product((-1, 1), repeat=n):
                found.append(np.zeros(8))
                found[-1][[*at]] = signs
    for at in range(8):
        found += [np.eye(8)[at] * 2, np.eye(8)[at] * -2]
        for v in product((-1, 1), repeat=8):
            long = np.array(v) / 2
            long[at] *= 3
            if long.sum() % 2 == 0:
                found.append(long)
    found = np.array(found)
    return found[[v[np.flatnonzero(v)[0]] > 0 for v in found]]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def projections(units: np.ndarray) -> np.ndarray:
    """Rotated unit vectors as (row, table, 8); zeros fill up the last table."""
    padded = np.pad(units, ((0, 0), (0, -units.shape[1] % 8)))
    return (padded @ rotation(padded.shape[1])).reshape(len(units), -1, 8)


def cells(units: np.ndarray, least_cosine: float) -> tuple[np.ndarray, ...]:
    """Cells of each row: row number, hash, whether it is the row's own and not a neighbour, and table."""
    tables = projections(units)
    tables *= np.sqrt(tables.shape[1] / 8) / CELL
    reach = np.sqrt(2 * (1 - least_cosine) / 8) / CELL + 1e-6
    if reach > 6**0.5 - 2:
        raise ValueError("the least cosine is too low for cells of this size")
    rows, keys, own = [], [], []
    weights = mix(np.arange(1, 9, dtype=np.uint64))
    around = steps()
    length = np.sqrt((around**2).sum(axis=1))
    for table in range(tables.shape[1]):
        code = lambda p, t=table: mix(((2 * p).astype(np.int64).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64) + np.uint64(t << 32))
        point = nearest_point(tables[:, table])
        rows.append(np.arange(len(units)))
        keys.append(code(point))
        own.append(np.ones(len(units), bool))
        to_border = length / 2 - (tables[:, table] - point) @ around.T / length
        row, step = np.nonzero(to_border <= reach)
        rows.append(row)
        keys.append(code(point[row] + around[step]))
        own.append(np.zeros(len(row), bool))
    table = np.repeat(np.arange(tables.shape[1], dtype=np.int32), [len(a) + len(b) for a, b in zip(rows[::2], rows[1::2])])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(own), table


def link_vectors(embeddings: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is ``least_cosine`` or more.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` that links
    lead to) and ``kept`` (whether that is its own). Rows with a null label, a
    null or zero vector, or null or non-finite components have no links, and
    vectors of different lengths never link. Equal vectors are compared once.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    ) & F.exists(vector, lambda x: x != 0)
    same = F.struct(F.xxhash64("label", vector), F.xxhash64(F.lit("again"), vector, "label"))
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"), same.alias("same"))
    distinct = stage(
        rows.where("usable").groupBy("same").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
        ),
        "vectors",
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                for start in range(0, len(some), 2000):
                    piece = some.slice(start, 2000)
                    flat = piece["vector"].flatten().to_numpy().astype(float).reshape(len(piece), size)
                    row, key, own, table = cells(unit(flat), least_cosine)
                    yield pa.RecordBatch.from_arrays(
                        [piece["node"].take(pa.array(row)), piece["label"].take(pa.array(row)),
                         pa.array(key.view(np.int64)), pa.array(own), pa.array(table), pa.array(np.full(len(row), size, np.int32))],
                        ["node", "label", "code", "own", "table", "size"],
                    )

    label = distinct.schema["label"].dataType.simpleString()
    found = distinct.select("node", "label", "vector").mapInArrow(
        hashed, f"node long, label {label}, code long, own boolean, table int, size int"
    )
    found = stage(found.select("node", "own", "table", F.xxhash64("label", "size", "code").alias("cell")), "cells")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_blocks(batches):
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):  # a block holds vectors of one length
                some = batch.filter(pa.array(sizes == size))
                node, copies, table = (some[c].to_numpy() for c in ("node", "copies", "table"))
                own = some["own"].to_numpy(zero_copy_only=False)
                units = unit(some["vector"].flatten().to_numpy().astype(float).reshape(-1, size))
                places = projections(units)
                found = [np.zeros((2, 0), np.int64)]
                shown = places[np.arange(len(node)), table]  # in the table that brought the row here
                reach = 2 * (1 - least_cosine) / places.shape[1] + 1e-9
                for i, j in pairs(some):
                    apart = shown[i] - shown[j]
                    near = (np.einsum("ij,ij->i", apart, apart) <= reach) & (own[i] | own[j])
                    i, j = i[near], j[near]
                    near = np.einsum("ij,ij->i", units[i], units[j]) >= least_cosine
                    i, j = i[near], j[near]
                    # a pair may meet in several tables; it counts in the one where it is nearest
                    apart = ((places[i] - places[j]) ** 2).sum(axis=2)
                    here = np.argmin(apart, axis=1) == table[i]
                    found.append(np.stack((i[here], j[here])))
                i, j = np.concatenate(found, axis=1)
                links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                low = lowest_linked(len(node), i, j, node)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[links > 0]) for x in (node, low, links.astype(np.int64))], ["a", "b", "links"]
                )

    blocks = deal(found, "cell", "node").join(distinct.select("node", "copies", "vector"), "node")
    links = stage(
        blocks.repartition("block").sortWithinPartitions("block").mapInArrow(linked, "a long, b long, links long"),
        "vector-links",
    )
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = stage(
        distinct.select("same", "node", "copies").join(counts, "node", "left").join(components(links), "node", "left"),
        "vector-components",
    )
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    component = F.coalesce("component", "node", "vec_id")
    return (
        rows.select("vec_id", F.when(F.col("usable"), F.col("same")).alias("same"))
        .join(nodes, "same", "left")
        .select(
            "vec_id",
            n_links.cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )
