"""Predict the language of a text from its nearest character n-gram centroid.

A text becomes a vector of hashed character n-grams, weighted by TF-IDF and
scaled to length 1. Each language has several centroids, so that headlines,
prose or another script may form clusters of their own. A text has the
language of the centroid with the largest cosine; below a given cosine it is
rejected.

Document frequencies count all learning rows, in Spark. The centroids are
fitted on the driver to a sample of each language whose size is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import mix, slices, utf8

BUCKETS = 4096
#: Lengths of the n-grams, in UTF-8 bytes; a space stands for all that is no letter.
LENGTHS = (1, 2, 3, 4)
UNKNOWN = "und"

_PLAIN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


class Model(NamedTuple):
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # one row each, length 1
    idf: np.ndarray


def gram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams, one row per text."""
    data, bounds = utf8(pc.utf8_lower(column))
    data = _PLAIN[data]
    n, texts = len(data), len(bounds) - 1
    row = np.repeat(np.arange(texts), np.diff(bounds)) * BUCKETS
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)  # bytes to the text's end
    counts = np.zeros(texts * BUCKETS)
    code = np.zeros(n, np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        m = max(n - length + 1, 0)
        code = (code[:m] << np.uint64(8)) | data[length - 1 :]
        if length in LENGTHS:
            whole = left[:m] >= length
            bucket = (mix(code + np.uint64(length << 40)) % np.uint64(BUCKETS)).astype(np.int64)
            counts += np.bincount((row[:m] + bucket)[whole], minlength=len(counts))
    return counts.reshape(texts, BUCKETS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, passes: int = 15) -> np.ndarray:
    """Centroids of length 1 by spherical k-means; each starts at the row farthest from those before."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    near = rows @ rows[chosen[0]]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, rows @ rows[chosen[-1]])
    centroids = rows[chosen]
    for _ in range(passes):
        own = np.argmax(rows @ centroids.T, axis=1)
        sums = np.stack([rows[own == j].sum(axis=0) for j in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def fit(docs: DataFrame, per_language: int = 300, centroids: int = 4) -> Model:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    About ``per_language`` documents of each language, chosen by the hash of
    ``doc_id`` and text, place its centroids; of many equal texts some are chosen. Without any rows the model is empty.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for piece in slices(batches, "text"):
            for start in range(0, len(piece), 500):
                found += (gram_counts(piece["text"][start : start + 500]) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "docs": found})

    seen = known.select("text").mapInArrow(frequencies, "bucket int, docs long")
    seen = dict(seen.groupBy("bucket").agg(F.sum("docs")).collect())
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return Model([], np.zeros((0, BUCKETS)), np.ones(BUCKETS))
    docs_with = np.array([seen.get(b, 0) for b in range(BUCKETS)], float)
    idf = np.log((1 + sum(sizes.values())) / (1 + docs_with)) + 0.1
    part = F.lit(0.0)
    for lang, size in sizes.items():
        part = F.when(F.col("lang") == lang, min(1.0, per_language / size)).otherwise(part)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            for start in range(0, len(piece), 500):
                some = piece.slice(start, 500)
                rows = vectors(gram_counts(some["text"]), idf).astype(np.float32)
                yield pa.RecordBatch.from_arrays([some["lang"], pa.array([r.tobytes() for r in rows])], ["lang", "row"])

    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < part * 1_000_003
    sample = known.where(chosen).drop("doc_id").mapInArrow(sampled, "lang string, row binary").collect()
    languages, places = [], []
    for lang in sorted(sizes):
        rows = np.array([np.frombuffer(r.row, np.float32) for r in sample if r.lang == lang])
        if len(rows):
            found = cluster(rows[np.lexsort(rows.T[:8])], centroids)
            places.append(found)
            languages += [lang] * len(found)
    return Model(languages, np.concatenate(places), idf)


def predict(docs: DataFrame, model: Model, reject_below: float = 0.0) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine to the nearest centroid, to ``doc_id`` and the other columns.

    ``text`` is read whole and dropped. A text that is null, has no letter or
    is farther than ``reject_below`` from every centroid has the language
    ``und``; the first two score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for piece in slices(batches, "text"):
            for start in range(0, len(piece), 500):
                some = piece.slice(start, 500)
                letters = pc.fill_null(pc.match_substring_regex(some["text"], r"\p{L}"), False)
                letters = letters.to_numpy(zero_copy_only=False)
                near = vectors(gram_counts(some["text"]), model.idf) @ model.centroids.T
                near = np.column_stack((near, np.full(len(some), -1.0)))
                best = np.argmax(near, axis=1)
                score = np.clip(near[np.arange(len(some)), best], 0, 1) * letters
                best = np.where(letters & (score >= reject_below), best, len(names) - 1)
                kept = [c for c in some.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(some[c] for c in kept), pa.array(names[best], pa.string()), pa.array(score)],
                    [*kept, "lang_pred", "score"],
                )

    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(run, ", ".join([*kept, "lang_pred string", "score double"]))


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and predict all of them.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    out = F.coalesce(held_out(4, 2), F.lit(False))
    model = fit(docs.where(~out))
    return predict(docs.select("doc_id", out.alias("held_out"), "text"), model)
