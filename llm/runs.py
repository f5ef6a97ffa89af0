"""Periodic runs of words: stretches where a text repeats itself over and over.

A run with period q that starts at word s has equal words at s and s + q for as long as
it lasts, so the suffixes from s and from s + q share a prefix, and nothing
between them shares as much. Runs are therefore found by joining suffixes
into classes by decreasing length of their common prefix, as in Kruskal's algorithm:
a union-find structure keeps the ordered positions of each class, and two positions that become
neighbours in a class, at a distance within the prefix length, begin a run.

Suffixes are sorted by doubling the compared length, with NumPy, for many
texts at once. Only classes where a run can begin take part: if all members of
a class follow the same word, their runs begin earlier.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import Words, mix, powers, shingles, slices, spaced_words

_BASE = 0xC2B2AE3D27D4EB4F

RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the run of equal keys that each of some sorted keys belongs to begins, and whether the key is alone."""
    new = np.append(True, keys[1:] != keys[:-1])
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0)), new & np.append(new[1:], True)


def _classes(codes: np.ndarray, text: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Number of each place's class: those where the same ``least`` words of a text begin."""
    heads = np.concatenate((shingles(codes, least), np.zeros(min(least - 1, len(codes)), np.uint64)))
    places = np.arange(len(codes))
    heads = mix(heads ^ mix(text.astype(np.uint64) + np.uint64(1)))
    short = places + least > ends[text]  # too near the end of the text to match anything
    heads[short] = mix(places[short].astype(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(heads, kind="stable")
    classes = np.empty(len(codes), np.int64)
    classes[order] = _groups(heads[order])[0]
    return classes


def _ranks(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rank of each suffix among those of its text; texts follow each other, and a text's end goes before any word."""
    n = len(codes)
    word = np.unique(codes, return_inverse=True)[1] + 1
    following = np.append(np.where(text[1:] == text[:-1], word[1:], 0), 0)
    key = (text * (n + 1) + word) * (n + 1) + following
    active, length = np.arange(n), 2
    rank = np.zeros(n + 1, np.int64)
    while True:
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        subgroup, alone = _groups(key)
        rank[active] += subgroup - _groups(rank[active])[0]
        active = active[~alone]
        if not len(active):
            return rank[:n]
        # equal words so far: at most one of a group's suffixes ends here, before the others
        beyond = np.minimum(active + length, n)
        ended = (beyond == n) | (text[np.minimum(beyond, n - 1)] != text[active])
        key = rank[active] * (n + 1) + np.where(ended, 0, rank[beyond] + 1)
        length *= 2


def _common(sums: np.ndarray, up: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of equal words from a[i] and b[i] on, up to most[i], by hashes of spans."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        # each span's hash carries the power of its start; the other one's makes up for it
        same = (sums[a + middle] - sums[a]) * up[b] == (sums[b + middle] - sums[b]) * up[a]
        low = np.where(open_ & same, middle, low)
        high = np.where(open_ & ~same, middle - 1, high)
    return low


def _neighbours(edges: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join positions by ``edges`` of decreasing length; yields length and positions of new neighbours in a class."""
    classes: dict[int, list[int]] = {}
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for length, a, b in edges:
        a, b = root(a), root(b)
        small, large = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(small) > len(large):
            a, b, small, large = b, a, large, small
        parent[a] = b
        classes[b] = large
        added = set(small)
        for x in small:
            large.insert(bisect_left(large, x), x)
        for x in small:
            at = bisect_left(large, x)
            if at and large[at - 1] not in added:
                yield length, large[at - 1], x
            if at + 1 < len(large) and large[at + 1] not in added:
                yield length, x, large[at + 1]


def find_runs(words: Words, least_words: int = 6, least_times: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts: text number of each, and rows of start, length and period, in this order."""
    codes, offsets = words.codes, words.offsets
    none = np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    if not len(codes):
        return none
    # what a run with period q shares with itself, q words further on, has at least this length
    least = min(max(least_words, least_times * q) - q for q in range(1, least_words + 1))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ends = offsets[1:]
    classes = _classes(codes, text, ends, least)

    before = np.append(np.uint64(0), codes[:-1])
    before[offsets[:-1][np.diff(offsets) > 0]] = np.uint64(0)  # a text's first word follows nothing
    order = np.argsort(classes, kind="stable")
    starts = np.flatnonzero(np.append(True, classes[order][1:] != classes[order][:-1]))
    sizes = np.diff(np.append(starts, len(order)))
    mixed = np.minimum.reduceat(before[order], starts) != np.maximum.reduceat(before[order], starts)
    own = order[np.repeat(mixed, sizes)]
    if not len(own):
        return none
    chosen = np.zeros(len(offsets) - 1, bool)
    chosen[text[own]] = True
    chosen = np.flatnonzero(chosen[text])
    rank = np.zeros(len(codes), np.int64)
    rank[chosen] = _ranks(codes[chosen], np.unique(text[chosen], return_inverse=True)[1])
    order = own[np.lexsort((rank[own], classes[own]))]

    up = powers(_BASE, len(codes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(codes * up[:-1], dtype=np.uint64))
    a, b = order[:-1], order[1:]
    joined = classes[a] == classes[b]
    a, b = a[joined], b[joined]
    shared = _common(sums, up, a, b, ends[text[a]] - np.maximum(a, b))

    # leave out classes whose members are all further apart than any run allows
    class_of = np.unique(classes[own], return_inverse=True)[1]
    gaps, longest = np.full(len(own), len(codes)), np.zeros(len(own), np.int64)
    near = np.flatnonzero(class_of[1:] == class_of[:-1])
    np.minimum.at(gaps, class_of[near], (own[1:] - own[:-1])[near])
    class_of = np.searchsorted(np.unique(classes[own]), classes[a])
    np.maximum.at(longest, class_of, shared)
    hopeful = (longest >= (least_times - 1) * gaps)[class_of]
    a, b, shared = a[hopeful], b[hopeful], shared[hopeful]

    by = np.argsort(-shared, kind="stable")
    found = []
    for length, p, q in _neighbours(zip(shared[by].tolist(), a[by].tolist(), b[by].tolist(), strict=True)):
        period = q - p
        if length + period >= max(least_words, least_times * period) and (before[p] != before[q]):
            found.append((int(text[p]), p - int(offsets[text[p]]), length + period, period))
    if not found:
        return none
    found = np.array(sorted(set(found)), np.int64)
    found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
    return found[:, 0], found[:, 1:]


def _collapsed(column: pa.Array, words: Words, dropped: np.ndarray) -> list[str]:
    """The words of each text that are not ``dropped``, joined by single spaces."""
    out = []
    for i, text in enumerate(column.to_pylist()):
        own = dropped[words.offsets[i] : words.offsets[i + 1]]
        # splits at the same white space as spaced_words, which str.split would not
        pieces = (text or "").encode().split()
        out.append(b" ".join(compress(pieces, (~own).tolist()) if own.any() else pieces).decode())
    return out


def collapse_runs(docs: DataFrame, least_words: int = 6, least_times: int = 4) -> DataFrame:
    """Find the periodic runs of each text and take their repetitions out.

    Words are what ASCII white space separates. A run is a stretch of words with smallest
    period q (words q apart are equal) that has ``least_words`` and ``least_times`` * q words or more, and
    that no neighbouring word extends. Runs may overlap.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id``, ``n_words``, ``runs`` (array of start, length and period, in this order,
    words numbered from 0) and ``collapsed``: the words that are in no run after its first q
    words, joined by single spaces. Null texts count as empty; repeated rows
    and null ids stay.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = spaced_words(piece["text"])
            text, rows = find_runs(words, least_words, least_times)
            steps = np.zeros(len(words.codes) + 1, np.int64)
            begin = words.offsets[text] + rows[:, 0]
            np.add.at(steps, begin + rows[:, 2], 1)
            np.add.at(steps, begin + rows[:, 1], -1)
            runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(RUNS.value_type))
            bounds = np.searchsorted(text, np.arange(len(piece) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": piece["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "runs": pa.ListArray.from_arrays(pa.array(bounds), runs, type=RUNS),
                    "collapsed": _collapsed(piece["text"], words, np.cumsum(steps[:-1]) > 0),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        find,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of each text, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the shortest period;
    ``start``, ``length``, ``period`` and ``exponent_milli`` are null without runs.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = collapse_runs(docs).withColumn("longest", longest)
    found = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return found.withColumn("exponent_milli", F.floor(1000 * F.col("length") / F.col("period")).cast("long"))
