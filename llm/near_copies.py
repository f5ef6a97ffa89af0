"""Near copies of documents, found with order-preserving MinHash.

Plain MinHash compares sets and cannot tell a text from its shuffled
sentences. Order MinHash (Marçais et al., 2019) samples several of a text's
smallest word runs, each labelled with how often it occurred before, and keeps
them in text order; how often two samples agree follows the edit similarity.

Runs are short and samples many, so that texts at the lowest similarity, with
every fifth word changed, still agree in one: in trials with texts of 10 to
1,000 words, 99 % or more of such pairs did, and 95 % with texts of 5 words.

Texts that agree in a sample are candidates, and a banded alignment of their
words decides. First each candidate is aligned with one text of its bucket,
which joins even very large groups with few alignments. Then the texts of a
bucket that are still apart are compared pairwise, so no candidate is lost. They meet in
blocks of bounded size, and a pair leaves its task only if it is a link. Only those
pairs are aligned whose word counts allow so few edits; many texts
that share nothing but a passage never get that far.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.align import BAG, bags, fewest_edits, similar
from llm.blocks import deal, pairs, whole_blocks
from llm.components import components
from llm.staging import stage
from llm.words import Words, mix, shingles, slices, words

#: Words of a run.
RUN = 2
#: Samples of a text; each keeps the two smallest runs.
SAMPLES = 40


def labelled_runs(text_words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs with their occurrence numbers, and where each text's begin.

    A text shorter than a run has one run, a text without words none.
    """
    codes, offsets = text_words.codes, text_words.offsets
    sizes = np.diff(offsets)
    runs = shingles(np.concatenate((codes, np.zeros(RUN - 1, np.uint64))), RUN) if len(codes) else codes
    short = np.flatnonzero((sizes > 0) & (sizes < RUN))
    for i in short:
        runs[offsets[i]] = shingles(codes[offsets[i] : offsets[i + 1]], int(sizes[i]))[0]
    counts = np.where(sizes >= RUN, sizes - RUN + 1, np.minimum(sizes, 1))
    starts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(sizes)), counts)
    runs = runs[np.arange(counts.sum()) - starts[text] + offsets[text]]
    order = np.argsort(runs ^ mix(text.astype(np.uint64)), kind="stable")
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    place = np.arange(len(runs))
    begun = np.maximum.accumulate(np.where(np.concatenate(([False], same)), 0, place)) if len(runs) else place
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = place - begun
    return mix(runs + occurrence * np.uint64(0xA24BAED4963EE407)), np.append(starts, len(runs))


def samples(text_words: Words) -> np.ndarray:
    """``SAMPLES`` hashes per text, each of its two smallest runs in text order; 0 for texts without words."""
    runs, bounds = labelled_runs(text_words)
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    out = np.zeros((len(counts), SAMPLES), np.uint64)
    if not len(full):
        return out
    starts, counts = bounds[full], counts[full]
    top = np.uint64(2**64 - 1)
    for k, seed in enumerate(mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))):
        rank = (runs ^ seed) * np.uint64(0x9FB21C651E98DF25)
        rank ^= rank >> np.uint64(32)
        found = []
        for _ in range(2):
            least = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero(rank == np.repeat(least, counts))
            at = at[np.searchsorted(at, starts)]
            found.append(at)
            rank[at] = top
        first, second = np.minimum(*found), np.maximum(*found)
        out[full, k] = mix(runs[first] * np.uint64(3) + mix(runs[second]))
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        found = words(piece["text"])
        own = [found.codes[i:j] for i, j in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": piece["doc_id"],
                "n_words": np.diff(found.offsets).astype(np.int32),
                "same": pa.array([md5(x.tobytes()).digest() for x in own], pa.binary()),
                "codes": pa.array([x.astype(np.uint16).tobytes() for x in own], pa.binary()),
                "bag": pa.array([x.tobytes() for x in bags(found.codes, found.offsets)], pa.binary()),
                "samples": pa.array(list(samples(found).view(np.int64)), pa.list_(pa.int64())),
            }
        )


def _aligned(candidates: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` of ``candidates`` whose words align."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch["codes_a"].to_pylist(), batch["codes_b"].to_pylist())
            kept = [similar(*(np.frombuffer(x, np.uint16) for x in pair), least) for pair in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    for side in ("a", "b"):
        candidates = candidates.join(texts.toDF(side, f"codes_{side}"), side)
    return candidates.mapInArrow(check, "a long, b long")


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose words align with a similarity of ``least`` or more.

    The similarity is 1 less the word edits by the longer text's length; case
    and punctuation do not count. ``docs`` has ``doc_id`` and ``text``.

    Returns one row per document: ``doc_id``, ``group_id`` (the smallest
    ``doc_id`` that links lead to, its own without links), ``kept`` (whether
    it is that one) and ``n_words``. Texts that are null or have no words, and
    rows without a ``doc_id``, are kept and link with nothing.
    """
    read = stage(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _read, "doc_id long, n_words int, same binary, codes binary, bag binary, samples array<long>"
        ),
        "word-samples",
    )
    usable = read.where("n_words > 0 and doc_id is not null")
    nodes = stage(
        usable.groupBy("same").agg(
            F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_words", "bag", "samples"))
        ),
        "distinct-texts",
    )
    texts = read.select(F.col("doc_id").alias("node"), "codes")
    buckets = nodes.select("node", F.posexplode("samples")).select(
        "node", F.col("pos").alias("sample"), F.xxhash64("pos", "col").alias("bucket")
    )
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    # most samples belong to one text only and go no further
    shared = stage(buckets.join(leaders.where("leader < last").drop("last"), "bucket"), "shared-buckets")

    led = shared.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    for side in ("a", "b"):
        led = led.join(nodes.select("node", "n_words").toDF(side, f"n_{side}"), side)
    led = led.where(F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b")).select("a", "b")
    links = stage(_aligned(led, texts, least), "near-copies")
    first = stage(components(links), "near-copy-groups")

    def close(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers of pairs in different groups whose word counts allow so few edits, in the first bucket they share."""
        sample, group, size = (batch[c].to_numpy() for c in ("sample", "component", "n_words"))
        bag = np.frombuffer(b"".join(batch["bag"].to_pylist()), np.uint8).reshape(-1, BAG)
        every = batch["samples"].flatten().to_numpy().reshape(-1, SAMPLES)
        for i, j in pairs(batch):
            near = group[i] != group[j]
            near &= np.minimum(size[i], size[j]) >= least * np.maximum(size[i], size[j])
            i, j = i[near], j[near]
            near = fewest_edits(bag[i], bag[j]) <= (1 - least) * np.maximum(size[i], size[j]) + 1e-9
            i, j = i[near], j[near]
            near = (every[i] == every[j]).argmax(axis=1) == sample[i]
            yield i[near], j[near]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a block that are in such a pair."""
        for batch in whole_blocks(batches):
            found = np.zeros(len(batch), bool)
            for i, j in close(batch):
                found[i] = found[j] = True
            yield batch.filter(pa.array(found))

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among such pairs."""
        for batch in whole_blocks(batches):
            node, codes = batch["node"].to_numpy(), batch["codes"]
            for i, j in close(batch):
                linked = [
                    (node[x], node[y])
                    for x, y in zip(i.tolist(), j.tolist(), strict=True)
                    if similar(*(np.frombuffer(codes[k].as_buffer(), np.uint16) for k in (x, y)), least)
                ]
                a, b = zip(*linked, strict=True) if linked else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # a leader has been aligned with its whole bucket, and texts that are all in one group need no more comparing
    others = shared.where("node <> leader").drop("leader")
    grouped = others.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    grouped = grouped.join(mixed.where("low <> high").select("bucket"), "bucket", "left_semi")
    dealt = deal(stage(grouped, "mixed-buckets"), "bucket", "node", nodes.drop("same"))
    by_block = lambda rows: rows.repartition("block").sortWithinPartitions("block")
    # few texts of a block have a partner, and only their words travel
    few = stage(by_block(dealt).mapInArrow(candidates, dealt.schema), "near-candidates")
    more = stage(by_block(few.join(texts, "node")).mapInArrow(apart, "a long, b long"), "near-copies")
    groups = components(first.toDF("a", "b").union(more))

    known = stage(nodes.select("same", "node").join(groups, "node", "left"), "text-groups")
    group = F.coalesce("component", "node", "doc_id")
    key = F.when((F.col("n_words") > 0) & F.col("doc_id").isNotNull(), F.col("same")).alias("same")
    return (
        read.select("doc_id", "n_words", key)
        .join(known, "same", "left")
        .select("doc_id", group.alias("group_id"), F.col("doc_id").eqNullSafe(group).alias("kept"), "n_words")
    )


def drop_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``, with all its columns."""
    gone = near_copies(docs, least).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
