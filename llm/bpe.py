"""Byte-level BPE: texts to token ids and back.

A text is split into words by the vocabulary's pattern. The bytes of each
distinct word are merged pair by pair, always the pair whose union ranks
lowest and the leftmost of equals, until no pair is a token. A task merges a
word when it first meets it and remembers the result, so the work follows the
distinct words and the texts never move between tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tokens import SPLIT_PATTERN, read_ranks
from llm.words import slices

#: Words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 250_000


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    n = len(word)
    end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, i, stop = heapq.heappop(pairs)
        middle = end[i]
        if not middle or middle == n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i : end[stop]])) is not None:
                heapq.heappush(pairs, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(word[left:stop])) is not None:
            heapq.heappush(pairs, (rank, left, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i : end[i]]])
        i = end[i]
    return out


class MergedWords(dict):
    """Packed token ids by word, merged on first use."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = np.array(merge(word.encode(), self.ranks), np.int32).tobytes()
        return ids


_loaded: dict[str, tuple[MergedWords, pa.Array]] = {}


def _vocabulary(file_name: str) -> tuple[MergedWords, pa.Array]:
    """Merged words and the bytes of each id, for a rank file that was sent to the workers."""
    if file_name not in _loaded:
        with open(SparkFiles.get(file_name), "rb") as file:
            ranks = read_ranks(file.read())
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        _loaded[file_name] = MergedWords(ranks), pa.array(pieces, pa.large_binary())
    return _loaded[file_name]


def _with_column(batch: pa.RecordBatch, name: str, drop: str, values: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != drop]
    return pa.RecordBatch.from_arrays([*(batch[c] for c in kept), values], [*kept, name])


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``text`` by ``ids``, an array of token ids.

    ``rank_file`` is the vocabulary's path on the driver. All other columns
    stay; a column that is already called ``ids`` is replaced. A null text
    counts as empty and has no ids.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    file_name = rank_file.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN).findall
        merged, _ = _vocabulary(file_name)
        for batch in slices(batches, "text"):
            packed = [b"".join(map(merged.__getitem__, split(text or ""))) for text in batch["text"].to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in packed]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield _with_column(batch, "ids", "text", ids)

    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "ids"))
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "ids array<int>"])
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Replace ``ids`` by ``decoded``, the bytes of its tokens joined; null ids give no bytes.

    With ``keep_ids`` the ids stay, next to the bytes.
    """
    encoded.sparkSession.sparkContext.addFile(rank_file)
    file_name = rank_file.rsplit("/", 1)[-1]
    drop = "" if keep_ids else "ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = _vocabulary(file_name)
        for batch in slices(batches, "ids"):
            lists = batch["ids"]
            joined = pieces.take(lists.flatten())  # its data are the pieces one after the other
            _, ends, data = joined.buffers()
            ends = np.frombuffer(ends, np.int64)[: len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = pa.py_buffer(ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int64))
            texts = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, offsets, data or pa.py_buffer(b"")])
            yield _with_column(batch, "decoded", drop, texts.cast(pa.binary()))

    encoded = encoded.select(*(F.col(f"`{c}`") for c in encoded.columns if c != "decoded"))
    others = [f for f in encoded.schema.fields if f.name != drop]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "decoded binary"])
    return encoded.mapInArrow(run, schema)


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode texts, decode the ids, and digest both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    commas) and ``decoded_sha256``, which equals the digest of the text's own
    UTF-8 bytes where nothing was lost.
    """
    encoded = encode(docs.select("doc_id", "text"), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(encoded, rank_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
