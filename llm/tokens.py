"""Tokens of the parts of documents, counted from one encoding of the whole.

Counting the tokens of each section by itself gives other totals than the
document has, since tokens reach across section borders. Here a document is
encoded once. The characters that each token covers are then joined, as
intervals, with those of its sections, and a token that crosses a border is
given to sections by a stated rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.words import slices

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: "first": the section of the token's first character; "most": the section with most of its
#: characters, the earliest of equals; "share": every section, by its part of the characters.
RULES = ("first", "most", "share")

#: Very long white space, but for its last character if a word follows, which that goes with. Python counts
#: four control characters as white space that the vocabulary's pattern does not.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}(?=[^\S\x1c-\x1f][\S\x1c-\x1f]|\Z)")

_encodings: dict[str, tiktoken.Encoding] = {}


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def encoding(file_name: str) -> tiktoken.Encoding:
    """The encoding of a rank file that was sent to the workers, built once per process."""
    if file_name not in _encodings:
        with open(SparkFiles.get(file_name), "rb") as file:
            ranks = read_ranks(file.read())
        _encodings[file_name] = tiktoken.Encoding(
            file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    return _encodings[file_name]


def encode_whole(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of any text. The encoder's pattern fails on very long white space, which is merged by itself."""
    ids, done = [], 0
    for found in LONG_SPACE.finditer(text):
        ids += bpe.encode_ordinary(text[done : found.start()])
        ids += bpe._encode_single_piece(found.group())
        done = found.end()
    return ids + bpe.encode_ordinary(text[done:])


def token_ends(text: str, token_bytes: np.ndarray) -> np.ndarray:
    """Code points of ``text`` up to the end of each token; a letter split among tokens counts for its first."""
    data = np.frombuffer(text.encode(), np.uint8)
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return letters[np.cumsum(token_bytes)]


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section.

    ``ends`` has the character after each token, ``borders`` the character
    after each section; the last of both is the text's length. A token that
    covers no whole letter goes to the section of the letter before its end.
    """
    starts = np.concatenate(([0], ends[:-1]))
    starts = np.where(starts == ends, np.maximum(ends - 1, 0), starts)
    first = np.searchsorted(borders, starts, side="right")
    last = np.searchsorted(borders, np.maximum(ends - 1, 0), side="right")
    counts = np.zeros(len(borders))
    crossing = (first != last) if rule != "first" else np.zeros(len(ends), bool)
    np.add.at(counts, first[~crossing], 1)
    for start, end, i, j in zip(*(x[crossing] for x in (starts, ends, first, last)), strict=True):
        parts = np.diff(np.clip(np.concatenate(([start], borders[i : j + 1])), start, end))
        if rule == "share":
            counts[i : j + 1] += parts / (end - start)
        else:
            counts[i + np.argmax(parts)] += 1
    return counts


def section_tokens(docs: DataFrame, section_chars: Column, rank_file: str, rule: str = "most") -> DataFrame:
    """Count the tokens of each document and of each of its sections.

    ``section_chars`` gives the sections of ``text`` as their lengths in code
    points, in order; what they leave over at the end is one more section, and
    a null is none. ``rank_file`` is the vocabulary's path on the driver.

    Returns ``doc_id``, ``n_tokens`` and ``section_tokens``, an array whose sum
    is ``n_tokens``. Null and empty texts have no tokens; their sections have 0.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    docs.sparkSession.sparkContext.addFile(rank_file)
    file_name = rank_file.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(file_name)
        sizes = np.zeros(bpe.n_vocab, np.int64)
        for token, rank in bpe._mergeable_ranks.items():
            sizes[rank] = len(token)
        for batch in slices(batches, "text"):
            totals, parts = [], []
            for text, lengths in zip(batch["text"].to_pylist(), batch["section_chars"].to_pylist(), strict=True):
                ids = np.asarray(encode_whole(bpe, text), np.int64)
                borders = np.cumsum(np.asarray(lengths or [], np.int64))
                if not len(borders) or borders[-1] < len(text):
                    borders = np.append(borders, len(text))
                totals.append(len(ids))
                parts.append(
                    attribute(token_ends(text, sizes[ids]), borders, rule) if len(ids) else np.zeros(len(borders))
                )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(parts, pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "section_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), section_chars.cast("array<int>").alias("section_chars")
    ).mapInArrow(count, f"doc_id {kind}, n_tokens long, section_tokens array<double>")


def line_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokens of each document and of each of its lines, a line feed belonging to the line it ends."""
    lines = F.split(F.coalesce("text", F.lit("")), "(?<=\n)", -1)
    return section_tokens(docs, F.transform(lines, F.length), rank_file)
