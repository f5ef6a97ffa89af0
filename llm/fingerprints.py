"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` holds, for one text, the hash of every prefix: the sum of
``code[i] * BASE ** i`` modulo a prime. Two subtractions then give the hash
of any span, so spans of any length compare in constant time, and a binary
search finds the longest common extension of two positions.

A fingerprint keeps few of these values: the hash of the whole text, and
short hashes of prefixes and suffixes whose lengths grow geometrically. Equal
texts have equal fingerprints. ``likeness`` searches two fingerprints for the
longest prefix and suffix in common and returns their part of the longer text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import slices

PRIME = (1 << 31) - 1
BASES = (911382323, 972663749)
#: Growth of the prefix lengths that a fingerprint keeps.
STEP = 2**0.25

_tables = np.ones((2, 2, 1), np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """``BASES[k] ** i`` and ``BASES[k] ** -i`` modulo ``PRIME`` for i below ``n``; doubled when too short."""
    global _tables
    while (size := _tables.shape[2]) < n:
        factors = np.array([[[pow(b, sign * size, PRIME)] for b in BASES] for sign in (1, -1)], np.uint64)
        _tables = np.concatenate((_tables, _tables * factors % PRIME), axis=2)
    return _tables[:, :, :n]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PrefixHashes:
    """Hashes of all prefixes of a text, modulo ``PRIME`` for each of ``BASES``."""

    def __init__(self, text: str) -> None:
        codes = code_points(text).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums = np.zeros((2, self.n + 1), np.uint64)
        # terms stay below 2 ** 31, so their running sum fits 64 bits for any text
        np.cumsum(codes * _power_tables(self.n)[0] % PRIME, axis=1, out=self.sums[:, 1:])
        self.sums %= PRIME

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans text[start:end], wherever they begin."""
        gap = (self.sums[:, end] + np.uint64(PRIME) - self.sums[:, start]) % PRIME
        return gap * _power_tables(self.n + 1)[1][:, start] % PRIME


def same_span(a: PrefixHashes, i: int, b: PrefixHashes, j: int, length: int) -> bool:
    """Whether a[i:i + length] equals b[j:j + length]; spans past an end differ."""
    if i + length > a.n or j + length > b.n:
        return False
    return bool((a.span(i, i + length) == b.span(j, j + length)).all())


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest run that starts at both a[i] and b[j]."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if same_span(a, i, b, j, middle) else (low, middle - 1)
    return low


def _marks(n: int) -> np.ndarray:
    """Growing lengths from 4 up to ``n``, the same for all texts."""
    count = int(np.log(max(n, 4) / 4) / np.log(STEP)) + 2
    marks = np.unique((4 * STEP ** np.arange(count)).astype(np.int64))
    return marks[marks <= n]


def fingerprint(text: str | None) -> str:
    """Length, hash, prefix marks and suffix marks of a text, as hexadecimal text; null counts as empty."""
    hashes = PrefixHashes(text or "")
    n, marks = hashes.n, _marks(hashes.n)
    whole = hashes.sums[:, n]
    heads = hashes.sums[:, marks]
    tails = hashes.span(n - marks, np.full(len(marks), n))
    short = lambda x: ((x[0] ^ (x[1] << np.uint64(7))) & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()
    return f"{n:x}.{int(whole[0]):08x}{int(whole[1]):08x}.{short(heads)}.{short(tails)}"


def _common(a: str, b: str, n: int, m: int) -> float:
    """Length in common by marks: up to the last equal mark, and halfway to the next."""
    low, high = 0, min(len(a), len(b)) // 4
    while low < high:
        middle = (low + high + 1) // 2
        # marks of longer prefixes differ once one differs
        if a[4 * middle - 4 : 4 * middle] == b[4 * middle - 4 : 4 * middle]:
            low = middle
        else:
            high = middle - 1
    marks = _marks(max(n, m))
    if not low:
        return 0.0
    following = marks[low] if low < len(marks) else max(n, m)
    return float(marks[low - 1] + min(following, n, m)) / 2


def likeness(a: str, b: str) -> float:
    """From 0 to 1: the part of the longer text that a common beginning and end make up."""
    if a == b:
        return 1.0
    (n, whole_a, head_a, tail_a), (m, whole_b, head_b, tail_b) = a.split("."), b.split(".")
    n, m = int(n, 16), int(m, 16)
    if not n or not m:
        return 0.0
    shared = _common(head_a, head_b, n, m) + _common(tail_a, tail_b, n, m)
    return min(shared, min(n, m)) / max(n, m)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row but the ends of ranges, the edited text and both likenesses; rows come in order."""
    before = None  # the row that still waits for the next one: part, id, text, fingerprint
    for batch in slices(batches, "text"):
        out: dict[str, list] = {name: [] for name in RESULT}
        rows = zip(*(batch[name].to_pylist() for name in ("part", "end", "doc_id", "text")), strict=True)
        for part, end, doc_id, text in rows:
            if before is None and end:
                continue
            mark = fingerprint(text)
            if before is not None:
                own, own_text, own_mark = before
                half = len(own_text) // 2
                edited = own_text[: len(own_text) - half] + text[:half]
                edited_mark = fingerprint(edited)
                digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                near = likeness(own_mark, edited_mark), likeness(own_mark, mark)
                for name, value in zip(RESULT, (own, len(own_text), digest, own_mark, edited_mark, *near), strict=True):
                    out[name].append(value)
            before = None if end else (doc_id, text, mark)
        yield pa.RecordBatch.from_pydict(out, pa.schema([*RESULT.items()]))


RESULT = {
    "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a version of it edited by half; compare it with that and with the next text.

    The edited text has its last floor(n / 2) code points replaced by the
    first as many, or all, of the next document in ascending ``doc_id``; the
    first document follows the last. Null texts count as empty. Rows with the
    same ``doc_id`` follow each other by text; a null ``doc_id`` comes first.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Texts move
    once, into as many ranges of ids as the session has shuffle partitions;
    each range ends with a copy of the row that begins the next.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("at", F.col("doc_id").cast("double"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("at", [k / parts for k in range(1, parts)], 0.1 / parts)
    ranges = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *cuts}), math.inf], inputCol="at", outputCol="range", handleInvalid="keep"
    )
    placed = ranges.transform(docs).withColumn(
        "part", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range")).cast("int")
    )
    firsts = sorted(tuple(r) for r in placed.groupBy("part").agg(F.min("doc_id")).collect())
    ends = spark.createDataFrame(
        [(first, part) for (_, first), (part, _) in zip(firsts, firsts[-1:] + firsts[:-1], strict=True)],
        "first long, ends int",
    )
    places = F.array(
        F.struct("part", F.lit(False).alias("end")), F.struct(F.col("ends").alias("part"), F.lit(True).alias("end"))
    )
    return (
        placed.join(F.broadcast(ends), F.col("doc_id").eqNullSafe(F.col("first")), "left")
        .select("doc_id", "text", F.inline(F.filter(places, lambda p: p["part"].isNotNull())))
        .repartition(parts, "part")
        .sortWithinPartitions("part", "end", "doc_id", "text")
        .mapInArrow(
            _compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )
