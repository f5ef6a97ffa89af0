"""Mix sources to target weights by entropy balancing.

A mixture takes more of some sources and less of others. ``source_targets``
says how many words each source should give. ``mix`` finds, for every
document, the rate at which it is taken, and turns rates into whole copies.

Rates stay as close to 1 as the targets allow: they minimise the relative
entropy to taking every document once, subject to the word total of each
source and to a limit per document. The solution tilts rates exponentially,
``min(limit, exp(tilt * size))`` with one tilt per source, and the tilts
solve a convex dual by Newton's method. Each step sums over the corpus in
Spark; the driver holds one row per source. Sources are named collections,
so their number does not grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.staging import stage

#: Documents rounded together; a source with more is split.
ROUNDED_TOGETHER = 1000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: pd.DataFrame, weights: tuple[float, ...], share: float, limit: float) -> pd.DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size``. Sources, in code point order and
    null last, have ``weights``, repeating. Together they give ``share`` times
    all words. None gives over ``limit`` times its own; what it cannot give is
    shared among the others by weight. Adds ``target``.
    """
    order = sorted(range(len(sizes)), key=lambda i: (sizes.source.iloc[i] is None, sizes.source.iloc[i] or ""))
    sizes = sizes.iloc[order].reset_index(drop=True)
    weight = np.resize(np.asarray(weights, float), len(sizes))
    most = limit * sizes["size"].to_numpy(float)
    target, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = min(share * float(sizes["size"].sum()), most.sum())
    while free.any():
        given = left * weight / weight[free].sum()
        full = free & (given >= most)
        if not full.any():
            target[free] = given[free]
            break
        target[full] = most[full]
        left -= most[full].sum()
        free &= ~full
    return sizes.assign(target=target)


def _tilts(counts: DataFrame, sources: pd.DataFrame, limit: float, tolerance: float, steps: int) -> pd.DataFrame:
    """Solve for the tilt of each source by Newton steps kept inside a shrinking bracket."""
    spark = counts.sparkSession
    target, size = sources.target.to_numpy(), sources["size"].to_numpy(float)
    scale = np.maximum(sources.longest.to_numpy(float), 1)
    always, never = target >= limit * size * (1 - 1e-12), target <= 0
    tilt = np.zeros(len(sources))
    low, high = np.full(len(sources), -np.inf), np.full(len(sources), np.inf)
    free = ~always & ~never
    for _ in range(steps):
        if not free.any():
            break
        at = spark.createDataFrame(
            [(int(k), float(t / s)) for k, t, s in zip(sources.source_no, tilt, scale, strict=True)],
            "source_no int, tilt double",
        )
        rate = F.least(F.lit(limit), F.exp(F.col("tilt") * F.col("size")))
        words = F.col("n") * F.col("size") * rate
        sums = (
            counts.join(at, "source_no")
            .groupBy("source_no")
            .agg(F.sum(words).alias("taken"), F.sum(F.when(rate < limit, words * F.col("size"))).alias("slope"))
            .toPandas()
            .set_index("source_no")
            .reindex(sources.source_no)
            .fillna(0.0)
        )
        gap = sums.taken.to_numpy(float) - target
        free &= np.abs(gap) > tolerance * np.maximum(target, 1)
        low, high = np.where(gap < 0, tilt, low), np.where(gap > 0, tilt, high)
        slope = sums.slope.to_numpy(float) / scale
        step = tilt - np.divide(gap, slope, out=np.full(len(gap), np.nan), where=slope > 0)
        # outside the bracket, halve it, or double the reach while one side is open
        middle = np.where(
            np.isfinite(low) & np.isfinite(high), (low + high) / 2, np.where(gap < 0, 2 * np.abs(tilt) + 1, -2 * np.abs(tilt) - 1)
        )
        tilt = np.where(free, np.where((step > low) & (step < high), step, middle), tilt)
    tilt = tilt / scale
    tilt[always], tilt[never] = np.inf, -np.inf
    return sources.assign(tilt=tilt)


def mix(
    sized: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    limit: float = 2,
    tolerance: float = 1e-6,
    steps: int = 60,
    carried: str | None = None,
) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words, not null); a null
    source is a source of its own. Returns one row per input row: ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` (of its source), ``rate``
    and ``copies``. A document has at most ``limit`` copies, a whole number.
    Empty documents have one copy, as they add no words. Reruns agree. A column
    named by ``carried``, say the whole document, stays with its row.

    Rates become copies by carrying the words still owed from the longer to
    the shorter documents, in groups of about ``ROUNDED_TOGETHER``, so each
    group ends within half of its shortest document of what it owes.
    """
    extra = [carried] if carried else []
    sized = sized.select("doc_id", "source", "size", *extra)
    known = sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.max("size").alias("longest"), F.count("*").alias("docs")
    )
    sources = source_targets(
        pd.DataFrame([r.asDict() for r in known.collect()], columns=["source", "size", "longest", "docs"], dtype=object)
        .astype({"size": "int64", "longest": "int64", "docs": "int64"}),
        weights, share, limit,
    )
    sources["source_no"] = range(len(sources))
    names = sized.sparkSession.createDataFrame(
        [(r.source, r.source_no, int(r.size_), float(r.target), int(1 + r.docs // ROUNDED_TOGETHER))
         for r in sources.rename(columns={"size": "size_"}).itertuples()],
        "source string, source_no int, source_size long, target double, parts int",
    )
    numbered = sized.alias("d").join(F.broadcast(names.alias("s")), F.col("d.source").eqNullSafe(F.col("s.source")))
    numbered = numbered.select("d.*", "source_no", "source_size", "target", "parts")
    counts = stage(numbered.groupBy("source_no", "size").agg(F.count("*").alias("n")), "size-counts")
    solved = _tilts(counts, sources, limit, tolerance, steps)
    tilts = {int(r.source_no): float(r.tilt) for r in solved.itertuples()}

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, owed = None, 0.0
        for batch in batches:
            size = batch["size"].to_numpy(zero_copy_only=False).astype(float)
            source, part = batch["source_no"].to_numpy(), batch["part"].to_numpy()
            with np.errstate(over="ignore", invalid="ignore"):
                rate = np.minimum(limit, np.exp(np.array([tilts[s] for s in source.tolist()]) * size))
            rate[size == 0] = 1
            taken = np.floor(rate)
            for i, key in enumerate(zip(source.tolist(), part.tolist(), strict=True)):
                if key != group:
                    group, owed = key, 0.0
                owed += (rate[i] - taken[i]) * size[i]
                if taken[i] < rate[i] and owed >= size[i] / 2:
                    taken[i] += 1
                    owed -= size[i]
            kept = batch.select(["doc_id", "source", "size", "source_size", "target", *extra])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(rate), pa.array(taken.astype(np.int32))], [*kept.schema.names, "rate", "copies"]
            )

    order = F.xxhash64("doc_id", *extra)
    kind = sized.schema["doc_id"].dataType.simpleString()
    also = "".join(f"{name} {sized.schema[name].dataType.simpleString()}, " for name in extra)
    return (
        numbered.withColumn("part", F.pmod(order, F.col("parts")).cast("int"))
        .withColumn("order", order)
        .repartition("source_no", "part")
        .sortWithinPartitions("source_no", "part", F.desc("size"), "order", "doc_id")
        .mapInArrow(
            copies,
            f"doc_id {kind}, source string, size long, source_size long, target double, {also}rate double, copies int",
        )
    )


def mixture_report(docs: DataFrame) -> DataFrame:
    """Words that the default mixture takes from each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``size``, ``source_size``, ``target``, ``taken`` (words, repeats counted),
    ``rate`` and ``copies``.
    """
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies"
    )
