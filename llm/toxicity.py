"""Score texts for toxicity with boosted trees over a few dense features.

The features are rates per word: insults from a lexicon, insults near a word
that addresses the reader, capitals, punctuation, and letters hidden behind
digits or signs. The lexicon joins common insults with word beginnings that
labelled texts show to be toxic, so that it also covers languages and
inflections that nobody listed. Isotonic regression turns the trees' margin
into a probability.

Features are Spark expressions and the models are MLlib's, so every step runs
on the executors and scoring adds no shuffle.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.language import held_out
from llm.staging import stage

#: Common insults, English first.
INSULTS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
    "imbécile", "connard", "idiota", "imbécil", "gilipollas", "dummkopf", "arschloch", "vollidiot",
)
#: Words that address the reader.
ADDRESSED = ("you", "your", "you're", "tu", "toi", "vous", "te", "usted", "du", "dich", "dir", "ihr")
FEATURES = ("insults", "any_insult", "aimed", "capitals", "punctuation", "hidden", "length")


class Model(NamedTuple):
    stems: tuple[str, ...]
    trees: GBTClassificationModel | None
    bounds: tuple[float, ...]  # margins between which the probability is interpolated
    chances: tuple[float, ...]


def learn_stems(labelled: DataFrame, most: int = 60, least_docs: int = 8, odds: float = 20.0) -> tuple[str, ...]:
    """Word beginnings of 4 to 6 letters that toxic texts have ``odds`` times as often as others.

    At most ``most`` are kept, those in most toxic texts first; a beginning
    that a shorter one covers is left out.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    stems = F.array_distinct(
        F.flatten(F.transform(words, lambda w: F.array(*(F.substring(w, 1, n) for n in (4, 5, 6)))))
    )
    size = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return ()
    found = (
        labelled.select("toxic", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("docs"))
        .where(F.col("bad") >= least_docs)
        .where(F.col("bad") / size[1] > odds * (F.col("docs") - F.col("bad") + 0.5) / size[0])
        .orderBy(F.desc("bad"), F.length("stem"), "stem")
        .limit(20 * most)
        .collect()
    )
    kept: list[str] = []
    for row in found:
        if not any(row.stem.startswith(k) for k in kept) and len(kept) < most:
            kept = [k for k in kept if not k.startswith(row.stem)] + [row.stem]
    return tuple(sorted(kept))


def features(docs: DataFrame, stems: tuple[str, ...]) -> DataFrame:
    """Add the columns of ``FEATURES`` as one vector ``features`` and drop ``text``; null texts count as empty."""
    bad = "|".join(sorted({re.escape(s) for s in (*INSULTS, *stems)}))
    addressed = "|".join(ADDRESSED)
    insult = rf"(?<!\p{{L}})(?:{bad})"
    gap = r"(?:[^\p{L}]+\p{L}+){0,4}?[^\p{L}]+"
    aimed = rf"(?<!\p{{L}})(?:(?:{addressed}){gap}(?:{bad})|(?:{bad})\p{{L}}*{gap}(?:{addressed})(?!\p{{L}}))"
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    count = lambda what, pattern: F.regexp_count(what, F.lit(pattern)).cast("double")
    words = F.greatest(count(text, r"\S+"), F.lit(1.0))
    insults = count(lower, insult)
    values = {
        "insults": insults / words,
        "any_insult": F.least(insults, F.lit(8.0)),
        # most texts have no insult to look around
        "aimed": F.when(insults > 0, count(lower, aimed) / words).otherwise(0.0),
        "capitals": count(text, r"\p{Lu}") / F.greatest(F.length(text), F.lit(1)),
        "punctuation": count(text, r"[!?*#$%&@]") / words,
        "hidden": count(text, r"\p{L}[0-9@$*]+\p{L}") / words,
        "length": F.log1p(words),
    }
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (*FEATURES, "text", "features")), *(
        value.alias(name) for name, value in values.items()
    ))
    return VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(docs).drop(*FEATURES)


def margin(scored: DataFrame) -> Column:
    return vector_to_array("rawPrediction")[1]


def fit(labelled: DataFrame, most_rows: int = 60_000, trees: int = 12, depth: int = 4) -> Model:
    """Learn from ``text`` and ``toxic`` (0 or 1); other rows are left out.

    At most about ``most_rows`` texts are used, chosen by their hash. Half of
    them give the lexicon, three eighths the trees and the rest the
    calibration, so no step sees its own answers. With labels of one kind
    only, every score is their share.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int")).where("text is not null and toxic in (0, 1)")
    order = F.xxhash64("text")
    part = min(1.0, most_rows / max(labelled.count(), 1))
    rows = labelled.where(F.pmod(order, F.lit(1_000_003)) < part * 1_000_003)
    rows = stage(rows.withColumn("fold", F.pmod(F.shiftrightunsigned(order, 24), F.lit(8))), "labelled")
    stems = learn_stems(rows.where("fold < 4"))
    train = features(rows.where("fold >= 4"), stems)
    train = stage(train, "features").coalesce(4).cache()
    kinds = {r.toxic for r in train.where("fold < 7").select("toxic").distinct().collect()}
    if len(kinds) < 2:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        return Model(stems, None, (0.0,), (share,))
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5, maxBins=64)
    model = model.fit(train.where("fold < 7"))
    scored = model.transform(train.where("fold = 7"))
    scored = scored.select(margin(scored).alias("margin"), F.col("toxic").cast("double").alias("label"))
    if scored.isEmpty():
        return Model(stems, model, (-1.0, 1.0), (0.0, 1.0))
    curve = IsotonicRegression(featuresCol="margin").fit(scored)
    train.unpersist()
    return Model(stems, model, tuple(curve.boundaries.toArray()), tuple(curve.predictions.toArray()))


def calibrated(margins: Column, bounds: tuple[float, ...], chances: tuple[float, ...]) -> Column:
    """The calibration curve at ``margins``: straight between its bounds, level outside them."""
    curve = F.lit(float(chances[0]))
    for x, y, after, top in zip(bounds, chances, bounds[1:], chances[1:], strict=False):
        slope = (top - y) / (after - x) if after > x else 0.0
        curve = F.when(margins >= x, y + (F.least(margins, F.lit(after)) - x) * slope).otherwise(curve)
    return curve


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, the chance of being toxic) and ``predicted`` (1 from 0.5), and drop ``text``."""
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "features")]
    if model.trees is None:
        scored = docs.select(*kept, F.lit(float(model.chances[0])).alias("score"))
    else:
        scored = model.trees.transform(features(docs, model.stems))
        scored = scored.withColumn("margin", margin(scored))
        scored = scored.select(*kept, calibrated(F.col("margin"), model.bounds, model.chances).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int = 60_000) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents, of at most about ``most_rows`` labels, chosen by their ids.

    The chosen labels are few enough to be sent to all tasks, so texts stay where they are.
    """
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").dropDuplicates()
    part = min(1.0, most_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels of four fifths of the documents and score all documents.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    out = F.coalesce(held_out(5, 0), F.lit(False))
    model = fit(labelled_texts(docs, labels.where(~out)))
    return score(docs.select("doc_id", out.alias("held_out"), "text"), model)
