"""Prepare a corpus for training: filter, deduplicate, mix and encode ``documents``.

    toxicity      drop documents that are scored as toxic
    near copies   keep one document of each group of near copies
    passages      take out passages that an earlier document has too
    mixture       repeat or drop documents so that sources meet their weights
    encoding      turn texts into token ids, checked by decoding them

Each stage is a function of the session, the documents that the stage before
left, and the folder with the source tables. ``run`` writes the result of each
stage to the shared checkpoint folder and reads it back for the next, so an
executor that is lost costs one stage at most. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import bpe, mixture, near_copies, passages, toxicity
from llm.queries import rank_file
from llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are scored below 0.5 by a model of ``labels``; labels outside ``docs`` are not used.

    Each row is scored by itself, whatever its ``doc_id``; null texts count as empty, which are clean.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "text")
    return toxicity.score(rows, model).where("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies.

    Documents without words or ``doc_id`` stay. Rows that share a ``doc_id`` stay or go together.
    """
    return near_copies.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of texts; ``n_chars`` follows, and a document left empty stays as it is.

    Null texts and rows without a ``doc_id`` stay unchanged; other columns are kept.
    """
    return passages.cut_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mixture takes it; copies are equal rows.

    Rows with a null or repeated ``doc_id`` are documents like others. Null
    sources are one source. Documents without words stay once.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    sized = docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"), row)
    mixed = mixture.mix(sized, carried="document")
    return mixed.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; null texts have none and decode to nothing.

    The ids are written before they are decoded. A task that did both at once
    would need two Python workers, each with a vocabulary and batches of its own.
    """
    ranks = rank_file("byte_bpe_multi_50k.tiktoken")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    kept = docs.select("doc_id", "lang", "source", "text", digest.alias("digest"))
    encoded = stage(bpe.encode(kept, ranks), "token-ids")
    decoded = bpe.decode(encoded, ranks, keep_ids=True)
    return decoded.select(
        "doc_id", "lang", "source", F.col("ids").alias("token_ids"), (F.sha2("decoded", 256) == F.col("digest")).alias("decodes")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
