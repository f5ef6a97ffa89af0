"""The operators applied to the tables of a folder.

Each function takes a session and a folder of ``<table>.parquet`` and returns
a lazy result over whole tables. Vocabulary files are looked up in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import bpe, fingerprints, language, mixture, near_copies, tokens, toxicity, urls, vectors, whitening

#: Rules of a small web corpus: host, path prefix and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return tokens.line_tokens(_table(spark, folder, "documents"), rank_file("byte_bpe_50k.tiktoken"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies of each other but for a few words."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label that nearly coincide."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip(_table(spark, folder, "documents"), rank_file("byte_bpe_multi_50k.tiktoken"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mixture of the sources takes from each document."""
    return mixture.mixture_report(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_held_out(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_held_out(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and the next document."""
    return fingerprints.fingerprint_neighbours(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules for hosts and paths allow the URL of each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), rules)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the principal components of all, with unit variance."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
