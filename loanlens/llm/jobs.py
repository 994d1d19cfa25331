"""The operators of this package applied to the tables under one root folder.

Every job reads its whole table and returns one row per document, vector, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import (language_id, licenses, line_dedup, mixing, packing, phrases, quality, simhash, url_filter,
                          vector_dedup, vector_search, word_lattice)
from loanlens.operators.reuse import shared
from loanlens.sources.tables import read_table

SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
              "com/fr/": "allow", "com/de/": "block"}


def _remainder(divisor: int) -> F.Column:
    """Remainder of a checksum of the document id, which sets apart a test part of the documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def line_frequency_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that more than a hundredth of their source's documents share.

    Returns `doc_id`, `text` and `removed_chars` for every document.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", F.length("text").alias("chars"))
    return line_dedup.drop_boilerplate(docs).select(
        "doc_id", "text", (F.col("chars") - F.length("text")).alias("removed_chars"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash of its three-word shingles."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learned from.

    Returns `doc_id`, `held_out`, `score` (0 to 1) and `predicted` (1 from a score of 0.3).
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(_remainder(5) != 0)
    model = quality.train(docs, labels)
    return (docs.select("doc_id", (_remainder(5) == 0).alias("held_out"),
                        quality.quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from every document.

    Returns `doc_id`, `size`, `source_size`, `target` (of its source), `taken` and the `shards`
    that take it.
    """
    docs = shared(read_table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.plan_mixture(docs).select(
        "doc.doc_id", "doc.size", "source_size", "target", "taken", F.col("draws.shard").alias("shards"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens.

    `tokenizer_dir` holds `byte_bpe_50k.json`; it defaults to the environment's `TOKENIZER_DIR`.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector with an id divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of 0.98 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"), limit=0.98)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is never learned from.

    Returns `doc_id`, `held_out`, `lang_pred` and `score` (0 to 1).
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(_remainder(3) != 1))
    return (docs.select("doc_id", (_remainder(3) == 1).alias("held_out"),
                        language_id.identify(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the site rules or by rules mined from them."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), SITE_RULES)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all documents that speak of licensing, with the licence family they name."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language."""
    return phrases.collocations(read_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document by a model of pieces and words; a seventh is never learned from.

    `tokenizer_dir` holds `piece_bpe_32k.model`; it defaults to the environment's `TOKENIZER_DIR`.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = word_lattice.score_texts(read_table(spark, root, "documents"), _remainder(7) != 2, file)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
