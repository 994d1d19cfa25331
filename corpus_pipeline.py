"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame; its result is written as Parquet and
read again as the next stage's `docs`. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import line_dedup, mixing, packing, quality, simhash
from loanlens.operators.reuse import shared
from loanlens.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """`n_chars` after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a quality score below 0.3; a NULL or empty text is scored like any other."""
    model = quality.train(docs, read_table(spark, root, "labels"))
    rows = docs.select(F.struct("*").alias("doc"), quality.quality_score(model, F.col("text")).alias("score"))
    return rows.where("score >= 0.3").select("doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that more than a hundredth of a source's documents share; every document stays."""
    return _with_length(line_dedup.drop_boilerplate(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that sources reach their target weights; some appear twice."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024; one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the `documents` table under `root`."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = shared(stage(spark, docs, root))
    return docs
