"""Removing boilerplate lines by their frequency within a site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.reuse import shared


def _line_key(line):
    """Hash of a line without the white space around it, such as the `\\r` of a Windows line end."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def boilerplate_lines(docs: DataFrame, ratio: float, min_pages: int, host: str) -> DataFrame:
    """Lines (as `host`, `line` hash) that stand on more than `ratio` of a host's pages.

    Pages with the same text count once, so copies of one page do not make its lines boilerplate.
    """
    pages = docs.select(F.col(host).alias("host"), F.xxhash64("text").alias("page"),
                        F.transform(F.array_distinct(F.split("text", "\n")), _line_key).alias("lines"))
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("total"))
    counts = (pages.select("host", "page", F.explode("lines").alias("line"))
              .where(F.col("line") != F.xxhash64(F.lit("")))
              .groupBy("host", "line").agg(F.count_distinct("page").alias("pages"))
              .where(F.col("pages") >= min_pages))
    return (counts.join(totals.withColumnRenamed("host", "site"), F.col("host").eqNullSafe(F.col("site")))
            .where(F.col("pages") > ratio * F.col("total")).select("host", "line"))


def drop_boilerplate(docs: DataFrame, ratio: float = 0.01, min_pages: int = 3, host: str = "source") -> DataFrame:
    """`docs` with its boilerplate lines taken out of `text`, all other columns and rows unchanged.

    A line is boilerplate of its host when more than `ratio` of the host's distinct pages, and at
    least `min_pages`, contain it; white space around a line does not matter and empty lines always
    stay. A site often has several headers and footers, each on a few per cent of its pages, so the
    default ratio is low. Pages with a NULL `host` are a host of their own. NULL texts stay NULL, and a text of
    boilerplate only becomes empty. Rows that share `doc_id` and host lose the same lines.

    Only line hashes are exchanged between tasks; a text moves once, to meet the lines it loses.
    """
    common = shared(boilerplate_lines(docs, ratio, min_pages, host))
    lines = docs.select("doc_id", F.col(host).alias("site"),
                        F.explode(F.transform(F.array_distinct(F.split("text", "\n")), _line_key)).alias("key"))
    lost = (lines.join(common, (F.col("line") == F.col("key")) & F.col("host").eqNullSafe(F.col("site")))
            .groupBy("doc_id", "site").agg(F.collect_set("line").alias("lost")))
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(lost, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
                        & F.col(f"doc.{host}").eqNullSafe(F.col("site")), "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("lost", _line_key(line)))
    text = F.when(F.col("lost").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
