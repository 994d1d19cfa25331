"""Landing raw CSV extracts as a bronze layer: every column text, null tokens to NULL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text tokens that mean "no value" in the extracts (besides an empty field).
NULL_TOKENS = ["NA", "NaN", "null"]


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A CSV with a header, every column as text, kept byte for byte except null tokens."""
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("multiLine", str(multiline).lower()).csv(path))
    return df.select(*[F.when(~F.col(f"`{c}`").isin(NULL_TOKENS), F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header and inferred column types."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def land_sources(spark: SparkSession, sources: dict, bronze_root: str) -> DataFrame:
    """Write each source CSV as gzip Parquet under `bronze_root/<table>` (whole-table overwrite).

    Missing files are skipped. Returns one row per landed source: table name, data rows read
    (repeats included) and header columns.
    """
    report = []
    for name, path in sources.items():
        if not _exists(spark, path):
            continue
        df = read_csv_text(spark, path)
        target = os.path.join(bronze_root, name)
        df.write.mode("overwrite").option("compression", "gzip").parquet(target)
        landed = spark.read.parquet(target)
        report.append(landed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")))
    if not report:
        return spark.createDataFrame([], "table_name string, rows long, columns int")
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out
