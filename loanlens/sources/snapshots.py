"""Snapshot-partitioned tables: replace one snapshot, read one or all up to a cut-off.

Every table is a folder with one `<partition column>=<value>` sub-folder per snapshot.
Replacing a snapshot overwrites exactly that sub-folder, so re-running a month is idempotent
and leaves other months alone, even when the new output is empty (a dynamic partition
overwrite would keep stale rows in that case).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def partition_path(table_root: str, column: str, value) -> str:
    return os.path.join(table_root, f"{column}={value}")


def write_snapshot(df: DataFrame, table_root: str, value, column: str = "snapshot_date",
                   fmt: str = "parquet", **options) -> str:
    """Replace partition `column=value` of the table at `table_root` by the rows of `df`."""
    path = partition_path(table_root, column, value)
    body = df.drop(column) if column in df.columns else df
    writer = body.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def write_csv_snapshot(df: DataFrame, table_root: str, value, column: str = "snapshot_date") -> str:
    """Replace one snapshot of a CSV table, with a header line."""
    return write_snapshot(df, table_root, value, column, fmt="csv", header="true")


def read_snapshot(spark: SparkSession, table_root: str, value, schema: StructType,
                  column: str = "snapshot_date", fmt: str = "parquet") -> DataFrame:
    """One snapshot of a partitioned table; the filter prunes to a single folder."""
    return read_history(spark, table_root, schema, column, fmt).filter(
        F.col(column) == F.lit(value).cast(schema[column].dataType))


def read_history(spark: SparkSession, table_root: str, schema: StructType,
                 column: str = "snapshot_date", fmt: str = "parquet", upto=None) -> DataFrame:
    """All snapshots (optionally those on or before `upto`) in one scan, columns by name.

    The explicit schema keeps the result well-typed when no snapshot exists yet.
    """
    reader = spark.read.schema(schema).format(fmt).option("mergeSchema", "true")
    if fmt == "csv":
        reader = reader.option("header", "true")
    if not path_exists(spark, table_root):
        return spark.createDataFrame([], schema)
    df = reader.load(table_root)
    if upto is not None:
        df = df.filter(F.col(column) <= F.lit(upto).cast(schema[column].dataType))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_quarantine(rejected: DataFrame, store_root: str, table: str, run_date,
                     rule_col: str = "rule") -> str:
    """Store rejected rows under table, run date and rule; re-running replaces that run only.

    The run's folder is overwritten as a whole (rows partitioned by rule inside it), so a
    re-run never duplicates quarantined rows, even when the new run rejects nothing.
    """
    path = os.path.join(store_root, f"table={table}", f"run_date={run_date}")
    rejected.write.mode("overwrite").partitionBy(rule_col).parquet(path)
    return path


def quarantine_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected rows per table, run date and rule."""
    if not path_exists(spark, store_root):
        return spark.createDataFrame([], "table string, run_date date, rule string, rows long")
    q = spark.read.parquet(store_root)
    return q.groupBy("table", "run_date", "rule").agg(F.count(F.lit(1)).alias("rows"))
