"""Restartable monthly catch-up of the silver ledger and the label store.

All pending months are computed in one pass and written to a new folder, `run=<id>`, of each table.
Only then are the months entered in the completion marker, which names their run. Readers find a
month through the marker, so it appears in both tables at once or not at all; what an interrupted
run left behind is never read, and the next run computes its months again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanlens.functions.dates import as_date
from loanlens.operators import ledger as L
from loanlens.operators import silver as S
from loanlens.sources import snapshots as SN

MARKER_SCHEMA = "snapshot_date date, run string"


def markers(spark: SparkSession, out_root: str) -> DataFrame:
    """Complete months with the run that wrote them, one row per month."""
    path = os.path.join(out_root, "_complete")
    if not SN.path_exists(spark, path):
        return spark.createDataFrame([], MARKER_SCHEMA)
    return spark.read.schema(MARKER_SCHEMA).parquet(path).groupBy("snapshot_date").agg(F.max("run").alias("run"))


def completed_months(spark: SparkSession, out_root: str) -> set:
    """Months marked complete."""
    return {r.snapshot_date for r in markers(spark, out_root).collect()}


def published(spark: SparkSession, out_root: str, table: str, schema: StructType) -> DataFrame:
    """Rows of all complete months of a table with the columns of `schema`."""
    rows = SN.read_history(spark, os.path.join(out_root, table), StructType([*schema, StructField("run", StringType())]))
    return rows.join(F.broadcast(markers(spark, out_root)), ["snapshot_date", "run"]).drop("run")  # one row per month


def monthly_catch_up(spark: SparkSession, ledger: DataFrame, out_root: str, months: list) -> DataFrame:
    """Write silver-ledger and label partitions for every month not yet complete.

    Returns per month the rows of its silver partition, its labels and its defaults.
    """
    months = sorted(as_date(m) for m in months)
    done = completed_months(spark, out_root)
    pending = [m for m in months if m not in done]
    tables = {"silver_ledger": S.silver_ledger(ledger, pending),
              "label_store": L.matured_labels(ledger).filter(F.col("snapshot_date").isin(pending))}
    if pending:
        run = f"r{uuid.uuid4().hex}"
        for table, rows in tables.items():
            rows.write.partitionBy("snapshot_date").parquet(os.path.join(out_root, table, f"run={run}"))
        spark.createDataFrame([(m, run) for m in pending], MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(out_root, "_complete"))
    return month_report(spark, out_root, months, {table: rows.schema for table, rows in tables.items()})


def month_report(spark: SparkSession, out_root: str, months: list, schemas: dict[str, StructType]) -> DataFrame:
    """Rows per month of the published silver ledger and label store."""
    out = spark.createDataFrame([(m,) for m in months], "snapshot_date date")
    counts = {"silver_ledger": [F.count(F.lit(1)).alias("ledger_rows")],
              "label_store": [F.count(F.lit(1)).alias("label_rows"), F.count_if(F.col("label") == 1).alias("defaults")]}
    for table, aggregates in counts.items():
        rows = published(spark, out_root, table, schemas[table])
        out = out.join(rows.groupBy("snapshot_date").agg(*aggregates), "snapshot_date", "left")
    return out.fillna(0)
