"""Metric and decision records as JSON documents, one folder per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def write_records(records: DataFrame, table_root: str, column: str = "snapshot_date") -> None:
    """Write records as JSON documents in one job, one folder per snapshot.

    Dynamic partition overwrite replaces exactly the snapshots present in `records`; use
    `write_snapshot` to replace a snapshot whose new output may be empty.
    """
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).json(table_root))


def read_records(spark: SparkSession, table_root: str, schema: StructType,
                 column: str = "snapshot_date") -> DataFrame:
    """All documents with their source file name; dates parsed by the schema; by snapshot."""
    df = spark.read.schema(schema).json(table_root)
    return df.withColumn("source_file", F.col("_metadata.file_name")).orderBy(column)
