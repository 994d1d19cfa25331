"""Access to the portfolio tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The four source extracts, as they land from upstream systems.
SOURCE_TABLES = ["loan_daily", "customer_attributes", "customer_financials", "customer_clickstream"]
# Scores written by deployed models, and the model registry.
SCORE_TABLES = ["loan_scores", "model_registry", "model_split_metrics"]


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root`: a `<name>.parquet` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst prunes columns and pushes filters into this scan."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole Parquet table (every partition of it) with the rows of `df`."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table written by `write_table`."""
    return spark.read.parquet(path)
