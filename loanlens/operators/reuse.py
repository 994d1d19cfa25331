"""Materialising an intermediate result that several aggregates read.

When one DataFrame feeds several aggregates, each branch prunes different columns, so Spark
cannot reuse the shuffles below it and recomputes the whole lineage per branch. `shared`
writes the rows once, as Parquet, to a new folder under the session's checkpoint folder
(reliable shared storage, so a lost executor does not force a recomputation) and returns a
DataFrame reading them back. The folders are removed when the Python process ends.
"""

from __future__ import annotations

import atexit
import contextlib
import os
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_written: list[tuple[SparkSession, str]] = []


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use `spark.checkpoint.dir`; where it is unset, a folder in the warehouse of a local session.

    On a cluster the warehouse may be a folder of one machine, so there the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not (spark.conf.get("spark.checkpoint.dir", None) or sc.master.startswith("local")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                            or os.path.join(warehouse, "loanlens-checkpoints"))


def shared(df: DataFrame) -> DataFrame:
    """Materialise `df` once so later branches read it instead of recomputing its lineage."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    base = spark.sparkContext.getCheckpointDir()
    path = os.path.join(base, "loanlens-shared", uuid.uuid4().hex)
    _written.append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def _remove_written() -> None:
    """Delete the folders that `shared` made in this process."""
    for spark, path in _written:
        with contextlib.suppress(Py4JError, OSError):
            jvm = spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
