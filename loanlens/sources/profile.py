"""Table profiles: schema, row counts and NULL counts in one scan per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: its Spark type, the table's rows and the column's NULLs.

    All counts come from a single aggregate (partial counts per task, one tiny merge), and the
    one-row result is unpivoted, so the profile costs one scan whatever the width.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"n{i}").alias("nulls")) for i, f in enumerate(fields)])
    return one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
                      F.inline(entries)).select("table_name", "column_name", "data_type", "rows",
                                                "nulls")


def profile_tables(tables: dict) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in tables.items()])


def table_check(df: DataFrame, required=(), sample_rows: int = 5):
    """Schema, row count, missing required columns and a few sample rows of one table."""
    missing = [c for c in required if c not in df.columns]
    return {"schema": df.schema.simpleString(), "rows": df.count(), "missing": missing,
            "sample": [r.asDict() for r in df.limit(sample_rows).collect()]}
