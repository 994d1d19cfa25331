"""Looking up values for many rows when a few keys hold a large share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_share(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, parts: int = 1_000_000) -> DataFrame:
    """Inner join of `rows` with `table`, which holds every key once.

    `weight` tells how many of the rows, at most or in proportion, have the key. Keys with more than
    one part in `parts` of the total weight are fewer than `parts`, so they are broadcast; the other
    rows are exchanged by key, and none of those keys is large. `rows` is computed twice.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    common = table.where(F.col(weight) > total / parts)
    rest = rows.join(F.broadcast(common.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(common), keys).unionByName(
        rest.join(table.where(F.col(weight) <= total / parts), keys))
