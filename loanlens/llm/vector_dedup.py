"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Every vector is projected on many random lines. On each line the vectors are sorted, and a window
around a vector holds those that collide with it there. Vectors with a cosine above the limit
collide on most lines; pairs with fewer collisions than nearly all such pairs have are set aside,
and the cosine of the others is computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.graph import connected_components
from loanlens.llm.vectors import matrix, usable
from loanlens.operators.reuse import shared

LINES = 24
# Half a window, in standard deviations of the gap between the projections of a pair at the limit.
WINDOW_DEVIATIONS = 2.0
# The same for the windows that cross a cut between regions, where a miss cannot be made good.
CUT_DEVIATIONS = 3.5


def needed_collisions(recall: float) -> int:
    """Largest count that a pair at the cosine limit reaches with probability `recall`."""
    hit = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
    tail = 0.0
    for count in range(LINES, 0, -1):
        tail += math.comb(LINES, count) * hit ** count * (1 - hit) ** (LINES - count)
        if tail >= recall:
            return count
    return 1


def link_group(home: pd.DataFrame, visitors: pd.DataFrame, limit: float, recall: float) -> pd.DataFrame:
    """Links of the `home` vectors to `visitors`.

    Returns `id`, `links` (linked visitors, copies counted, itself once) and `root`, one node for
    each set of rows connected here. Memory stays linear in the rows.
    """
    nodes, at = np.unique(np.concatenate([home["id"], visitors["id"]]), return_inverse=True)
    own, other = at[:len(home)], at[len(home):]
    unit, units = matrix(home["unit"]), matrix(visitors["unit"])
    lines, points = matrix(home["lines"]), matrix(visitors["lines"])
    reach = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * limit)
    order = np.argsort(points, axis=0)
    ranked = np.take_along_axis(points, order, axis=0)
    first = np.column_stack([np.searchsorted(ranked[:, i], lines[:, i] - reach) for i in range(LINES)])
    last = np.column_stack([np.searchsorted(ranked[:, i], lines[:, i] + reach, "right") for i in range(LINES)])
    columns, least = [order[:, i] for i in range(LINES)], needed_collisions(recall)
    copies, links, root = visitors["copies"].to_numpy(), np.zeros(len(home), dtype=np.int64), np.arange(len(nodes))
    for i in range(len(home)):
        hits = np.concatenate([c[a:b] for c, a, b in zip(columns, first[i], last[i])])
        near = np.flatnonzero(np.bincount(hits, minlength=len(points)) >= least)
        near = near[(units[near] * unit[i]).sum(axis=1) >= limit]
        links[i] = copies[near].sum()
        joined = np.unique(np.append(root[other[near]], root[own[i]]))
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.concat([pd.DataFrame({"id": home["id"], "links": links, "root": nodes[root[own]]}),
                      pd.DataFrame({"id": nodes[moved], "links": 0, "root": nodes[root[moved]]})])


def _extend(regions: Column, sides: Column) -> Column:
    """Region numbers with one more binary digit, each of `sides` in turn."""
    return F.flatten(F.transform(regions, lambda region: F.transform(sides, lambda side: region * 2 + side)))


def near_duplicate_vectors(vectors: DataFrame, limit: float = 0.98, recall: float = 0.9999,
                           region_rows: int = 4096, seed: int = 9) -> DataFrame:
    """Links and group of every vector: `vec_id`, `n_links`, `component_id`, `kept`.

    Two vectors are linked when they have the same non-NULL `label` and a cosine of at least
    `limit`. `component_id` is the smallest `vec_id` reachable over links, and the vector with that
    id is `kept`. Vectors without a direction (NULL, zero, not finite) and without a label have no
    links. Other columns are ignored; no rows give no rows. `vec_id` must be unique.

    Equal vectors are compared once, with their number. A label with more than `region_rows` vectors
    is cut at the median of one projection after the other; a vector also visits the regions beyond
    a cut that its window crosses. What no cut divides is compared in blocks, so a task never holds
    more than about twice `region_rows` vectors, and only counts and one root per vector leave it.
    """
    rng = np.random.default_rng(seed)
    rows = usable(vectors).where("label IS NOT NULL").select("vec_id", "label", "embedding")
    distinct = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = shared(distinct)
    seeds = {r[0]: int(rng.integers(2**31)) for r in distinct.select(F.size("embedding")).distinct().sort(F.size("embedding")).collect()}

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].str.len()):
                points = matrix(part["embedding"])
                unit = points / np.linalg.norm(points, axis=1, keepdims=True)
                lines = unit @ np.random.default_rng(seeds[width]).normal(size=(width, LINES))
                yield pd.DataFrame({"label": part["label"], "width": width, "id": part["id"], "copies": part["copies"],
                                    "unit": list(unit), "lines": list(lines)})

    fields = "label string, width int, id long, copies long, unit array<double>, lines array<double>"
    placed = shared(distinct.select(F.col("label").cast("string"), "embedding", "id", "copies").mapInPandas(project, fields))
    groups = placed.groupBy("label", "width").agg(F.count("*").alias("rows"), *[
        F.percentile_approx(F.col("lines")[i], 0.5).alias(f"middle{i}") for i in range(LINES)])
    groups = groups.select("label", "width", F.array(*[f"middle{i}" for i in range(LINES)]).alias("middles"),
                           F.greatest(F.lit(0), F.ceil(F.log2(F.col("rows") / region_rows))).cast("int").alias("cuts"))
    groups = shared(groups)
    cuts = min(LINES, groups.agg(F.max("cuts")).first()[0] or 0)
    reach = CUT_DEVIATIONS * math.sqrt(2 - 2 * limit)

    home, regions = F.lit(0).cast("long"), F.array(F.lit(0).cast("long"))
    for cut in range(cuts):
        gap = F.when(F.col("cuts") > cut, F.col("lines")[cut] - F.col("middles")[cut]).otherwise(F.lit(float("-inf")))
        sides = F.when(gap < -reach, F.array(F.lit(0))).when(gap > reach, F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1)))
        home = home * 2 + (gap > 0).cast("long")
        regions = _extend(regions, sides)
    visits = (placed.join(groups, ["label", "width"]).withColumn("home", home).withColumn("region", F.explode(regions))
              .select("label", "width", "id", "copies", "unit", "lines", "region", (F.col("home") == F.col("region")).alias("own")))
    sizes = visits.groupBy("label", "width", "region").agg(F.ceil(F.count("*") / (2 * region_rows)).alias("blocks"))
    visits = visits.join(sizes, ["label", "width", "region"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["label", "width", "region", "id", "copies", "unit", "lines"]
    pairs = (visits.where("own").select(*columns, F.lit(True).alias("home"), F.col("block").alias("home_block"), every.alias("block"))
             .unionByName(visits.select(*columns, F.lit(False).alias("home"), every.alias("home_block"), "block")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        home, visitors = group[group["home"]], group[~group["home"]]
        if home.empty or visitors.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        return link_group(home, visitors, limit, recall)

    found = shared(pairs.groupBy("label", "width", "region", "home_block", "block")
                   .applyInPandas(link, "id long, links long, root long"))
    links = found.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    components = connected_components(found.select("id", "root"))
    named = (distinct.join(links, "id").join(components, F.col("id") == F.col("node"), "left")
             .select("label", "embedding", "n_links", F.coalesce("component", "id").alias("component_id")))
    grouped = rows.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(grouped, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
