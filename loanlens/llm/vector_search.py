"""Approximate nearest neighbours with a forest of random-projection trees.

Vectors are dealt at random into shards that fit a task. Each shard grows its own trees; a query
walks all of them through one priority queue, always opening the branch whose splits it fits best,
until it has seen enough of the shard. The leaves' vectors are then ranked by their exact inner
product, and the best of all shards are merged.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.vectors import matrix, usable


@dataclass
class Forest:
    """Trees over the rows of one matrix; a node is a split (`normals`, `offsets`, `children`) or a leaf."""

    points: np.ndarray
    trees: int
    leaf_rows: int
    rng: np.random.Generator
    normals: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)
    children: list[tuple[int, int]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.roots = [self._grow(np.arange(len(self.points))) for _ in range(self.trees)]

    def _grow(self, rows: np.ndarray) -> int:
        """Index of the new split, or minus one minus the index of the new leaf."""
        if len(rows) > self.leaf_rows:
            a, b = self.points[self.rng.choice(rows, 2, replace=False)]
            height = self.points[rows] @ (a - b)
            offset = float(np.median(height))
            low = height <= offset
            if not low.all():  # else the rows are much alike and stay together, however many
                length = np.linalg.norm(a - b)
                node = len(self.normals)
                self.normals.append((a - b) / length)
                self.offsets.append(offset / length)
                self.children.append((0, 0))
                self.children[node] = (self._grow(rows[low]), self._grow(rows[~low]))
                return node
        self.leaves.append(rows)
        return -len(self.leaves)

    def margins(self, queries: np.ndarray) -> np.ndarray:
        """Signed distance of every query to every split."""
        if not self.normals:
            return np.zeros((len(queries), 0))
        return queries @ np.stack(self.normals).T - np.array(self.offsets)

    def walk(self, margins: list[float], wanted: int) -> np.ndarray:
        """Visit the leaves that fit a query best until `wanted` rows are found.

        Returns for every row how many others were found before its leaf, or -1 if it was not found.
        """
        before = np.full(len(self.points), -1)
        found, queue = 0, [(-math.inf, root) for root in self.roots]
        while queue and found < wanted:
            worst, node = heapq.heappop(queue)
            while node >= 0:  # follow the better side at once and queue the other
                margin, (low, high) = margins[node], self.children[node]
                near, far = (high, low) if margin > 0 else (low, high)
                heapq.heappush(queue, (max(worst, abs(margin)), far))
                node = near
            rows = self.leaves[-node - 1]
            new = rows[before[rows] < 0]
            before[new] = found
            found += len(new)
        return before

    def rows_needed(self, queries: np.ndarray, margins: np.ndarray, k: int, recall: float) -> int:
        """Rows to find so that the walks of `queries` reach the share `recall` of their `k` best rows."""
        depth = []
        for query, margin in zip(queries, margins):
            before = self.walk(margin.tolist(), len(self.points))
            best = np.argsort(-(self.points @ query), kind="stable")[:k]
            depth.append(before[best])
        return int(np.quantile(np.concatenate(depth), recall, method="higher")) + 1


def best_matches(points: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the `k` best rows, ties to the smaller id."""
    rough = points @ query
    if len(rough) > k:
        near = rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())
        points, ids = points[near], ids[near]
    exact = (points * query).sum(axis=1)  # equal rows give equal sums, which a matrix product does not promise
    order = np.lexsort((ids, -exact))[:k]
    return ids[order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 16, leaf_rows: int = 128,
            recall: float = 0.96, sample: int = 48, shard_rows: int = 8192, seed: int = 3) -> DataFrame:
    """The `k` vectors with the largest inner product for every query, itself left out.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, `rank` (from 1), `vec_id`,
    `score`; ties go to the smaller id, and a query with fewer candidates gets fewer rows. Vectors
    without a direction (NULL, zero, not finite) take no part, and vectors of different lengths are
    never compared. Repeated rows of a vector count once. Other columns are ignored.

    How far queries search is measured in every shard: `sample` queries walk all of it, and the
    others stop where these had met the share `recall` of their best rows. Clustered vectors need
    little; directions without any clusters, the worst case, need half of the shard or more. Queries
    are dealt into blocks as well, and a task holds one shard and one block, so it never grows.
    """
    rows, asked = usable(vectors), usable(queries)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / shard_rows))

    def part(df: DataFrame, own: str, count: int, other: str, others: int, query: bool) -> DataFrame:
        return df.select("vec_id", "embedding", F.size("embedding").alias("width"), F.lit(query).alias("query"),
                         F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["query", "vec_id"])
        group = group.sort_values("vec_id")  # not the order of arrival, which a retry may change
        asked, rows = group[group["query"]], group[~group["query"]]
        found = []
        if len(asked) and len(rows):
            points, ids = matrix(rows["embedding"]), rows["vec_id"].to_numpy()
            # One more coordinate brings all rows to one length, so the nearest has the largest inner product.
            squares = (points ** 2).sum(axis=1)
            level = np.column_stack([points, np.sqrt(squares.max() - squares)])
            forest = Forest(level, trees, leaf_rows, np.random.default_rng([seed, key[1]]))
            targets = matrix(asked["embedding"])
            raised = np.column_stack([targets, np.zeros(len(targets))])
            margins = forest.margins(raised)
            # A shard's part of the k best, with room for chance, and the query itself.
            own = min(k, math.ceil(2 * k / shards)) + 1
            wanted = max(k + 1, forest.rows_needed(raised[:sample], margins[:sample], own, recall))
            for query, target, margin in zip(asked["vec_id"], targets, margins):
                near = np.flatnonzero((forest.walk(margin.tolist(), wanted) >= 0) & (ids != query))
                if len(near):
                    best, scores = best_matches(points[near], ids[near], target, k)
                    found.append(pd.DataFrame({"query_id": query, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    both = part(rows, "shard", shards, "block", blocks, False).unionByName(
        part(asked, "block", blocks, "shard", shards, True))
    found = both.groupBy("width", "shard", "block").applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
