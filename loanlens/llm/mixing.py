"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Documents fall into blocks of bounded size by a hash of their id. A source gives every block as
often as its target holds the source whole, and then single blocks until the target is met. How
many blocks of each source an output shard gets is drawn down a binary tree: each node deals its
exact block counts to two halves as if all its blocks were shuffled and cut in the middle. Shards
then take their blocks from one permutation per source, so no block instance is dealt twice, and
each shard is shuffled on its own. The result equals a shuffle of the whole mix, without one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.reuse import shared

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Target words of every `source`, from one row per source with its `source_size`.

    Sources in code-point order, NULL last, have `weights`, repeating. They share `share` times all
    words by weight; what a source would get beyond `repeats` times its size goes to the others by
    weight. That is a water level: `cap / weight` is the level at which a source is full, and the
    level sought is the highest that any prefix of full sources leaves for the rest.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.array(*map(F.lit, map(float, weights)))[(F.row_number().over(order) - 1) % len(weights)]
    rows = sizes.withColumn("rank", F.row_number().over(order)).withColumn("weight", weight)
    rows = rows.withColumn("cap", F.col("source_size") * float(repeats))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    full = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", (total * share - full) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return rows.select("source", "rank", "source_size", "documents",
                       F.least("cap", level * F.col("weight")).alias("target"))


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(marked: Column, population: Column, drawn: Column, key: Column) -> Column:
    """Random number of marked items among `drawn` of `population`; `key` seeds the draw.

    Walks outward from the most likely value with the ratio of neighbouring probabilities. Each
    value replaces the one held so far with its share of the probability seen, so a single pass
    draws from the distribution. Values beyond 12 deviations are never reached by a double.
    """
    n, k, d = (c.cast("double") for c in (population, marked, drawn))
    low = F.greatest(F.lit(0), drawn - (population - marked))
    high = F.least(marked, drawn)
    peak = F.least(high, F.greatest(low, F.floor((d + 1) * (k + 1) / (n + 2))))
    reach = F.ceil(12 * F.sqrt(d * k / n * (1 - k / n) + 1)) + 12

    def span(first: Column, last: Column, step: int) -> Column:
        some = first <= last if step > 0 else first >= last
        return F.when(some, F.sequence(first, last, F.lit(step).cast("long"))).otherwise(F.array().cast("array<long>"))

    def walk(state: Column, values: Column, ratio) -> Column:
        def step(held: Column, x: Column) -> Column:
            def take(weight: Column) -> Column:
                seen = held["seen"] + weight
                chance = F.pmod(F.xxhash64(key, x), F.lit(1 << 52)) / F.lit(float(1 << 52))
                return F.struct(weight.alias("weight"), seen.alias("seen"),
                                F.when(chance * seen < weight, x).otherwise(held["value"]).alias("value"))
            return _let(held["weight"] * ratio(x.cast("double")), take)
        return F.aggregate(values, state, step)

    up = lambda x: (k - x + 1) * (d - x + 1) / (x * (n - k - d + x))
    down = lambda x: (x + 1) * (n - k - d + x + 1) / ((k - x) * (d - x))

    def draw(at: Column) -> Column:
        first = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("seen"), at["peak"].alias("value"))
        above = walk(first, span(at["peak"] + 1, F.least(at["high"], at["peak"] + at["reach"]), 1), up)
        restart = lambda s: F.struct(F.lit(1.0).alias("weight"), s["seen"].alias("seen"), s["value"].alias("value"))
        below = span(at["peak"] - 1, F.greatest(at["low"], at["peak"] - at["reach"]), -1)
        return walk(_let(above, restart), below, down)["value"]

    return _let(F.struct(low.alias("low"), high.alias("high"), peak.alias("peak"), reach.alias("reach")), draw)


def _halve(nodes: DataFrame, seed: int) -> DataFrame:
    """The two halves of every node, each with half the node's blocks, drawn source by source."""
    def deal(state: Column, source: Column) -> Column:
        def put(taken: Column) -> Column:
            half = F.struct(source["rank"].alias("rank"), taken.alias("left"), (source["count"] - taken).alias("right"))
            return F.struct((state["population"] - source["count"]).alias("population"),
                            (state["drawn"] - taken).alias("drawn"), F.concat(state["halves"], F.array(half)).alias("halves"))
        key = F.xxhash64(F.lit(seed), F.col("shard"), source["rank"])
        return _let(hypergeometric(source["count"], state["population"], state["drawn"], key), put)

    def side(name: str) -> Column:
        counts = F.transform("halves", lambda h: F.struct(h["rank"].alias("rank"), h[name].alias("count")))
        return F.filter(counts, lambda s: s["count"] > 0).alias("sources")

    total = F.aggregate("sources", F.lit(0).cast("long"), lambda a, s: a + s["count"])
    empty = F.array().cast("array<struct<rank:long,left:long,right:long>>")
    start = F.struct(F.col("total").alias("population"), F.floor(F.col("total") / 2).alias("drawn"), empty.alias("halves"))
    split = nodes.withColumn("total", total).select("shard", F.aggregate("sources", start, deal)["halves"].alias("halves"))
    children = F.array(F.struct((F.col("shard") * 2).alias("shard"), side("left")),
                       F.struct((F.col("shard") * 2 + 1).alias("shard"), side("right")))
    return split.select(F.explode(children).alias("node")).select("node.*")


def deal_blocks(counts: DataFrame, levels: int, seed: int) -> DataFrame:
    """Blocks of every source (`rank`, `blocks`) for each of `2 ** levels` shards: `rank`, `shard`, `count`.

    A node is one row with the block counts of its sources; a level of the tree halves every node.
    """
    item = F.struct(F.col("rank").cast("long").alias("rank"), F.col("blocks").cast("long").alias("count"))
    nodes = counts.agg(F.array_sort(F.collect_list(item)).alias("sources")).select(F.lit(0).cast("long").alias("shard"), "sources")
    for level in range(levels):
        nodes = _halve(nodes, seed + level)
    return nodes.select("shard", F.explode("sources").alias("s")).select("s.rank", "shard", "s.count")


def plan_mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                 block_words: int = 1_000_000, shard_words: int = 10_000_000, seed: int = 42) -> DataFrame:
    """How often, and for which shards, the mix takes every document.

    `docs` needs `doc_id`, `source` and `size` (words). Returns `doc` (the row as a struct),
    `source_size`, `target`, `taken` (words, repeats counted) and `draws`, an array of
    (`shard`, `place`, `words`); sorting a shard by `place` shuffles it. A document at the edge of
    its source's target is taken whole or not at all, whichever comes nearer to the target.
    Documents without words, and sources without any, take 0. Equal inputs give equal plans; rows
    that repeat a `doc_id` are separate documents. No rows give no rows.

    Blocks hold about `block_words` words however large a source is; a block is the largest group
    that any task sees. One row per block and source is all that is ordered across a source.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = shared(source_targets(sizes, weights, share, repeats))
    blocks = F.ceil((F.col("source_size") + F.col("documents")) / block_words)
    per_source = F.broadcast(targets) if targets.count() <= 100_000 else targets
    rows = (rows.join(per_source.withColumnRenamed("source", "site"), F.col("source").eqNullSafe(F.col("site")))
            .withColumn("block", F.pmod("key", blocks)))

    # The blocks of a source in random order: whole passes, then a last pass up to the target.
    order = Window.partitionBy("rank").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    block_rows = rows.groupBy("rank", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    before = F.sum("words").over(order) - F.col("words")
    block_rows = (block_rows.withColumn("passes", passes)
                  .withColumn("partial", F.greatest(F.lit(0), F.least("words", rest - before)))
                  .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int"))))
                  .select("rank", "block", "pass", F.when(F.col("pass") < F.col("passes"), F.col("words"))
                          .otherwise(F.col("partial")).alias("limit"))
                  .where("limit > 0"))
    instances = shared(block_rows)

    taken = instances.agg(F.sum("limit")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1.0, taken / shard_words))))
    dealt = deal_blocks(instances.groupBy("rank").agg(F.count("*").alias("blocks")), levels, seed)
    by_shard = Window.partitionBy("rank").orderBy("shard")
    seats = (dealt.withColumn("last", F.sum("count").over(by_shard))
             .select("rank", "shard", F.explode(F.expr("sequence(last - count + 1, last)")).alias("seat")))
    shuffled = Window.partitionBy("rank").orderBy(F.xxhash64("block", "pass", F.lit(seed + 1)), "block", "pass")
    seated = (instances.withColumn("seat", F.row_number().over(shuffled).cast("long")).join(seats, ["rank", "seat"])
              .groupBy("rank", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard", "limit"))).alias("uses")))

    within = Window.partitionBy("rank", "block").orderBy("key", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(seated, ["rank", "block"], "left")
    draw = F.transform(F.coalesce("uses", F.array().cast("array<struct<pass:int,shard:long,limit:long>>")), lambda use: F.struct(
        use["shard"].alias("shard"), F.xxhash64("key", use["pass"]).alias("place"),
        F.when(2 * (use["limit"] - F.col("before")) >= F.col("size"), F.col("size")).otherwise(0).alias("words")))
    rows = rows.withColumn("draws", F.filter(draw, lambda d: d["words"] > 0))
    words = F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    return rows.select("doc", "source_size", "target", words.alias("taken"), "draws")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: the columns of `docs`, a row per use, shuffled shard by shard.

    A document used twice appears twice, each time with its whole text. Takes the options of
    `plan_mixture`. Documents without words are never drawn.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    draws = plan_mixture(sized, **options).select("doc.row", F.explode("draws").alias("draw"))
    return (draws.repartition("draw.shard").sortWithinPartitions("draw.shard", "draw.place")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))
