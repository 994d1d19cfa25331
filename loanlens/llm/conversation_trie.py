"""Prefix trie of conversations by truncation peeling.

A node is a sequence of first turns that one or more conversations share. Peeling starts at the
deepest turn: its node is finished, its last turn is stripped, and its counts go to the shorter
prefix, where they meet those of the conversations that end there. Every node is counted while it is
found, in one pass.

Conversations are sorted, so those with a common prefix are neighbours and regrouping after a stripped
turn is a comparison with the next conversation. Each task peels one range of the order. A range also
knows the last conversation before it: prefixes of that one have been counted before, so a node cut by
a border is put together by adding its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.lookup import join_by_share
from loanlens.llm.mixing import word_count
from loanlens.operators.reuse import shared

ROOT = ""
NODES = ("node string, parent string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long")


def _digest(value: Column) -> Column:
    """128 bits of SHA-256, in hex."""
    return F.substring(F.sha2(value, 256), 1, 32)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id` and `path`, its turns as (`turn`, `words`).

    `turns` has `conv_id`, `turn`, `role` and `text`; a NULL role or text counts as empty. Turns are
    ordered by number, NULL first, and equal numbers by their digest. Rows without a `conv_id` belong to
    no conversation. Only digests and word counts leave the task that reads a text, 40 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    entry = F.struct(F.col("turn").alias("at"), _digest(F.concat(F.sha2(role, 256), text)).alias("turn"),
                     word_count(text).alias("words"))
    ordered = F.sort_array(F.collect_list(entry))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["turn"].alias("turn"), t["words"].alias("words"))).alias("path"))


def last_node(path: Column) -> Column:
    """The node at which a conversation ends."""
    return F.aggregate(path["turn"], F.lit(ROOT), lambda node, turn: _digest(F.concat(node, turn)))


@dataclass(slots=True)
class Prefix:
    """A prefix of the conversation at hand, with what this range adds to it."""

    node: str
    words: int
    known: bool
    conv_id: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0


def peel(prefixes: list[Prefix], depth: int) -> Iterator[tuple]:
    """Finish the open prefixes deeper than `depth`, the deepest first; -1 finishes all."""
    while len(prefixes) > depth + 1:
        top = prefixes.pop()
        if not top.convs:
            continue
        top.saved += (top.convs - (not top.known)) * top.words
        below = prefixes[-1] if prefixes else None
        yield (top.node, below and below.node, len(prefixes), top.conv_id, top.convs, top.children, top.leaves, top.saved)
        if below:
            below.conv_id = top.conv_id if below.conv_id is None else min(below.conv_id, top.conv_id)
            below.convs += top.convs
            below.children += not top.known
            below.leaves += top.leaves
            below.saved += top.saved


def common_turns(a: list[str], b: list[str]) -> int:
    """How many first turns two conversations share."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def peel_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes, or parts of nodes, of sorted conversations.

    A range may start with a row of no `convs`: the last conversation of the range before.
    """
    columns = [field.split()[0] for field in NODES.split(", ")]
    current, before, prefixes = None, [], []
    for batch in batches:
        found = []
        for number, turns, words, convs, conv_id in zip(*(batch[c] for c in batch.columns)):
            shared_turns = 0
            if number != current:
                found += peel(prefixes, -1)
                current, prefixes = number, [Prefix(ROOT, 0, known=not convs)]
            else:
                shared_turns = common_turns(before, turns)
                found += peel(prefixes, shared_turns)
                # Where the conversation before goes on in this one, its end is no leaf.
                prefixes[-1].leaves -= shared_turns == len(before)
            for turn, count in zip(turns[shared_turns:], words[shared_turns:]):
                node = hashlib.sha256((prefixes[-1].node + turn).encode()).hexdigest()[:32]
                prefixes.append(Prefix(node, int(count), known=not convs))
            if convs:
                end = prefixes[-1]
                end.conv_id, end.convs, end.leaves = int(conv_id), end.convs + int(convs), end.leaves + 1
            before = turns
        yield pd.DataFrame(found, columns=columns)
    yield pd.DataFrame(list(peel(prefixes, -1)), columns=columns)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of `paths`, rows of `conv_id` and `path` as `conversation_paths` gives them.

    Returns `node`, `parent` (NULL for the root), `depth`, `conv_id` (smallest member), `parent_conv_id`,
    `n_convs` (conversations that start with the prefix), `n_children`, `n_leaves` (childless nodes of
    the subtree, itself included) and `saved_tokens`: words that need not be processed again when each
    node of the subtree is kept after its first use. Conversations without turns end at the root. No
    conversations give no nodes.

    Equal conversations are counted before any exchange. The largest thing a task holds is one
    conversation's digests.
    """
    whole = paths.groupBy("path").agg(F.count("*").alias("convs"), F.min("conv_id").alias("conv_id"))
    ranged = shared(whole.repartitionByRange("path").withColumn("range", F.spark_partition_id()))
    following = F.lead("range").over(Window.orderBy("range"))
    borders = (ranged.groupBy("range").agg(F.max("path").alias("path"))  # one row per range
               .select("path", F.lit(0).cast("long").alias("convs"), F.lit(0).cast("long").alias("conv_id"),
                       following.alias("range")).where("range IS NOT NULL"))
    parts = (ranged.unionByName(borders).repartition("range").sortWithinPartitions("range", "path")
             .select("range", "path.turn", "path.words", "convs", "conv_id").mapInPandas(peel_ranges, NODES))
    nodes = shared(parts.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_children"))
    below = join_by_share(nodes.where("depth > 0"), parents, ["parent"], "_children").drop("_children")
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(top)
