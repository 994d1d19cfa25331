"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when at most `max_bits` of them differ. The
fingerprint is cut into `max_bits // 2 + 1` segments, so that at least one segment of a linked pair
differs in one bit at most. Every segment is indexed whole and once per bit with that bit left out;
an equality join on these keys finds every linked pair, and the bit distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.graph import connected_components
from loanlens.operators.reuse import shared

SEED = 42
BITS = 64
# Shingles whose bits are counted at a time, so that a very long text needs little memory.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as an unsigned integer; a text without words gives 0.

    A-Z are lower-cased and words separated by ASCII white space. Each run of `shingle_words`
    words, repeats included, votes with the bits of its XXH64; a text with fewer words votes whole.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = range(max(1, len(words) - shingle_words + 1))
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(runs), CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                              for i in runs[at:at + CHUNK]), dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(runs), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`doc_id` and `fingerprint` (as a signed long) of every row of `docs`."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInPandas(compute, "doc_id long, fingerprint long")


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of ids (`a`, `b`) of the distinct `fingerprint`s in `prints` (with their `id`) that
    differ in 1 to `max_bits` bits. A pair may be found through several segments."""
    segments = max_bits // 2 + 1
    width = -(-BITS // segments)
    mask = (1 << width) - 1 if width < BITS else -1
    # Slot i below 64 leaves out bit i; slot 64 + s holds segment s whole.
    slots = prints.select("id", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS + segments - 1))).alias("slot"))
    segment = f"IF(slot < {BITS}, slot DIV {width}, slot - {BITS})"
    part = F.expr(f"shiftrightunsigned(fingerprint, CAST({segment} * {width} AS INT)) & {mask}L")
    bit = F.expr(f"IF(slot < {BITS}, shiftleft(1L, CAST(slot % {width} AS INT)), 0L)")
    slots = slots.select("id", "fingerprint", "slot", part.alias("part"), bit.alias("bit"))
    # The left-out bit is 0 on the one side and 1 on the other, so the value without it is a key of both.
    unset = slots.where("part & bit = 0").select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), "slot", "part")
    is_set = slots.where("bit = 0 OR part & bit != 0").select(
        F.col("id").alias("b"), F.col("fingerprint").alias("fb"), "slot", F.expr("part & ~bit").alias("part"))
    near = f"bit_count(fa ^ fb) <= {max_bits} AND (l.slot < {BITS} OR fa < fb)"
    # Size estimates ignore that every fingerprint has become many rows, so a broadcast could not fit in memory.
    return unset.alias("l").join(
        is_set.hint("merge").alias("r"), F.expr(f"l.slot = r.slot AND l.part = r.part AND {near}")).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group of every document: `doc_id`, `fingerprint` (16 hex digits), `component_id`.

    `component_id` is the smallest `doc_id` reachable over links. Documents with the same
    fingerprint are linked, NULL and wordless texts (fingerprint 0) included; each distinct
    fingerprint is compared once, however many documents share it. Repeated rows appear as often
    as they do in `docs`; a row without `doc_id` gets its group but never names it. Other columns
    are ignored; no rows give no rows. Joins are merged, as both sides grow with the documents.
    """
    prints = shared(fingerprints(docs, shingle_words))
    distinct = shared(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(close_fingerprints(distinct.where("id IS NOT NULL"), max_bits))
    named = (distinct.join(groups.hint("merge"), distinct["id"] == groups["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(named.hint("merge"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest `doc_id`, with all its columns.

    Rows that repeat a `doc_id` are copies of one document, of which one row stays. Rows without
    a `doc_id` cannot be told apart and all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    # The merge places the texts by `doc_id`, as the next step needs them anyway.
    kept = docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))
