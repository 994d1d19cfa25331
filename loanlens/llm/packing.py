"""Packing tokenised documents into sequences of equal length.

Documents are cut into pieces: whole sequences first, the rest into small pieces. Karmarkar-Karp
differencing then spreads the small pieces of a group over as few sequences as their sum allows:
it starts from one partial partition per piece and keeps merging the two most uneven ones, the
fullest window of one with the emptiest of the other. Whenever a window still exceeds the capacity,
the group gets one more window.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.reuse import shared

# Sequences packed together in one task.
GROUP_SEQUENCES = 256
# How a byte-level BPE cuts text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _alphabet() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable Latin-1 characters for
    themselves, and those from 256 on for the other bytes in their order."""
    own = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


def load_encoding(definition: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE given as a `tokenizers` definition; it gives the same ids.

    Such a vocabulary numbers its entries in the order of their merges, which is all that the
    faster encoder needs. Special tokens spelled out in a text become their ids.
    """
    model = json.loads(definition)
    alphabet = _alphabet()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, token)): rank
             for token, rank in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


_encodings: dict[int, tiktoken.Encoding] = {}


def encoder(definition: str) -> Callable[[str], bytes]:
    """Function that gives the ids of a text as little-endian 32-bit integers.

    The fast encoder gives up on about a million white-space characters in a row; such a text goes
    to the slow one. Workers keep the fast encoder between tasks. A definition has millions of
    characters, so a task asks for its encoder once and not for every text.
    """
    key = zlib.crc32(definition.encode())
    if key not in _encodings:
        _encodings[key] = load_encoding(definition)
    fast = _encodings[key]

    def encode(text: str) -> bytes:
        try:
            ids = fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = np.array(tokenizers.Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False).tobytes()

    return encode


def cut(tokens: int, capacity: int, piece: int) -> list[int]:
    """Piece starts: full sequences, then pieces of at most `piece` tokens."""
    full = tokens // capacity * capacity
    return [*range(0, full, capacity), *range(full, tokens, piece)]


def balanced_windows(sizes: np.ndarray, count: int) -> np.ndarray:
    """Window of every item so that `count` windows have near-equal sums (multiway differencing)."""
    n = len(sizes)
    left, right = np.full(2 * n, -1), np.full(2 * n, -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, sets = np.zeros(count, dtype=np.int64), np.full(count, -1)
        sums[0], sets[0] = size, i
        heap.append((-size if count > 1 else 0, i, sums, sets))
    heapq.heapify(heap)
    made = n
    while len(heap) > 1:
        _, _, sums, sets = heapq.heappop(heap)
        _, tie, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((sets >= 0) & (others >= 0))
        joined = np.arange(made, made + len(both))
        left[joined], right[joined] = sets[both], others[both]
        made += len(both)
        sets = np.maximum(sets, others)
        sets[both] = joined
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), tie, sums, sets[order]))
    window = np.full(2 * n, -1)
    roots = heap[0][3]
    window[roots[roots >= 0]] = np.flatnonzero(roots >= 0)
    for node in range(made - 1, n - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[:n]


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of every item, none above `capacity`; items are at most that long."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balanced_windows(sizes, count)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        count += 1


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 1024, piece: int = 256) -> DataFrame:
    """Place every token of `docs` in a sequence of at most `capacity` tokens.

    Each document is the ids of its whole text followed by `end_id`; a NULL or empty text is
    `end_id` alone. Returns one row per piece: `doc_id`, `start` (tokens of the document before
    it), `length`, `ids_crc32` (of its ids as little-endian 32-bit integers), `doc_tokens`,
    `sequence_id` and `offset` (tokens before it in the sequence). Repeated rows are packed as
    often as they occur. Other columns are ignored; no rows give no rows.

    Texts are tokenised where they are read and only piece lengths are exchanged. Groups of about
    `GROUP_SEQUENCES` sequences are filled at random, so no key can make one large.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                tokens = len(ids) // 4
                starts = cut(tokens, capacity, piece)
                rows += [(doc, a, b - a, zlib.crc32(ids[4 * a:4 * b]), tokens)
                         for a, b in zip(starts, [*starts[1:], tokens])]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    pieces = shared(docs.select("doc_id", "text").mapInPandas(tokenise, PIECES))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * GROUP_SEQUENCES)))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable", ignore_index=True)
        whole = (group["length"] == capacity).to_numpy()
        window = np.empty(len(group), dtype=np.int64)
        if not whole.all():
            window[~whole] = fill(group["length"].to_numpy()[~whole], capacity)
        used = window[~whole].max() + 1 if not whole.all() else 0
        window[whole] = used + np.arange(whole.sum())
        group["sequence_id"] = (key[0] << 32) + window
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="group")

    return (pieces.withColumn("group", F.floor(F.rand(5) * groups)).groupBy("group")
            .applyInPandas(place, PIECES + ", sequence_id long, offset long"))
