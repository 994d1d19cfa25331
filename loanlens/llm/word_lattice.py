"""Scoring texts by the likelihood of all their segmentations into vocabulary pieces.

A word can be cut into pieces in many ways. The lattice of a word holds every cut, each piece weighing
its probability, and a forward recursion over the characters sums all paths, in logarithms. The pieces
come from an existing vocabulary. Their weights follow its own order and how often they occur in the
words to learn from. Each of those words is also an arc of its own, as long as the word, so what the
model knows grows with the corpus and the pieces are left to spell what is new.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanlens.operators.reuse import shared

SPACE = "▁"  # the character by which a piece begins a word
END = b"\n"  # the end of a text; no word holds white space
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000
# Share of one occurrence that every learned word gives up to new words.
DISCOUNT = 0.5


def text_tokens(text: bytes | None) -> list[bytes]:
    """Words of a text in ASCII lower case, cut at ASCII white space, and its end."""
    return [*(text or b"").lower().split(), END]


def token_counts(docs: DataFrame) -> DataFrame:
    """Every distinct token of `docs` (`text`, `learned`) with its `uses`, and those in learned texts as `known`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {True: Counter(), False: Counter()}

        def report() -> pd.DataFrame:
            words = list(found[True] | found[False])
            frame = pd.DataFrame({"word": [w.decode() for w in words], "uses": [found[True][w] + found[False][w] for w in words],
                                  "known": [found[True][w] for w in words]})
            found[True].clear()
            found[False].clear()
            return frame

        for batch in batches:
            for text, learned in zip(batch["text"], batch["learned"]):
                found[bool(learned)].update(text_tokens(text))
                if len(found[True]) + len(found[False]) > HELD_WORDS:
                    yield report()
        if found[True] or found[False]:
            yield report()

    return (docs.select("text", "learned").mapInPandas(count, "word string, uses long, known long")
            .groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("known").alias("known")))


def piece_weights(words: DataFrame, vocabulary: bytes) -> tuple[dict[str, float], list[float]]:
    """Log probability of every piece, and of every byte, by the distinct `word`s of a table.

    A piece also counts 1 / rank by its place in the vocabulary, so none is impossible.
    """
    processor = SentencePieceProcessor(model_proto=vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = SentencePieceProcessor(model_proto=vocabulary)
        found = np.zeros(encoder.vocab_size(), dtype=np.int64)
        for batch in batches:
            for ids in encoder.encode(batch["word"].tolist(), num_threads=1):
                np.add.at(found, ids, 1)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"piece": used, "uses": found[used]})

    rows = words.select("word").mapInPandas(count, "piece int, uses long").groupBy("piece").agg(F.sum("uses")).collect()
    uses = 1 / np.arange(1.0, processor.vocab_size() + 1)
    for piece, number in rows:  # one row per piece of the vocabulary at most
        uses[piece] += number
    logs = np.log(uses / uses.sum())
    bytes_, pieces = [0.0] * 256, {}
    for i, weight in enumerate(logs.tolist()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            bytes_[int(piece[3:5], 16)] = weight
        elif not processor.is_control(i) and not processor.is_unknown(i):
            pieces[piece] = weight
    return pieces, bytes_


def spelling(word: str, pieces: dict[str, float], bytes_: list[float], longest: int) -> float:
    """Log probability of a word: the sum over all ways to cut it into pieces.

    A character that ends no piece is spelled by its bytes.
    """
    text, forward = SPACE + word, [0.0]
    for end in range(1, len(text) + 1):
        paths = [forward[start] + pieces[text[start:end]]
                 for start in range(max(0, end - longest), end) if text[start:end] in pieces]
        if not paths:
            paths = [forward[-1] + sum(bytes_[b] for b in text[end - 1].encode())]
        best = max(paths)
        forward.append(best + log(sum(exp(p - best) for p in paths)))
    return forward[-1]


def lexicon(docs: DataFrame, vocabulary: bytes) -> tuple[DataFrame, int]:
    """All distinct tokens with `uses`, `known` (uses in learned texts), `base` and `lattice`, their log10 probabilities.

    Also returns the number of learned tokens.
    """
    end = END.decode()
    words = shared(token_counts(docs))
    learned = words.where("known > 0")
    total, distinct = learned.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).first()
    pieces, bytes_ = piece_weights(learned.where(F.col("word") != end), vocabulary)
    longest = max(map(len, pieces))
    spare = DISCOUNT * max(0, distinct - 1) + 1

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = [known + 1 if word == end else max(0.0, known - DISCOUNT) for word, known in zip(batch["word"], batch["known"])]
            spelled = [float("-inf") if word == end else log(spare) + spelling(word, pieces, bytes_, longest) for word in batch["word"]]
            both = np.logaddexp(np.log(np.maximum(chance, 1e-300)), spelled)
            yield batch.assign(base=np.log10((batch["known"] + 1) / (total + distinct + 1)),
                               lattice=(both - log(total + 2)) / log(10))

    return shared(words.mapInPandas(weigh, "word string, uses long, known long, base double, lattice double")), total


def score_texts(docs: DataFrame, learned: Column, vocabulary_file: str, common_words: int = 200_000) -> DataFrame:
    """Log10 probability of every text of `docs` (`doc_id`, `text`), learned from the rows where `learned` holds.

    A text is its words, lower-cased (A-Z), and an end. Returns `doc_id`, `learned`, `n_tokens`, `n_known`
    (tokens that learned texts hold), `train_tokens`, `base_score` (single tokens with one added to each
    count) and `score` (the lattice). A NULL text is empty: an end alone. Repeated rows give repeated
    results, and no rows give none. With nothing to learn from, the vocabulary's own order remains.

    `vocabulary_file` is a sentencepiece model. Words with more than one in `common_words` of all uses,
    fewer than `common_words` by that, go to every task. All others are joined to the texts that hold
    them, and none of them is frequent enough to burden one task.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    words, total = lexicon(texts, vocabulary)
    uses = words.agg(F.sum("uses")).first()[0] or 0
    common = words.where(F.col("uses") > uses / common_words).toPandas()
    index = {word.encode(): i for i, word in enumerate(common["word"])}
    # The last row stands for words to be looked up later.
    values = np.vstack([np.column_stack([common["known"] > 0, common["base"], common["lattice"]]).astype(float), np.zeros(3)])
    lookup = docs.sparkSession.sparkContext.broadcast((index, values))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, values = lookup.value
        for batch in batches:
            sums, sizes, rare = np.zeros((len(batch), 3)), [], []
            for i, text in enumerate(batch["text"]):
                tokens = text_tokens(text)
                places = np.fromiter(map(index.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
                sums[i] = values[places].sum(axis=0)
                sizes.append(len(tokens))
                rare.append([tokens[place].decode() for place in np.flatnonzero(places < 0)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "learned": batch["learned"], "n_tokens": sizes,
                                "n_known": sums[:, 0].astype(np.int64), "base_score": sums[:, 1], "score": sums[:, 2], "rare": rare})

    columns = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    scored = shared(texts.mapInPandas(score, f"{columns}, rare array<string>").withColumn("row", F.monotonically_increasing_id()))
    rest = scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("uses") <= uses / common_words), "word")
    rest = rest.groupBy("row").agg(F.count_if(F.col("known") > 0).alias("known"), F.sum("base").alias("base"), F.sum("lattice").alias("lattice"))
    plus = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "learned", "n_tokens", plus("n_known", "known"), F.lit(total).alias("train_tokens"),
        plus("base_score", "base"), plus("score", "lattice"))
