"""Mining collocations: phrases whose words occur together far more often than apart.

Every word starts one window of up to `LONGEST` words, held in one column per word and padded with NULL
at the end of its piece of text. Only these longest windows are counted; a ROLLUP over the word columns
then sums them to the counts of all shorter phrases, since each occurrence of a phrase begins exactly
one window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.lookup import join_by_share
from loanlens.operators.reuse import shared

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE_ENDS = ".,;:!?\x0B\x0C\r"
# Sequences of words are noted in a bitmap of 16 MB, made and sent in blocks of 4 KB.
SLOTS, BLOCK = 1 << 27, 1 << 15


def word_windows(docs: DataFrame, size: int = LONGEST) -> DataFrame:
    """`lang` and one column per word (`WORDS`) for the window of `size` words that each word of the texts starts."""
    # One character ends all pieces and one all words, so that both cuts are plain.
    text = F.translate("text", UPPER + PIECE_ENDS + "\t", LOWER + "\n" * len(PIECE_ENDS) + " ")
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(text, "\n")).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", " "), "").alias("words")).where("size(words) > 0")
    # Zipping an array with itself, each time a word ahead, pads the shorter ones with NULL.
    ahead = [F.col("words"), *[F.slice("words", i, F.size("words")) for i in range(2, size + 1)]]
    return words.select("lang", F.inline(F.arrays_zip(*ahead)).alias(*WORDS[:size]))


def sequence_key(*words: str) -> Column:
    return F.when(F.col(words[-1]).isNotNull(), F.xxhash64("lang", *words))


def frequent_sequences(windows: DataFrame, size: int, min_count: int) -> np.ndarray:
    """Bitmap of the slots of all sequences of `size` words that occur `min_count` times or more.

    A rare sequence may share a slot with a frequent one, so a set bit proves nothing and an unset
    one proves that the sequence is rare.
    """
    counts = windows.select(sequence_key(*WORDS[:size]).alias("key")).where("key IS NOT NULL").groupBy("key").count()
    slots = counts.where(F.col("count") >= min_count).select(F.pmod("key", F.lit(SLOTS)).alias("slot"))

    def note(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BLOCK, dtype=bool)
        bits[rows["slot"] % BLOCK] = True
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    blocks = slots.distinct().groupBy(F.floor(F.col("slot") / BLOCK)).applyInPandas(note, "block long, bits binary").toPandas()
    bitmap = np.zeros((SLOTS // BLOCK, BLOCK // 8), dtype=np.uint8)
    for block, bits in zip(blocks["block"], blocks["bits"]):  # SLOTS / BLOCK blocks at most
        bitmap[block] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


def leading_frequent(bitmaps: list[Broadcast]) -> Callable[..., Column]:
    """Function of one key per bitmap: how many keys come before the first that its bitmap tells to be rare."""

    @F.pandas_udf("int")
    def count(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            kept, leading = np.ones(len(columns[0]), dtype=bool), np.zeros(len(columns[0]), dtype=np.int32)
            for key, bitmap in zip(columns, bitmaps):
                slot = key.to_numpy() % SLOTS
                kept &= (bitmap.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
                leading += kept
            yield pd.Series(leading)

    return lambda *keys: count(*[F.coalesce(key, F.lit(0)) for key in keys])


def cut_windows(docs: DataFrame, min_count: int) -> DataFrame:
    """The windows of `docs` cut before the first pair or triple that occurs less than `min_count` times.

    No phrase with such a part can occur `min_count` times, so the counts of all phrases that do stay
    exact, while most windows become short and equal to many others.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    pairs = broadcast(frequent_sequences(word_windows(docs, 2), 2, min_count))
    both = leading_frequent([pairs, pairs])(sequence_key("w1", "w2"), sequence_key("w2", "w3")) == 2
    triples = broadcast(frequent_sequences(word_windows(docs, 3).where(both), 3, min_count))
    more = leading_frequent([pairs, triples, triples])(
        sequence_key("w1", "w2"), sequence_key("w1", "w2", "w3"), sequence_key("w2", "w3", "w4"))
    cut = word_windows(docs).withColumn("more", more)
    return cut.select("lang", "w1", *[F.when(F.col("more") >= i, F.col(w)).alias(w) for i, w in enumerate(WORDS[1:], start=1)])


def phrase_counts(windows: DataFrame) -> DataFrame:
    """Occurrences of every phrase that begins a window: `lang`, `words` and `f`; no words: all windows."""
    longest = shared(windows.groupBy("lang", *WORDS).agg(F.count("*").alias("f")))
    sums = longest.rollup("lang", *WORDS).agg(F.sum("f").alias("f"), F.grouping_id().alias("level"))
    levels = []
    for length in range(LONGEST + 1):
        # A NULL in the last word of its level is padding: that phrase belongs to a lower level.
        whole = F.col(WORDS[length - 1]).isNotNull() if length else F.lit(True)
        levels.append(F.when((F.col("level") == (1 << (LONGEST - length)) - 1) & whole, F.array(*WORDS[:length]).cast("array<string>")))
    return sums.select("lang", F.coalesce(*levels).alias("words"), "f").where("words IS NOT NULL")


def collocations(docs: DataFrame, min_count: int = 30, scale: int = 2_000_000, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` collocations of every language of `docs` (`text`, `lang`).

    Texts are lower-cased (A-Z), cut at punctuation and line ends, and then at spaces and tabs; a NULL
    text has no words and a NULL `lang` is `und`. A candidate has 2 to `LONGEST` words and occurs `a` >=
    `min_count` times. Cut in two parts that occur `l` and `r` times, it scores floor(scale * a / (l + r));
    its weakest cut counts, on ties the first. It goes if a longer candidate that contains it occurs at
    least `covered` per cent as often. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (words of the
    language) and `score`, ordered by score, `a` and phrase. No rows give no rows.
    """
    counts = shared(phrase_counts(cut_windows(docs, min_count)).where((F.col("f") >= min_count) | (F.size("words") == 0)))
    totals = counts.where("size(words) = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("size(words) > 0")
    candidates = phrases.where("size(words) > 1").withColumnRenamed("f", "a")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    parts = candidates.select("lang", "words", "a", cut).withColumns({
        "left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.lit(LONGEST))})
    for side, count in (("left", "l"), ("right", "r")):
        part = phrases.select("lang", F.col("words").alias(side), F.col("f").alias(count))
        parts = join_by_share(shared(parts), part, ["lang", side], count)
    # Products of counts can pass 64 bits, so they are decimals.
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {scale} DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (parts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))

    spans = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    inner = F.filter(F.array(*[F.when(F.size("words") >= max(start + size - 1, size + 1), F.slice("words", start, size))
                               for start, size in spans]), lambda words: words.isNotNull())
    longer = (candidates.select("lang", F.explode(inner).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "words"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")

    kept = kept.withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
