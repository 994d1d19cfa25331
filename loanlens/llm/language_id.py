"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained online with follow-the-regularised-leader, whose L1 part keeps n-grams
without evidence at exactly zero; a temperature fitted on documents set aside turns the outputs into
probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SLOTS = 1 << 15
ORDERS = 3


@cache
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(c).isalpha() for c in range(0x110000)], points, 0).astype(np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and counts of the character n-grams (1 to `ORDERS`) of a whole text.

    Case is ignored, and everything but letters separates words. A text without letters has none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    points = _letters()[points]
    # One separator between words, so that runs of digits or marks do not weigh.
    points = points[(points > 0) | np.concatenate(([False], points[:-1] > 0))]
    if not points.any():
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.float32)
    counts, key = np.zeros(SLOTS, dtype=np.int64), np.zeros(len(points), dtype=np.uint32)
    for order in range(ORDERS):
        key = (key[:len(points) - order] ^ points[order:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(key >> np.uint32(17), minlength=SLOTS)
        if len(key) < 2:
            break
        key = key[:-1] + np.uint32(order + 1)
    slots = np.flatnonzero(counts)
    return slots.astype(np.int32), counts[slots].astype(np.float32)


@dataclass
class LanguageModel:
    """Weights per slot and language, inverse document frequencies and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((SLOTS, 0)))
    temperature: float = 1.0

    def vector(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of unit length, with damped counts."""
        values = np.log1p(counts) * self.rarity[slots]
        return values / (np.linalg.norm(values) + 1e-12)

    def outputs(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(slots, counts) @ self.weights[slots]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; `und` and 0 without letters or languages."""
        slots, counts = ngram_counts(text)
        if not len(slots) or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.outputs(slots, counts) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    power = np.exp(x - x.max(axis=-1, keepdims=True))
    return power / power.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, languages: list[str], rarity: np.ndarray,
        passes: int = 4, rate: float = 2.0, l1: float = 0.01, l2: float = 0.01, seed: int = 5) -> LanguageModel:
    """Train by follow-the-regularised-leader and calibrate on every fifth example, left out before.

    For every weight, `pull` holds the sum of its gradients less the share already spent, and
    `squares` the sum of squared gradients that sets its own step size.
    """
    model = LanguageModel(languages, rarity, np.zeros((SLOTS, len(languages))))
    order = np.random.default_rng(seed).permutation(len(examples))
    aside = order[::5] if len(order) >= 5 * len(languages) else order[:0]
    learned = np.setdiff1d(order, aside)
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for turn in range(passes):
        for i in np.random.default_rng([seed, turn]).permutation(learned):
            slots, counts = examples[i]
            values = model.vector(slots, counts)
            now, spent = pull[slots], squares[slots]
            weights = np.where(np.abs(now) <= l1, 0, (np.sign(now) * l1 - now) / ((1 + np.sqrt(spent)) / rate + l2))
            error = _softmax(values @ weights)
            error[targets[i]] -= 1
            slope = values[:, None] * error
            pull[slots] = now + slope - (np.sqrt(spent + slope ** 2) - np.sqrt(spent)) / rate * weights
            squares[slots] = spent + slope ** 2
    model.weights = np.where(np.abs(pull) <= l1, 0, (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(squares)) / rate + l2))
    if len(aside):
        outputs = np.stack([model.outputs(*examples[i]) for i in aside])
        loss = lambda t: -np.log(_softmax(outputs / t)[np.arange(len(aside)), targets[aside]] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.05, 20, 61), key=loss)
    return model


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram slot occurs, and how many texts there are, over all of `docs`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros(SLOTS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[ngram_counts(text)[0]] += 1
            texts += len(batch)
        found[SLOTS] = texts
        used = np.flatnonzero(found)
        yield pd.DataFrame({"slot": used, "texts": found[used]})

    rows = docs.select("text").mapInPandas(count, "slot int, texts long").groupBy("slot").agg(F.sum("texts")).collect()
    found = np.zeros(SLOTS + 1)
    for slot, texts in rows:  # one row per slot at most
        found[slot] = texts
    return found[:SLOTS], int(found[SLOTS])


def train(docs: DataFrame, max_documents: int = 4000) -> LanguageModel:
    """Learn the languages of `docs` (`doc_id`, `text`, `lang`); a NULL `lang` is no label.

    Document frequencies cover all labelled documents. The weights are fitted on about
    `max_documents` of them, the same number for each language, chosen by a hash of the id; a
    language with fewer gives all. Without labelled documents every prediction is `und`.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    totals = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    frequency, texts = document_frequencies(docs)
    rarity = np.log((1 + texts) / (1 + frequency)) + 1
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], rarity)
    each = max(1, max_documents // len(languages))
    limit = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, int(min(1.0, each / n) * 2**62))])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [ngram_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "slots": [s.tobytes() for s, _ in pairs], "counts": [c.tobytes() for _, c in pairs]})

    picked = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(2**62)) < limit[F.col("lang")])
    found = picked.mapInPandas(encode, "doc_id long, lang string, slots binary, counts binary").toPandas()
    found = found[found["slots"].str.len() > 0].sort_values("doc_id")
    examples = [(np.frombuffer(s, dtype=np.int32), np.frombuffer(c, dtype=np.float32))
                for s, c in zip(found["slots"], found["counts"])]
    return fit(examples, found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int), languages, rarity)


def identify(model: LanguageModel, text: Column) -> Column:
    """`lang` and `score` of a text column: the most likely language and its probability.

    NULL texts and texts without a letter are `und` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
