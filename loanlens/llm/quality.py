"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its character make-up and word
repetition; a gated attention layer, learned from document labels alone, weighs the passages, and
the weighted sum of their encodings gives the document's score. One bad part of a long document can
so decide its label without any passage ever being labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 50
# Kinds of bytes, by the characters they hold; further kinds are other ASCII and non-ASCII bytes.
KINDS = [b" \t\r\v\f", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
         b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#$%&*@^~+=_", b"<>/\\{}[]"]
KIND_OF = np.full(256, len(KINDS), dtype=np.int64)
KIND_OF[128:] = len(KINDS) + 1
for _kind, _members in enumerate(KINDS):
    KIND_OF[list(_members)] = _kind
FEATURES = len(KINDS) + 2 + 3
ENCODED, GATES = 16, 8


def passage_features(text: bytes | None) -> np.ndarray:
    """One row per passage of `PASSAGE_WORDS` words: shares of byte kinds, share of distinct words,
    word length, passage length. A text without words is one passage of zeros."""
    text = text or b""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), dtype=np.float32)
    kinds = KIND_OF[np.frombuffer(text, dtype=np.uint8)]
    blank = kinds <= 1
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))[::PASSAGE_WORDS]
    passage = np.zeros(len(text), dtype=np.int64)
    passage[starts[1:]] = 1
    width = len(KINDS) + 2
    counts = np.bincount(np.cumsum(passage) * width + kinds, minlength=len(starts) * width).reshape(-1, width)
    parts = [words[i:i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)]
    sizes = np.array([len(p) for p in parts])
    distinct = np.array([len(set(p)) for p in parts])
    length = counts[:, 2:].sum(axis=1) / sizes
    return np.column_stack([counts / counts.sum(axis=1, keepdims=True), distinct / sizes,
                            np.log1p(length), np.log1p(sizes)]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Feature scaling and the weights of encoder, attention and output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Layers for passages `rows`; `first` holds the index of each document's first passage."""
        w = self.weights
        x = (rows - self.mean) / self.scale
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(code @ w["signal"]), _sigmoid(code @ w["gate"])
        raw = (signal * gate) @ w["attend"]
        sizes = np.diff(np.append(first, len(rows)))
        power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), sizes))
        share = power / np.repeat(np.add.reduceat(power, first), sizes)
        pooled = np.add.reduceat(share[:, None] * code, first)
        return {"x": x, "code": code, "signal": signal, "gate": gate, "sizes": sizes, "share": share,
                "pooled": pooled, "score": _sigmoid(pooled @ w["out"] + w["out_bias"])}

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores of whole texts, 0 to 1."""
        if not len(texts):
            return np.zeros(0)
        bags = [passage_features(t) for t in texts]
        first = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
        return self.forward(np.concatenate(bags), first)["score"].astype(float)


def fit(bags: list[np.ndarray], labels: np.ndarray, importance: np.ndarray,
        steps: int = 250, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit all layers together by Adam on the weighted log loss of the document labels."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES), dtype=np.float32)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    zeros = lambda *shape: np.zeros(shape, dtype=np.float32)
    w = {"encode": draw(FEATURES, ENCODED), "encode_bias": zeros(ENCODED), "signal": draw(ENCODED, GATES),
         "gate": draw(ENCODED, GATES), "attend": draw(GATES), "out": zeros(ENCODED), "out_bias": zeros(1)}
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3, w)
    if not bags:
        return model
    first = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
    importance = importance / importance.sum()
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    for step in range(1, steps + 1):
        s = model.forward(rows, first)
        error = (importance * (s["score"] - labels)).astype(np.float32)
        pull = np.repeat(error[:, None] * w["out"], s["sizes"], axis=0)
        along = (pull * s["code"]).sum(axis=1)
        inner = s["share"] * (along - np.repeat(np.add.reduceat(s["share"] * along, first), s["sizes"]))
        signal = inner[:, None] * w["attend"] * s["gate"] * (1 - s["signal"] ** 2)
        gate = inner[:, None] * w["attend"] * s["signal"] * s["gate"] * (1 - s["gate"])
        code = (s["share"][:, None] * pull + signal @ w["signal"].T + gate @ w["gate"].T) * (1 - s["code"] ** 2)
        slopes = {"encode": s["x"].T @ code, "encode_bias": code.sum(axis=0), "signal": s["code"].T @ signal,
                  "gate": s["code"].T @ gate, "attend": (s["signal"] * s["gate"]).T @ inner,
                  "out": s["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + decay * w[k]
            mean, square = moment[k]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            w[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 6000) -> QualityModel:
    """Learn quality from labelled documents.

    `labels` has `doc_id` and `quality` (0 or 1; NULL is no label; of several the lowest counts). At most about `max_documents`
    labelled documents, half for each label, chosen by a hash of their id, are read and weighted
    back to the label's share. Without any label the model scores every text 0.5.
    """
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    share = {k: min(1.0, max_documents / 2 / n) for k, n in counts.items()}
    if not share:
        return fit([], np.zeros(0), np.zeros(0))
    limit = F.create_map(*[F.lit(x) for k, v in share.items() for x in (k, int(v * 2**62))])
    picked = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(2**62)) < limit[F.col("quality")])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "rows": [passage_features(t).tobytes() for t in batch["text"]]})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = (texts.join(F.broadcast(picked), "doc_id")  # at most about max_documents rows
             .mapInPandas(encode, "doc_id long, quality int, rows binary").toPandas().sort_values("doc_id"))
    bags = [np.frombuffer(r, dtype=np.float32).reshape(-1, FEATURES) for r in found["rows"]]
    return fit(bags, found["quality"].to_numpy(), (1 / found["quality"].map(share)).to_numpy())


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of a text column, 0 to 1; higher means that label 1 is likelier. NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)))

    return score(text.cast("binary"))
