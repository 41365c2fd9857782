"""Document quality by attention over passages.

A document is a bag of passages of which only the document has a label.  Every passage is
encoded into a small vector; gated attention, learnt from the document labels alone, weighs
the passages; the weighted mean is scored.  A few passages of junk can so decide about a long
document, and every passage of every text is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.texts import map_texts

PASSAGE_WORDS = 32
ENCODED, GATED = 16, 8

# Kinds of bytes whose shares describe a passage: each ASCII symbol that junk is made of counts by
# itself, letters, digits and the parts of longer characters count together.
SYMBOLS = b" .,;:!?'\"-_|*#$%&/\\<>{}[]()=+@~^`"
KINDS = np.zeros(256, np.int64)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = 1, 2, 3, 4
for _k, _b in enumerate(SYMBOLS, 5):
    KINDS[_b] = _k
N_KINDS = 5 + len(SYMBOLS)
FEATURES = N_KINDS + 3


def passage_features(text: bytes) -> np.ndarray:
    """One row per passage of 32 words: shares of the kinds of bytes, mean word length, share of
    distinct words, share of words that repeat the word before.  A text without words has one
    row of zeros."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    starts = range(0, len(words), PASSAGE_WORDS)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    n_bytes = np.add.reduceat(lengths, starts)
    n_words = np.diff([*starts, len(words)])
    kinds = KINDS[np.frombuffer(b" ".join(words) + b" ", np.uint8)]
    cells = np.repeat(np.arange(len(starts)) * N_KINDS, n_bytes) + kinds
    out = np.zeros((len(starts), FEATURES), np.float32)
    out[:, :N_KINDS] = np.bincount(cells, minlength=len(starts) * N_KINDS).reshape(-1, N_KINDS) / n_bytes[:, None]
    out[:, N_KINDS] = n_bytes / n_words / 10
    out[:, N_KINDS + 1] = [len(set(words[i : i + PASSAGE_WORDS])) for i in starts] / n_words
    same = np.fromiter((a == b for a, b in zip(words, words[1:])), np.float64, len(words) - 1)
    out[:, N_KINDS + 2] = np.add.reduceat(np.concatenate([[0.0], same]), starts) / n_words
    return out


class AttentionModel:
    """h = tanh(x A + a); weights are the softmax over a document's passages of
    (tanh(h V) * sigmoid(h U)) w; the score is the logistic of (weighted mean of h) c + b."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"A": (FEATURES, ENCODED), "a": (ENCODED,), "V": (ENCODED, GATED), "U": (ENCODED, GATED), "w": (GATED,), "c": (ENCODED,), "b": (1,)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in "ab" else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["A"] + p["a"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * g) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        att = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(att[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(z @ p["c"] + p["b"])))
        return {"x": x, "sizes": sizes, "h": h, "t": t, "g": g, "att": att, "z": z, "score": score}

    def score(self, bags: Sequence[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return self._forward(np.concatenate(bags), starts)["score"]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 250, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Minimise the mean logistic loss over documents, both labels weighing the same in total."""
        x, y = np.concatenate(bags), labels.astype(float)
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
        p = self.weights
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            f = self._forward(x, starts)
            h, t, g, att, sizes = (f[k] for k in ("h", "t", "g", "att", "sizes"))
            d_out = (f["score"] - y) * weight
            d_z = np.repeat(d_out[:, None] * p["c"], sizes, axis=0)
            d_att = (d_z * h).sum(1)
            d_e = att * (d_att - np.repeat(np.add.reduceat(att * d_att, starts), sizes))
            d_t, d_g = (d_e[:, None] * p["w"] * o for o in (g * (1 - t**2), t * g * (1 - g)))
            d_h = (att[:, None] * d_z + d_t @ p["V"].T + d_g @ p["U"].T) * (1 - h**2)
            grads = {"A": f["x"].T @ d_h, "a": d_h.sum(0), "V": h.T @ d_t, "U": h.T @ d_g, "w": (t * g).T @ d_e, "c": f["z"].T @ d_out, "b": np.array([d_out.sum()])}
            for k, grad in grads.items():
                grad = grad + decay * p[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad**2
                p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def train(labelled: DataFrame, max_documents: int = 3000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label") -> AttentionModel:
    """Fit the model on ``labelled`` (id, text, label 0 or 1; rows with a null label are left out).
    At most ``max_documents`` rows are used, those with the smallest hash of their id; only their
    passage features reach the Spark driver.  Without any labelled row the model scores by its seed."""
    known = labelled.where(F.col(label_col).isNotNull()).select(
        F.struct(F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("int").alias("label")).alias("key"),
        F.col(text_col).alias("text"),
    )
    sample = known.orderBy(F.xxhash64("key.id"), "key.id").limit(max_documents)

    def task(batches: Iterator) -> Iterator[dict[str, pa.Array]]:
        for keys, texts in batches:
            bags = [passage_features(t).astype(np.float32).tobytes() for t in texts]
            yield {"key": keys, "bag": pa.array(bags, pa.binary())}

    rows = map_texts(sample, task, "key struct<id:string,label:int>, bag binary", "key", "text").collect()
    model = AttentionModel()
    if rows:
        rows.sort(key=lambda r: (r.key.id or "", r.key.label, bytes(r.bag)))
        bags = [np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in rows]
        model.fit(bags, np.array([r.key.label for r in rows]))
    return model


def scorer(model: AttentionModel, spark: SparkSession, text_col: str = "text") -> Column:
    """A column with each whole text's score: how likely its label is 1, from 0 to 1.  An empty or null
    text has a score too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bags = (passage_features(t) for t in texts)
            scores = [shared.value.score(part) for part in batched(bags, 256)]
            yield pd.Series(np.concatenate([np.zeros(0), *scores]))

    return score(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
