"""Scoring toxicity by how well two dictionaries compress a text.

One Zstandard dictionary is trained on ordinary text. The other one is trained on
toxic text, less the words that are as common in ordinary text, as most of a toxic
document is ordinary. The ordinary dictionary follows it, so that both know the
same ordinary language. Each window of a text is compressed with both. Where
the toxic dictionary saves bytes, the window holds such wording. A logistic
curve, fitted to labelled documents, turns a text's savings into a score, so 0.5
is the threshold between the labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sightline.llm.memory import returns_memory

#: Bytes from one window to the next, bytes that a window shares with the next, and bytes of the two dictionaries.
WINDOW = 256
OVERLAP = 16
ORDINARY_BYTES, TOXIC_BYTES = 8192, 2048
#: Bytes of the pieces that the toxic dictionary is put together from, and of the strings that they are chosen by.
PIECE, STRING = 20, 8
#: Labelled documents that the model is fitted to.
SAMPLE_DOCUMENTS = 10_000
#: The toxic dictionary is trained on words that are so many times likelier in toxic documents, and in three of them.
LIFT, RECURRING = 4.0, 3


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, and a logistic curve over a text's savings."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _normal(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace")


def toxic_dictionary(texts: Sequence[bytes], toxic: Sequence[float]) -> bytes:
    """A dictionary trained on the toxic texts, less their ordinary words; empty if nothing is left.

    Too little text to train on is the dictionary itself.
    """
    counts = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        counts[int(label)].update(set(text.split()))
    ratio = LIFT * sum(toxic) / max(1, len(toxic) - sum(toxic))
    telling = {word for word, n in counts[1].items() if n >= RECURRING and n >= ratio * (counts[0][word] + 1)}
    left = [b" ".join([b"", *(w for w in text.split() if w in telling), b""]) for text, label in zip(texts, toxic) if label]
    left = [text for text in left if len(text) > STRING]
    try:
        return zstandard.train_dictionary(TOXIC_BYTES, left, k=PIECE, d=STRING).as_bytes()
    except zstandard.ZstdError:
        return b"".join(left)[-TOXIC_BYTES:]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=15, hash_log=15, search_log=3, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_LAZY)
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)


def savings(text: bytes, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Bytes that the toxic dictionary saves in each window of ``text``."""
    plain, other = _compressor(ordinary).compress, _compressor(toxic).compress
    windows = (text[i:i + WINDOW + OVERLAP] for i in range(0, max(1, len(text)), WINDOW))
    return np.array([len(plain(w)) - len(other(w)) for w in windows])


def _features(text: bytes, ordinary: bytes, toxic: bytes) -> list[float]:
    saved = savings(text, ordinary, toxic)
    windows = (len(text) + 200) / WINDOW
    return [min(saved.max(), 20) / 10, saved.clip(0).sum() / windows / 10, saved.sum() / windows / 10,
            (saved >= 3).sum() / windows, (saved >= 6).sum() / windows, math.log1p((saved >= 5).sum()),
            math.log(windows), 1.0]


def fit(texts: Sequence[str | None], toxic: Sequence[int]) -> ToxicityModel:
    """Train the dictionaries and the curve. Repeated texts count once.

    With fewer than two labels, or too little text to train a dictionary on, the
    model gives every text the share of toxic ones.
    """
    labels = dict(zip((_normal(t) for t in texts), toxic))
    samples, marks = list(labels), np.array(list(labels.values()), dtype=float)
    share = (marks.sum() + 0.5) / (len(marks) + 1)
    level = (0.0,) * 7 + (math.log(share / (1 - share)),)
    windows = [t[i:i + WINDOW] for t, mark in labels.items() if not mark for i in range(0, len(t), WINDOW)]
    if not 0 < marks.sum() < len(marks) or len(windows) < 100:
        return ToxicityModel(b" " * 16, b" " * 16, level)
    ordinary = zstandard.train_dictionary(ORDINARY_BYTES, windows).as_bytes()
    dictionary = toxic_dictionary(samples, marks) + ordinary
    x = np.array([_features(t, ordinary, dictionary) for t in samples])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(slope, x.T @ (marks - p) - 0.1 * weights)
    return ToxicityModel(ordinary, dictionary, tuple(weights.tolist()))


def fit_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
               documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit a model to the labelled rows of ``docs``, or to ``documents`` of them by hash if there are more.

    ``labels`` has ``key`` and ``label``; rows where either is null are left out. The
    sample is drawn from the labels alone, so only its few ids meet the texts.
    Whole texts count.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("labelled"), F.col(label).cast("int").alias("label"),
        (F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)).alias("order"))
    share = documents / max(1, known.count())
    sample = known.where(F.col("order") < share).orderBy("order", "labelled", "label").limit(documents)
    rows = (docs.select(F.col(key).alias("labelled"), F.col(text).alias("text"))
            .join(F.broadcast(sample), "labelled")
            .orderBy("order", "text").limit(documents).toPandas())
    return fit(rows["text"].tolist(), rows["label"].tolist())


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """The score of each whole text, 0 to 1. A null text counts as empty."""
    weights = np.array(model.weights)

    @F.pandas_udf(DoubleType())
    @returns_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            totals = [float(np.dot(_features(_normal(t), model.ordinary, model.toxic), weights)) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(totals, -30, 30))), dtype="float64")

    return score(text)
