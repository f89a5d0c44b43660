"""Toxicity scores from character n-grams with naive Bayes feature scales.

The classifier is linear over the character n-grams of a text and the longer
beginnings of its words, hashed into a fixed number of features. A feature grows
with the logarithm of how often it occurs, since an insult that is also part of
harmless words shows by its repeats. Each feature is scaled by the log ratio of
its frequencies in toxic and in harmless texts, then a logistic regression is
fitted on the scaled features of a bounded, balanced sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import add_columns, read_table

SIZES = (3, 4, 5)           # characters per n-gram
STARTS = (4, 5, 6, 7, 8)    # characters from the first one of a word
FEATURES = 1 << 20
SAMPLE_PER_CLASS = 1500     # labelled texts that the model is fitted on
CHARS_AT_ONCE = 1 << 20
LEVELS = 1 << 11            # steps of a feature's amount, packed below its number
STEP = 0.0125               # width of a step; the last one stands for e^25 occurrences


class Grams:
    """The hashed n-grams and word beginnings of a text; scratch memory is reused."""

    def __init__(self, sizes=SIZES, starts=STARTS, features: int = FEATURES):
        self._sizes, self._starts, self._features = sizes, starts, features
        self._last = np.zeros(features, dtype=np.int64)
        self._count = np.zeros(features, dtype=np.int64)

    def _hashed(self, letters: Iterable[np.ndarray], n: int, seed: int) -> np.ndarray:
        """Hash ``n`` n-grams, given their first characters, their second ones and so on."""
        value = np.full(n, seed, dtype=np.uint32)
        for letter in letters:
            value = value * np.uint32(0x9E3779B1) + letter
            value ^= value >> np.uint32(15)
        return (value % np.uint32(self._features)).astype(np.int64)

    def _slots(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
        begins = ~blank
        begins[1:] &= blank[:-1]
        for first in range(0, len(chars), CHARS_AT_ONCE):
            for size in self._sizes:
                end = min(first + CHARS_AT_ONCE, len(chars) - size + 1)
                if end > first:
                    yield self._hashed((chars[first + k:end + k] for k in range(size)), end - first, size)
            words = first + np.flatnonzero(begins[first:first + CHARS_AT_ONCE])
            for size in self._starts:
                at = words[words <= len(chars) - size]
                yield self._hashed((chars[at + k] for k in range(size)), len(at), 100 + size)

    def _distinct(self, slots: np.ndarray) -> np.ndarray:
        """Each slot once: the place where it stands last."""
        order = np.arange(len(slots))
        self._last[slots] = order
        return slots[self._last[slots] == order]

    def of(self, text: bytes | None) -> np.ndarray:
        """The distinct features and how often each occurs, packed for ``unpacked``."""
        chars = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le", "surrogatepass"),
                              dtype=np.uint32)
        found = [np.zeros(0, dtype=np.int64)]
        for slots in self._slots(chars):
            np.add.at(self._count, slots, 1)
            found.append(self._distinct(slots))
        slots = self._distinct(np.concatenate(found))
        counts = self._count[slots]
        self._count[slots] = 0
        return (slots * LEVELS + np.rint(np.log(counts) / STEP).astype(np.int64)).astype(np.int32)


def unpacked(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each feature, and 1 plus the logarithm of how often it occurs."""
    return grams // LEVELS, 1 + grams % LEVELS * STEP


@dataclass(frozen=True)
class Model:
    """The log odds of a text are ``bias`` plus its features times their weights."""

    weights: np.ndarray
    bias: float

    def score(self, grams: np.ndarray) -> float:
        slots, amounts = unpacked(grams)
        odds = self.bias + float((self.weights[slots] * amounts).sum())
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def fit(rows: list[np.ndarray], labels: np.ndarray, share: float, features: int = FEATURES,
        steps: int = 200, decay: float = 1e-3) -> Model:
    """Fit the scaled logistic regression; ``share`` is the true share of label 1."""
    prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(features, dtype=np.float32), prior)
    texts, total = np.ones((2, features)), np.ones((2, features))
    for grams, label in zip(rows, labels.astype(int), strict=True):
        slots, amounts = unpacked(grams)
        texts[label, slots] += 1
        total[label, slots] += amounts

    def ratio(harmless, toxic):
        return np.log(toxic / toxic.sum()) - np.log(harmless / harmless.sum())
    # Left out: features seen in fewer than three texts, and those whose ratio of
    # texts is within one standard error of even, which say nothing about the label.
    telling = (texts.sum(axis=0) >= 5) & (np.abs(ratio(*texts)) > np.sqrt((1 / texts).sum(axis=0)))
    used = np.flatnonzero(telling)
    if not len(used):
        return Model(np.zeros(features, dtype=np.float32), prior)
    scale, place = ratio(*total)[used], np.cumsum(telling) - 1
    kept = [grams[telling[grams // LEVELS]] for grams in rows]
    row = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
    slots, amounts = unpacked(np.concatenate(kept))
    column = place[slots]
    value = amounts * scale[column]

    def forward(w):
        return np.bincount(row, w[column] * value, minlength=len(labels))

    def back(error):
        return np.bincount(column, error[row] * value, minlength=len(used))

    # The largest curvature, found by power iteration, sets the step length.
    probe, curve = np.abs(scale) + 1e-9, 1.0
    for _ in range(8):
        probe /= np.linalg.norm(probe)
        probe = back(forward(probe)) / len(labels)
        curve = np.linalg.norm(probe)
    rate = 1 / (0.3 * (curve + 1) + decay)
    weights = ahead = np.zeros(len(used))
    bias = 0.0
    for step in range(steps):
        odds = bias + forward(ahead)
        error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels) / len(labels)
        new = ahead - rate * (back(error) + decay * ahead)
        ahead, weights = new + step / (step + 3) * (new - weights), new
        bias -= error.sum()
    whole = np.zeros(features, dtype=np.float32)
    whole[used] = weights * scale
    sampled = labels.mean()
    return Model(whole, bias + prior - float(np.log(sampled / (1 - sampled))))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on up to ``per_class`` labelled texts of each class, chosen by id hash.

    Labels other than 0 and 1 are ignored. Without both classes every text gets
    the share of label 1.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("__label"))
    counts = {r["__label"]: r["count"] for r in known.groupBy("__label").count().collect()}
    picked = None
    for label in (0, 1):
        part = (known.where(F.col("__label") == label)
                .orderBy(F.xxhash64(id_col), id_col).limit(per_class))
        picked = part if picked is None else picked.union(part)
    # Rows that repeat an id count once, so the sample keeps its bound.
    sample = (docs.select(id_col, text_col).join(F.broadcast(picked), id_col)
              .groupBy(id_col, "__label").agg(F.min(text_col).alias(text_col)))

    def start():
        grams = Grams()
        return lambda texts: [[grams.of(t) for t in texts]]
    rows = (add_columns(sample.select("__label", text_col), text_col,
                        {"grams": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))}, start)
            .select("__label", "grams").toArrow())
    grams = [g.values.to_numpy() for g in rows["grams"]]
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit(grams, rows["__label"].to_numpy().astype(np.float64), share)


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1). A NULL or empty text scores like one without n-grams."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        grams = Grams()
        return lambda texts: [[held.value.score(grams.of(t)) for t in texts]]
    return add_columns(docs, text_col, {"score": (T.DoubleType(), pa.float64())}, start)


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """A fixed fifth of the ids, never used for fitting."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~is_held_out())
    scored = score_texts(docs, train(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
