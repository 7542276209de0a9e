"""Sparse linear text classifiers: hashed character n-grams weighted by TF-IDF, and multinomial
logistic regression trained by follow-the-regularised-leader with elastic-net penalties."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spcflow.llm.text_batches import text_slices, texts_of

#: Hashed n-grams fall into this many features.
FEATURES = 1 << 17
ORDERS = (1, 2, 3)
_EDGE = "\n" * (max(ORDERS) - 1)
#: Feature values are term frequencies times inverse document frequencies times this scale.
_SCALE = 10.0


def ngram_features(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram order the feature number at every position of the joined texts, and where
    each text starts. Texts are set apart by line ends, so no n-gram spans two of them."""
    joined = _EDGE + _EDGE.join(texts) + _EDGE
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(_EDGE)
    starts = np.cumsum(sizes) - sizes
    positions = len(codes) - len(_EDGE)
    orders, value = [], np.zeros(positions, np.uint32)
    for order in range(1, max(ORDERS) + 1):
        value = (value + codes[order - 1:order - 1 + positions]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        if order in ORDERS:
            orders.append(value & np.uint32(FEATURES - 1))
    return orders, starts


def ngram_scores(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Sum the table's rows (weight times inverse document frequency) over each text's n-grams,
    as mean per position: one row of class scores per text."""
    orders, starts = ngram_features(texts)
    total = sum(np.add.reduceat(table[features], starts, axis=0) for features in orders)
    sizes = np.diff(np.append(starts, len(orders[0])))
    return _SCALE * total / sizes[:, None]


def with_frequencies(docs: DataFrame, text: str = "text", fold_case: bool = False,
                     note: tuple[str, Callable[[str], int]] | None = None) -> DataFrame:
    """``docs`` with each whole text replaced by its n-grams: ``features`` (32-bit feature numbers)
    and ``frequencies`` (32-bit floats), both binary. Null texts count as empty. ``note`` names a
    further column and the function of a text that fills it."""
    others = [c for c in docs.columns if c != text]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found, texts = [], texts_of(batch, text)
            for value in texts:
                orders, _ = ngram_features([value.lower() if fold_case else value])
                features, counts = np.unique(np.concatenate(orders), return_counts=True)
                found.append((features.astype("<u4").tobytes(),
                              (_SCALE * counts / len(orders[0])).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others),
                 *(pa.array(column, pa.binary()) for column in zip(*found, strict=True)),
                 *([pa.array(map(note[1], texts), pa.int32())] if note else [])],
                names=[*others, "features", "frequencies", *([note[0]] if note else [])])

    schema = StructType([docs.schema[c] for c in others]).add("features", "binary").add(
        "frequencies", "binary")
    if note:
        schema = schema.add(note[0], "integer")
    return docs.select(*others, text).mapInArrow(counted, schema)


def ngram_examples(sample: pd.DataFrame, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collected rows of ``with_frequencies`` as (feature numbers, TF-IDF values), for training."""
    examples = []
    for found, shares in zip(sample["features"], sample["frequencies"], strict=True):
        features = np.frombuffer(found, "<u4")
        examples.append((features, (np.frombuffer(shares, "<f4") * idf[features]).astype("<f4")))
    return examples


def inverse_document_frequencies(docs: DataFrame, text: str = "text",
                                 fold_case: bool = False) -> np.ndarray:
    """log((1 + documents) / (1 + documents with the feature)) over all rows of ``docs``.

    Every task counts in an array of fixed size and sends one row per feature it has seen, so
    what moves is bounded by the number of tasks, and the result by the number of features."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, seen = np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES, bool)
        for batch in text_slices(batches, text):
            texts = texts_of(batch, text)
            orders, starts = ngram_features([t.lower() for t in texts] if fold_case else texts)
            frequency[FEATURES] += len(texts)
            for start, end in zip(starts, [*starts[1:], len(orders[0])], strict=True):
                for features in orders:
                    seen[features[start:end]] = True
                present = np.flatnonzero(seen)
                frequency[present] += 1
                seen[present] = False
        present = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(frequency[present])],
                                         names=["feature", "documents"])

    rows = (docs.select(text).mapInArrow(counted, "feature long, documents long")
            .groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas())
    frequency = np.zeros(FEATURES + 1)
    frequency[rows["feature"].to_numpy(np.int64)] = rows["documents"]
    return np.log((1 + frequency[-1]) / (1 + frequency[:-1]))


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


class FtrlSoftmax:
    """Multinomial logistic regression over sparse examples, one update per example, with a
    learning rate per weight and L1 and L2 penalties that keep unhelpful weights at zero."""

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 0.005,
                 l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros((features + 1, classes))  # the last row belongs to the constant
        self.energy = np.zeros((features + 1, classes))

    def weights(self, rows=slice(None)) -> np.ndarray:
        pull, energy = self.pull[rows], self.energy[rows]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(energy)) / self.rate + self.l2)

    def fit(self, examples: list, labels: np.ndarray, epochs: int = 3, seed: int = 7):
        order = np.random.default_rng(seed)
        constant = len(self.pull) - 1
        for _ in range(epochs):
            for at in order.permutation(len(examples)):
                features, values = examples[at]
                rows, values = np.append(features, constant), np.append(values, 1.0)
                weights = self.weights(rows)
                error = softmax(values @ weights)
                error[labels[at]] -= 1
                slope = values[:, None] * error
                grown = self.energy[rows] + slope * slope
                step = (np.sqrt(grown) - np.sqrt(self.energy[rows])) / self.rate
                self.pull[rows] += slope - step * weights
                self.energy[rows] = grown
        return self

    def scores(self, examples: list) -> np.ndarray:
        weights = self.weights()
        return np.array([values @ weights[features] + weights[-1] for features, values in examples]
                        ).reshape(len(examples), weights.shape[1])


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes softmax(scores / temperature) most likely on held-out rows."""
    if not len(labels):
        return 1.0
    temperatures = np.geomspace(0.05, 20, 120)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
              for t in temperatures]
    return float(temperatures[int(np.argmin(losses))])
