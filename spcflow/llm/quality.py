"""A quality classifier that learns from few labels by co-training two views of a document.

The content view reads the text's character n-grams and how far it can be compressed, which tells
repetitive text; the metadata view knows only where the page
comes from, its language tag and its layout (length, lines, length of lines). In each round either
view labels the unlabelled documents it is surest about, and the other view learns from them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spcflow.llm.language import learning_sample
from spcflow.llm.linear import (
    FEATURES,
    FtrlSoftmax,
    fit_temperature,
    inverse_document_frequencies,
    ngram_examples,
    ngram_scores,
    softmax,
    with_frequencies,
)
from spcflow.llm.text_batches import text_slices, texts_of
from spcflow.session import ship_package

METADATA_FEATURES = 1 << 12
#: Expected sizes of the training samples: labelled documents per label, and unlabelled ones.
LABELLED_PER_CLASS = 2000
UNLABELLED = 2000
ROUNDS = 3
#: Share of the unlabelled documents that a view passes on per round, and the least confidence.
PASSED_ON, CONFIDENT = 0.1, 0.9


#: Repetition features: 16 classes of length by 16 of compressed size.
REPETITION_FEATURES = 256


def repetition(text: str) -> int:
    """The repetition feature of a text: its length class and compressed share, each 0 to 15."""
    data = text.encode()
    share = len(zlib.compress(data, 1)) / max(1, len(data))
    return 16 * min(15, int(math.log2(len(data) + 1))) + min(15, int(16 * share))


def _content_examples(sample: pd.DataFrame, idf: np.ndarray) -> list:
    return [(np.append(features, np.uint32(FEATURES + repeated)), np.append(values, np.float32(1)))
            for repeated, (features, values) in zip(sample["_repetition"],
                                                    ngram_examples(sample, idf), strict=True)]


def metadata_columns(source: str, lang: str, text: str) -> list:
    """The metadata view as five feature numbers per document, computed without Python."""
    chars = F.coalesce(F.length(text), F.lit(0))
    lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"))), F.lit(0)) + 1
    facts = {"source": F.col(source), "lang": F.col(lang),
             "chars": F.floor(F.log2(chars + 1)), "lines": F.floor(2 * F.log2(lines)),
             "line_chars": F.floor(2 * F.log2(chars / lines + 1))}
    return [F.pmod(F.xxhash64(F.lit(name), F.coalesce(value.cast("string"), F.lit(""))),
                   F.lit(METADATA_FEATURES)).cast("int") for name, value in facts.items()]


def _co_train(content: list, metadata: list, labels: np.ndarray,
              rounds: int = ROUNDS) -> tuple[FtrlSoftmax, FtrlSoftmax]:
    """Fit both views; ``labels`` is 0 or 1, or -1 for unlabelled examples."""
    views = (content, metadata)
    sizes = (FEATURES + REPETITION_FEATURES, METADATA_FEATURES)
    known = [labels.copy(), labels.copy()]
    models = []
    for turn in range(rounds + 1):
        models = []
        for view, size, own in zip(views, sizes, known, strict=True):
            rows = np.flatnonzero(own >= 0)
            models.append(FtrlSoftmax(size, 2).fit([view[r] for r in rows], own[rows]))
        for teacher, pupil in ((0, 1), (1, 0)) if turn < rounds else ():
            open_rows = np.flatnonzero(known[pupil] < 0)
            if not len(open_rows):
                continue
            chances = softmax(models[teacher].scores([views[teacher][r] for r in open_rows]))
            for label in (0, 1):
                surest = np.argsort(-chances[:, label], kind="stable")
                surest = surest[:max(1, int(PASSED_ON * len(labels) / 2))]
                surest = surest[chances[surest, label] >= CONFIDENT]
                known[pupil][open_rows[surest]] = label
    return models[0], models[1]


def _metadata_weight(margins: np.ndarray, labels: np.ndarray) -> float:
    """How much the metadata view's calibrated margin (second row) counts beside the content
    view's, from 0 to 1: what makes the held-out labels most likely."""
    signs = 2 * labels - 1
    weights = np.linspace(0, 1, 21)
    losses = [np.logaddexp(0, -signs * (margins[0] + w * margins[1])).mean() for w in weights]
    return float(weights[int(np.argmin(losses))])


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  source: str = "source", lang: str = "lang", label: str = "quality",
                  threshold: float = 0.5) -> DataFrame:
    """One row per document: ``key``, ``score`` (probability of good quality), ``content_score``
    and ``metadata_score`` (each view's own), and ``keep`` (``score`` at least ``threshold``).

    ``labels`` holds ``key`` and ``label`` (0 or 1). The views are trained on hash samples of about
    ``LABELLED_PER_CLASS`` labelled documents per class and ``UNLABELLED`` others; a fifth of the
    labelled ones calibrates and blends them. Document frequencies and scores cover all documents.
    Null and empty texts score 0; with labels of one class or none all other texts score 1.
    Repeated rows are scored each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    truth = (labels.filter(F.col(label).isin(0, 1)).groupBy(key)
             .agg(F.min(label).cast("int").alias("_label")))
    facts = docs.select(key, text, F.array(*metadata_columns(source, lang, text)).alias("_facts"))
    chosen = learning_sample(truth, "_label", key, LABELLED_PER_CLASS)
    size = max(1, docs.count())
    spare = (docs.select(key).filter(F.pmod(F.xxhash64(key, F.lit("spare")), F.lit(1 << 30))
                                     < int(min(1, UNLABELLED / size) * (1 << 30)))
             .join(truth, key, "left_anti").distinct().withColumn("_label", F.lit(-1)))
    sample = with_frequencies(
        facts.filter(F.length(text) > 0)
        .join(F.broadcast(chosen.select(key, "_label").unionByName(spare)), key)
        .select("_label", "_facts", text), text, note=("_repetition", repetition)).toPandas()
    model = None
    if {0, 1} <= set(sample["_label"]):
        idf = inverse_document_frequencies(docs, text)
        model = spark.sparkContext.broadcast(_fit(sample, idf))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = texts_of(batch, text)
            filled = np.array([bool(t) for t in texts])
            columns = [filled.astype(float)] * 3
            if model is not None:
                table, repetition_weights, metadata_weights, share = model.value
                facts_of = np.array(batch.column("_facts").to_pylist())
                margins = np.column_stack([
                    ngram_scores(texts, table)[:, 0] + repetition_weights[
                        [repetition(t) for t in texts]],
                    metadata_weights[facts_of].sum(axis=1) + metadata_weights[-1]])
                total = margins @ [1.0, share]
                columns = [np.where(filled, 1 / (1 + np.exp(-np.clip(m, -30, 30))), 0.0)
                           for m in (total, *margins.T)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *map(pa.array, columns)],
                names=[key, "score", "content_score", "metadata_score"])

    kind = docs.schema[key].dataType.simpleString()
    return facts.mapInArrow(
        scored, f"`{key}` {kind}, score double, content_score double, metadata_score double"
    ).withColumn("keep", F.col("score") >= threshold)


def _fit(sample: pd.DataFrame, idf: np.ndarray) -> tuple:
    """Train on the sample. Returns what scoring needs: the content view's n-gram table and
    repetition weights, the metadata view's weights, and the share it has in the result."""
    labels = sample["_label"].to_numpy()
    content = _content_examples(sample, idf)
    metadata = [(np.array(f), np.ones(len(f))) for f in sample["_facts"]]
    apart = (labels >= 0) & (np.arange(len(labels)) % 5 == 0)
    rest = np.flatnonzero(~apart)
    models = _co_train([content[r] for r in rest], [metadata[r] for r in rest], labels[rest])
    margins, scaled = [], []
    for fitted, view in zip(models, (content, metadata), strict=True):
        scores = fitted.scores([view[r] for r in np.flatnonzero(apart)])
        weights = fitted.weights() / fit_temperature(scores, labels[apart])
        scaled.append(weights[:, 1] - weights[:, 0])
        margins.append([values @ scaled[-1][features] + scaled[-1][-1]
                        for features, values in (view[r] for r in np.flatnonzero(apart))])
    content_weights = scaled[0]
    return ((content_weights[:FEATURES] * idf)[:, None].astype(np.float32),
            content_weights[FEATURES:-1] + content_weights[-1], scaled[1],
            _metadata_weight(np.array(margins), labels[apart]))
