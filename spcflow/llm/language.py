"""Language identification learnt from the documents that carry a language tag."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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

UNDETERMINED = "und"
#: Expected number of training documents per language.
SAMPLE_PER_LANGUAGE = 1500


def learning_sample(labelled: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if fewer), chosen by a hash of the key."""
    counts = labelled.groupBy(label).count().collect()
    if not counts:
        return labelled.limit(0)
    share = F.coalesce(*[F.when(F.col(label) == row[label], F.lit(per_label / row["count"]))
                         for row in counts])
    return labelled.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20))
                           < share * (1 << 20))


def identify_language(docs: DataFrame, learn_from: Column, key: str = "doc_id",
                      text: str = "text", lang: str = "lang",
                      per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """One row per document: ``key``, ``lang_pred`` (one of the tags seen in training) and
    ``score``, its calibrated probability.

    ``learn_from`` selects the rows whose text and tag may be learnt from; predictions use text
    alone. Document frequencies cover all those rows; the weights are fitted on a hash sample of
    about ``per_language`` rows per tag, the temperature on a fifth of it left out of the fit.
    Texts that are null or hold no letter are ``und`` with score 1; without any tagged row every
    text is ``und`` with score 0. Repeated rows are predicted each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tagged = docs.filter(learn_from & F.col(lang).isNotNull() & F.col(text).isNotNull())
    sample = with_frequencies(
        learning_sample(tagged.select(key, text, lang), lang, key, per_language)
        .select(text, lang), text, fold_case=True).toPandas()
    languages = sorted(sample[lang].unique())
    model = None
    if languages:
        idf = inverse_document_frequencies(tagged, text, fold_case=True)
        examples = ngram_examples(sample, idf)
        labels = np.searchsorted(languages, sample[lang])
        apart = np.arange(len(labels)) % 5 == 0
        classifier = FtrlSoftmax(FEATURES, len(languages)).fit(
            [e for e, out in zip(examples, apart, strict=True) if not out], labels[~apart])
        temperature = fit_temperature(classifier.scores(
            [e for e, out in zip(examples, apart, strict=True) if out]), labels[apart])
        weights = classifier.weights() / temperature
        model = spark.sparkContext.broadcast(
            ((weights[:-1] * idf[:, None]).astype(np.float32), weights[-1]))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = [t.lower() for t in texts_of(batch, text)]
            legible = np.array([any(map(str.isalpha, t)) for t in texts])
            if model is None:
                names, sure = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            else:
                table, constant = model.value
                chances = softmax(ngram_scores(texts, table) + constant)
                names = np.where(legible, np.array(languages, object)[chances.argmax(axis=1)],
                                 UNDETERMINED)
                sure = np.where(legible, chances.max(axis=1), 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(names, pa.string()), pa.array(sure)],
                names=[key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        predicted, f"`{key}` {kind}, lang_pred string, score double")
