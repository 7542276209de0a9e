"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], SCHEMA)


def _prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(words))


def test_repeated_rows_survive_once(spark):
    first, other = _prose(1), _prose(2)
    docs = _documents(spark, [(1, first), (1, first), (2, first), (3, other)])
    single = corpus_pipeline.near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in single.collect()) == [(1, first), (3, other)]
    left = corpus_pipeline.repeated_passages(spark, single, "")
    assert left.exceptAll(single).count() == 0 and left.count() == 2


def test_clean_texts_stay_as_they_are(spark):
    clean = "a � b \x1aF \x1a " + _prose(3)
    passage = "é" + _prose(4, 40)
    cut = "x�y \x1aA " + passage + " end"
    docs = _documents(spark, [(1, clean), (2, passage), (3, cut)])
    found = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert found[1] == clean and found[2] == passage
    assert found[3].startswith("x�y \x1aA") and found[3].endswith("end") and len(found[3]) < 30


def test_torn_characters_go(spark):
    row = spark.range(1).select(corpus_pipeline.without_torn_characters(
        F.unhex(F.lit("61C3EFBFBD62A9")).cast("string")).alias("text")).first()
    assert row.text == "a�b"


def test_no_documents(spark):
    docs = _documents(spark, [])
    for name, stage in corpus_pipeline.STAGES[2:4]:
        assert stage(spark, docs, "").count() == 0, name
