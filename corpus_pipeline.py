"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder), works on everything its predecessor kept, and
returns what goes on. All but the last return the columns of ``documents``. Documents without text are
rejected by the first stage, repeated rows are merged by the third, and empty tables stay empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.config import BROADCAST_MAX_ROWS
from spcflow.llm.language import UNDETERMINED, identify_language
from spcflow.llm.packing import pack_documents
from spcflow.llm.quality import score_quality
from spcflow.llm.repeats import remove_repeats
from spcflow.llm.similarity_join import join_similar
from spcflow.operators.joins import bounded_broadcast
from spcflow.session import stage

#: Documents whose language is less certain than this are rejected.
LEAST_LANGUAGE_SCORE = 0.4


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents less the rejected ids. The ids are sent to the texts if they are few enough,
    so the texts need not move."""
    ids = stage(rejected.select("doc_id"), "rejected")
    return docs.join(bounded_broadcast(ids, BROADCAST_MAX_ROWS), "doc_id", "left_anti").select(
        docs.columns)


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents without text in a recognisable language."""
    found = identify_language(docs, learn_from=F.lit(True))
    return _without(docs, found.filter((F.col("lang_pred") == UNDETERMINED)
                                       | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents of poor quality."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return _without(docs, score_quality(docs, labels).filter(~F.col("keep")))


def _one_per_id(docs: DataFrame) -> DataFrame:
    """One row per document id: of rows that share one, the greatest. Other rows do not move."""
    shared = stage(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared_ids")
    if shared.isEmpty():
        return docs
    ids = bounded_broadcast(shared, BROADCAST_MAX_ROWS)
    merged = docs.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max(F.struct(*docs.columns)).alias("row")).select("row.*")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns).unionByName(merged)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id. Repeated rows
    of it are one document."""
    single = _one_per_id(docs)
    return _without(single, join_similar(single).filter("doc_id <> component_id"))


def without_torn_characters(text: Column) -> Column:
    """Text from bytes that cuts may have split characters of: what is left of those goes. Replacement
    characters that were there before stay, so they are spelt differently while torn ones are found."""
    spelt = F.replace(F.replace(text, F.lit("\x1a"), F.lit("\x1aA")), F.lit("\ufffd"), F.lit("\x1aF"))
    whole = F.replace(F.make_valid_utf8(spelt), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\x1aF"), F.lit("\ufffd")), F.lit("\x1aA"), F.lit("\x1a"))


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents left without text go. All other texts
    stay as they are."""
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, without_torn_characters(kept)).otherwise(kept)
    cut = (remove_repeats(docs, keep_row=True).filter(F.octet_length("kept") > 0)
           .select("row.*", text.alias("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language", language), ("quality", quality), ("near_duplicates", near_duplicates),
          ("repeated_passages", repeated_passages), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written as Parquet and read
    again, so a lost executor never sends the work back to the start."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name)
    return docs
