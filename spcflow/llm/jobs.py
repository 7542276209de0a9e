"""Ready-made jobs: each takes (spark, tables folder), applies one operator with production
parameters to its whole table, and returns the full result. Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.llm.bpe import encode_and_decode
from spcflow.llm.collocations import mine_collocations
from spcflow.llm.fingerprints import fingerprint_documents
from spcflow.llm.language import identify_language
from spcflow.llm.licenses import scan_licenses
from spcflow.llm.outliers import judge_texts
from spcflow.llm.packing import pack_documents
from spcflow.llm.quality import score_quality
from spcflow.llm.repeats import remove_repeats
from spcflow.llm.similarity_join import join_similar
from spcflow.llm.token_counts import count_tokens
from spcflow.llm.vector_search import top_inner_products


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, to see how far a fingerprint survives
    the loss of half a text and how seldom unrelated neighbours look alike."""
    return fingerprint_documents(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth embedding."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"),
                              is_query=F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A fifth of the documents, by a checksum of their id, is
    kept out of training and marked, to measure accuracy on."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predicted = identify_language(docs, learn_from=~held_out)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def word_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the word-level vocabulary and decode it again; digests of the
    ids and of the decoded text tell whether two runs or two encoders agree."""
    coded = encode_and_decode(_table(spark, tables_dir, "documents"),
                              _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, and which to keep."""
    return score_quality(_table(spark, tables_dir, "documents"),
                         _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return join_similar(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry license or copyright notices, where, and which licenses."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens with little padding."""
    return pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 4096 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once passages of 100 bytes that occur earlier are removed."""
    cut = remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_collocations(_table(spark, tables_dir, "documents"))


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have ordinary statistics for their language and source."""
    return judge_texts(_table(spark, tables_dir, "documents"))
