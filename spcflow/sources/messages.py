"""Message-broker records: schema, batch and streaming readers, and message identity.

A message carries ``key`` and ``value`` bytes plus broker metadata. Dumps of a topic may hold
the same message twice (a re-read offset range); such copies agree in every column, so a
message is identified by (topic, partition, offset) and kept once. Producer retries are
separate messages under new offsets and are not collapsed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

MESSAGE_IDENTITY = ("topic", "partition", "offset")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic dump (Parquet) with the declared message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        source_format: str = "parquet", options: dict[str, str] | None = None
                        ) -> DataFrame:
    """Streaming read of message records.

    ``source_format="kafka"`` with ``options`` such as ``kafka.bootstrap.servers`` and
    ``subscribe`` reads a live topic; the default reads a folder of Parquet files carrying the
    same columns, one micro-batch per ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.format(source_format)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if source_format == "kafka":
        return reader.load()
    reader = reader.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def distinct_messages(messages: DataFrame, identity: tuple[str, ...] = MESSAGE_IDENTITY) -> DataFrame:
    """Keep one row per message identity.

    Copies of a message agree in every column (and so do columns derived from them), so the
    rows are de-duplicated on all their columns, which must include ``identity``. That is a
    hash aggregation with keys only: it combines copies map-side and needs no sort, whereas
    keeping one row per identity with ``dropDuplicates(identity)`` carries the other columns as
    ``first`` buffers and falls back to a sort-based aggregation for text columns. The shuffle
    is hashed on all columns, the identity among them, so keys spread evenly.
    """
    missing = [c for c in identity if c not in messages.columns]
    if missing:
        raise ValueError(f"rows lack the identity columns {missing}")
    return messages.distinct()


def decoded(messages: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text (null stays null)."""
    return messages.withColumns({
        "key_text": F.col("key").cast("string"),
        "value_text": F.col("value").cast("string"),
    })
