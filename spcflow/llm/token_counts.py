"""Token counts per document under a sentencepiece model, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spcflow.llm.text_batches import text_slices, texts_of
from spcflow.session import ship_package

CHUNK_CHARS = 1 << 16
ENCODE_BYTES = 1 << 20
SPACE = "▁"  # how the pieces of a vocabulary write a space


@lru_cache(maxsize=2)
def _processor(model: bytes):
    """The encoder of a model, and whether texts may be cut before a space: no piece may run
    from a word into the next space, and a text's start must read like a word after a space."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    whole, first, rest = encoder.encode(["a  b", "a", " b"])
    return encoder, whole == first + rest and not any(
        re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)


def cut_at_spaces(text: str, size: int = CHUNK_CHARS) -> list[str]:
    """Cut a text into parts of at least ``size`` characters whose token counts add up to the
    whole text's. A cut takes away the one space that the encoder puts before each part."""
    parts, start = [], 0
    while len(text) - start > size:
        at = text.find(" ", start + size)
        while at > 0 and text[at - 1] in (" ", SPACE):
            at = text.find(" ", at + 1)
        if at < 0 or at + 1 == len(text):
            break
        parts.append(text[start:at])
        start = at + 1
    parts.append(text[start:])
    return parts


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``max_tokens``).

    Texts are encoded in groups of about a megabyte, whatever their number, and texts beyond
    ``CHUNK_CHARS`` are cut where no token can cross, so a task's memory does not depend on the
    longest text's token list. Only lengths leave the task. Null and empty texts have no tokens;
    repeated rows are counted each; other columns are ignored. The model file (a few megabytes)
    is read once where the job is planned and sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cuttable = _processor(model.value)
        for batch in text_slices(batches, text, ENCODE_BYTES):
            parts, owners = [], []
            for row, value in enumerate(texts_of(batch, text)):
                cut = cut_at_spaces(value) if cuttable else [value]
                parts += cut
                owners += [row] * len(cut)
            lengths = [len(ids) for ids in encoder.encode(parts, num_threads=1)]
            counts = np.bincount(owners, lengths, minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("n_bytes"), pa.array(counts)],
                names=[key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    sized = docs.select(key, text, F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
                        .alias("n_bytes"))
    return (sized.mapInArrow(counted, f"`{key}` {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
