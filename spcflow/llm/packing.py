"""Packing tokenized documents into fixed-length training sequences by best-fit decreasing."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spcflow.llm.bpe import byte_symbols
from spcflow.llm.text_batches import text_slices, texts_of
from spcflow.session import ship_package, stage

WINDOW = 2048
DOCUMENT_END = 1
#: Pieces that are packed together. More would save less than a thousandth of the padding.
BLOCK_PIECES = 16384
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoder(spec: str):
    """An encoder for a byte-level tokenizer file whose token ids follow the merge ranks."""
    import tiktoken

    content = json.loads(spec)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    codes = {symbol: code for code, symbol in enumerate(byte_symbols())}
    ranks = {bytes(codes[s] for s in token): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


class OpenWindows:
    """Open windows by remaining room: a segment tree counts them over ranges of room, so the
    tightest window for a piece is found in logarithmic time."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def add(self, room: int, window: int, used: int) -> None:
        self.windows[room].append((window, used))
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, window, used) of the open window with the least room that
        holds ``length``, or None."""
        count, node = self.count, self.leaves + length
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not count[node]
        room = node - self.leaves
        self._change(room, -1)
        return (room, *self.windows[room].pop())

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window number and the offset inside it for each piece, longest pieces first."""
    window_of, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == size).sum())
    window_of[order[:full]] = np.arange(full)
    opened, windows = full, OpenWindows(size)
    for at, length in zip(order[full:].tolist(), lengths[order[full:]].tolist(), strict=True):
        found = windows.take_tightest(length)
        if found is None:
            found = (size, opened, 0)
            opened += 1
        room, window_of[at], offset[at] = found
        if room > length:
            windows.add(room - length, int(window_of[at]), size - room + length)
    return window_of, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, key: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode each document, end it with ``DOCUMENT_END``, and cut it into full windows and a
    rest. One row per piece: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and
    ``ids`` (binary) if asked for."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(spec.value)
        for batch in text_slices(batches, text):
            rows = []
            for row, value in enumerate(texts_of(batch, text)):
                ids = np.append(encoder.encode_to_numpy(value, allowed_special="all"),
                                DOCUMENT_END).astype("<u4")
                for start in range(0, len(ids), window):
                    data = ids[start:start + window].tobytes()
                    rows.append((row, start, len(data) // 4, zlib.crc32(data), len(ids), data))
            owner, *columns, data = zip(*rows, strict=True)
            arrays = [batch.column(key).take(pa.array(owner)),
                      *(pa.array(c, pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(data, pa.binary())] * keep_ids, names=names)

    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long"
        + ", ids binary" * keep_ids)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Assign every piece of every document to a training sequence of at most ``window`` tokens.

    The columns of ``token_pieces`` plus ``sequence_id`` and ``offset``, the piece's place in
    its sequence; offsets leave no gap. Texts are encoded where they are read and only the
    pieces' lengths move. They are dealt by hash into blocks of about ``BLOCK_PIECES``, each packed
    by one task, so no task grows with the table. Null and empty texts give one piece that holds
    the end token; repeated rows are packed each; an empty table gives no rows.
    """
    pieces = stage(token_pieces(docs, tokenizer_path, window, key, text, keep_ids), "pieces")
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))

    def packed(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([(key, "ascending"), ("start", "ascending")])
        block = table.column("block")[0].as_py()
        sequence, offset = best_fit_decreasing(table.column("length").to_numpy(), window)
        return (table.drop_columns("block")
                .append_column("sequence_id", pa.array(sequence + (block << 32)))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(key, "start"), F.lit(blocks)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("block").applyInArrow(
        packed, f"{schema}, sequence_id long, offset long")
