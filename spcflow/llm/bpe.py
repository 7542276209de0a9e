"""Byte-pair encoding and decoding with word-end vocabularies.

A word starts as one symbol per byte, held in a doubly linked list. A priority queue holds every
neighbouring pair that the vocabulary can merge, by merge rank and then position. Merging a pair
relinks its neighbours and queues the new pairs; queued pairs whose symbols have changed since
are stale and skipped when they surface.
"""

from __future__ import annotations

import json
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from spcflow.llm.text_batches import text_slices, texts_of
from spcflow.session import ship_package

WORD_END = "</w>"
NORMAL_FORM = Sequence([NFC(), Lowercase()])
#: Characters that may need composing; all before them are in normal form.
NOT_LATIN = re.compile("[\u0300-\U0010ffff]")
#: Words whose ids a task remembers; the memory is emptied when full.
CACHED_WORDS = 400_000
ID_BITS, POSITION_BITS = 20, 40
RANK_SHIFT = ID_BITS + POSITION_BITS
ID_MASK, POSITION_MASK = (1 << ID_BITS) - 1, (1 << POSITION_BITS) - 1
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others for U+0100 onwards in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@cache
def _newer_characters() -> dict[str, str]:
    """Letters ("L") and numbers ("N") that the tokenizers library knows but Python's tables do not."""
    # planes beyond the third hold no letters
    unknown = [chr(c) for c in range(0x80, 0x40000) if unicodedata.category(chr(c)) == "Cn"]

    def apart(kind: str) -> set[str]:
        split = Split(Regex(rf"[\p{{{kind}}}]"), "removed", invert=True)
        return {piece for piece, _ in split.pre_tokenize_str("".join(unknown))}

    return {c: kind for kind in "LN" for c in apart(kind)}


def _category_class(kind: str, last: int) -> str:
    """A regular-expression class body of all characters up to ``last`` in a Unicode category."""
    newer = _newer_characters() if last > 0x7F else {}
    ranges, start = [], None
    for code in range(last + 2):
        inside = code <= last and (unicodedata.category(chr(code))[0] == kind
                                   or newer.get(chr(code)) == kind)
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(ranges)


def _word_pattern(last: int) -> re.Pattern:
    """What counts as a word in texts whose characters go up to ``last``. Classes spelled out
    for the standard matcher are much faster than property look-ups."""
    letters, numbers = _category_class("L", last), _category_class("N", last)
    return re.compile(
        f"[{letters}]+|[{numbers}]|'(?:s|t|re|ve|m|ll|d)|[^{WHITE_SPACE}{letters}{numbers}]+")


class WordBpe:
    """Encoder and decoder for a tokenizer file whose words are lower-cased, split off white
    space, and end in a word-end mark."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocabulary = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*vocabulary.items(), *special.items()]}
        # both ids of a pair in one integer -> merge rank and merged id, with room for a position
        # between them: such integers sort by rank, then position
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left] << ID_BITS | vocabulary[right]] = (
                rank << RANK_SHIFT | vocabulary[left + right])
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.last = [vocabulary[s + WORD_END] for s in symbols]
        self.special = {text: struct.pack("<I", i) for text, i in special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.patterns = [_word_pattern(0x7F), _word_pattern(0xFFFF), _word_pattern(sys.maxunicode)]
        self.cache: dict[str, bytes] = {}

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        end = len(ids)
        merge_of = self.merges.get
        queue = []
        left = ids[0]
        for at in range(1, end):
            right = ids[at]
            if found := merge_of(left << ID_BITS | right):
                queue.append(found | at - 1 << ID_BITS)
            left = right
        if not queue:
            return ids
        heapify(queue)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            entry = heappop(queue)
            at = entry >> ID_BITS & POSITION_MASK
            right = following[at]
            if right >= end or ids[at] < 0 or (
                    merge_of(ids[at] << ID_BITS | ids[right], 0) | at << ID_BITS) != entry:
                continue  # one of the two symbols has been merged meanwhile
            ids[at] = merged = entry & ID_MASK
            ids[right] = -1
            after = following[at] = following[right]
            if after < end:
                previous[after] = at
                if found := merge_of(merged << ID_BITS | ids[after]):
                    heappush(queue, found | at << ID_BITS)
            before = previous[at]
            if before >= 0 and (found := merge_of(ids[before] << ID_BITS | merged)):
                heappush(queue, found | before << ID_BITS)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers. Special strings inside the
        text become their own ids."""
        parts = self.special_split.split(text) if self.special else [text]
        return b"".join(self.special[part] if at % 2 else self._encode_plain(part)
                        for at, part in enumerate(parts))

    def _encode_plain(self, text: str) -> bytes:
        planes = 0
        if not text.isascii():
            # the library orders combining marks and lower-cases by newer tables than Python's
            if NOT_LATIN.search(text):
                text = NORMAL_FORM.normalize_str(text)
            planes = 1 + (len(text.encode("utf-16-le")) > 2 * len(text))
        words, cache = self.patterns[planes].findall(text.lower()), self.cache
        try:
            return b"".join([cache[word] for word in words])
        except KeyError:
            if len(cache) > CACHED_WORDS:
                cache.clear()
            for word in words:
                if word not in cache:
                    ids = self.word_ids(word)
                    cache[word] = struct.pack(f"<{len(ids)}I", *ids)
            return b"".join([cache[word] for word in words])

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, one space between them."""
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> WordBpe:
    return WordBpe(spec)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``ids`` (binary, little-endian unsigned 32-bit integers)
    and ``decoded`` (the vocabulary strings of those ids, joined by spaces).

    Whole texts are encoded in place: no shuffle, and the ids of frequent words are remembered
    within a bound. Null and empty texts have no ids and decode to the empty text. Repeated rows
    are encoded each; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for batch in text_slices(batches, text):
            ids = [tokenizer.encode(value) for value in texts_of(batch, text)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(ids, pa.binary()),
                 pa.array([tokenizer.decode(i) for i in ids], pa.string())],
                names=[key, "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encoded, f"`{key}` {kind}, ids binary, decoded string")
