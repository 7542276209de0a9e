"""Phrases whose words occur together more often than chance, mined from a whole corpus.

Phrases are counted level by level, from single words to the longest. A phrase can only be frequent if
its two parts one word shorter are, so each level reads the texts once and passes on only phrases whose
parts are marked frequent in a bitmap of fixed size; chance marks cost rows, never correctness.

The frequent phrases then form a stream sorted by their words, in which each phrase follows its own
beginnings, and the same stream sorted by the reversed words, in which it follows its own endings. One
scan of either stream therefore holds, at each phrase, the counts of all beginnings or endings and the
count of its extension, without a hash table or a join per cut. Streams are cut into ranges of equal size
for the tasks; the few counts that a scan needs from earlier ranges are carried over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spcflow.llm.text_batches import text_slices
from spcflow.session import ship_package, stage

LONGEST = 5
LEAST_COUNT = 100
#: log2 of the bits that mark frequent phrases of one length: 16 MB.
MARK_BITS = 27
#: Bits of one partial bitmap, as Spark's bitmap functions have them.
CHUNK_BITS = 1 << 15
SPACES = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Phrases in one task's range of a sorted stream, roughly.
RANGE_ROWS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)

_KIND = np.zeros(256, np.int8)
_KIND[list(SPACES)] = 1
_KIND[list(BREAKS)] = 2


class Words:
    """The words of a slice of texts: ``codes`` index ``names``, and words of one piece of a text
    share their number in ``piece``; ``row`` is the text they come from."""

    def __init__(self, texts: pa.Array) -> None:
        lower = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
        bounds = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
        data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        kind = _KIND[data]
        inside = kind == 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        starts[heads] = inside[heads]
        first = np.flatnonzero(starts)
        kept = np.cumsum(inside)
        offsets = np.append(kept[first] - 1, kept[-1] if len(kept) else 0)
        words = pa.LargeStringArray.from_buffers(
            len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside].tobytes()))
        coded = words.dictionary_encode()
        self.names = coded.dictionary.cast(pa.string())
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.row = np.searchsorted(bounds, first, side="right") - 1
        self.piece = np.cumsum(kind == 2)[first] + self.row if len(first) else first


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _languages(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The language number of each row, the languages and their hashes."""
    coded = batch.column("_lang").dictionary_encode()
    names = coded.dictionary
    return (coded.indices.to_numpy().astype(np.int64), names,
            pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False))


def _slots(words: Words, word_langs: np.ndarray, length: int) -> np.ndarray:
    """The bit that marks each run of ``length`` words, from hashes of words and their language."""
    hashes = pd.util.hash_array(words.names.to_numpy(zero_copy_only=False), categorize=False)
    word_hash = hashes[words.codes]
    rolled = _mixed(word_hash + word_langs)
    for n in range(1, length):
        rolled = _mixed(rolled[:-1] * MIX + word_hash[n:])
    return rolled >> np.uint64(64 - MARK_BITS)


def _different(words: Words, lang: np.ndarray, places: np.ndarray, length: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Where each different phrase of ``length`` words first starts among ``places``, and how often it
    does."""
    number = lang[places]
    for n in range(length):  # equal phrases get equal numbers, one more word at a time
        number = np.unique(number * len(words.names) + words.codes[places + n], return_inverse=True)[1]
    _, first, counts = np.unique(number, return_index=True, return_counts=True)
    return places[first], counts


def _counted(docs: DataFrame, length: int, marks: np.ndarray | None, least: int) -> DataFrame:
    """``_lang``, ``_phrase`` and ``_count`` of the phrases of ``length`` words that occur at
    least ``least`` times. With the single words comes the empty phrase, which counts them all."""
    sent = docs.sparkSession.sparkContext.broadcast(marks) if marks is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value if sent else None
        for batch in text_slices(batches, "_text"):
            words = Words(batch.column("_text"))
            langs, names, hashes = _languages(batch)
            lang = langs[words.row]
            places = np.arange(len(lang))
            if length > 1:
                slots = _slots(words, hashes[lang], length - 1)
                marked = (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1
                whole = words.piece[length - 1:] == words.piece[:max(0, len(lang) - length + 1)]
                places = np.flatnonzero((marked[:-1] & marked[1:]).astype(bool) & whole)
            first, counts = _different(words, lang, places, length)
            spans = pa.ListArray.from_arrays(
                pa.array(np.arange(len(first) + 1) * length, pa.int32()),
                words.names.take(pa.array(words.codes[(first[:, None] + np.arange(length)).ravel()])))
            phrases, owners = pc.binary_join(spans, " "), lang[first]
            if length == 1:
                phrases = pa.concat_arrays([phrases, pa.array([""] * len(names), pa.string())])
                owners = np.append(owners, np.arange(len(names)))
                counts = np.append(counts, np.bincount(lang, minlength=len(names)))
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(owners)), phrases, pa.array(counts, pa.int64())],
                names=["_lang", "_phrase", "_count"])

    counts = docs.mapInArrow(count, "_lang string, _phrase string, _count long")
    found = stage(counts.groupBy("_lang", "_phrase").agg(F.sum("_count").alias("_count")).where(
        (F.col("_count") >= least) | (F.col("_phrase") == "")), f"phrases_{length}")
    if sent:
        sent.unpersist()
    return found


def _marks(phrases: DataFrame, length: int) -> np.ndarray:
    """The bitmap that marks ``phrases`` of ``length`` words: 2**MARK_BITS bits, however many there
    are."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, _, hashes = _languages(batch)
            words = Words(batch.column("_phrase"))
            found = _slots(words, hashes[langs[words.row]], length)[::length]
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["slot"])

    chunks = phrases.where("_phrase <> ''").mapInArrow(slots, "slot long").groupBy(
        F.floor(F.col("slot") / CHUNK_BITS).cast("long").alias("chunk")).agg(
        F.bitmap_construct_agg(F.col("slot") % CHUNK_BITS).alias("bits"))
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for row in chunks.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        marks[row.chunk * CHUNK_BITS // 8:][:len(part)] = part
    return marks


def _scanned(phrases: DataFrame, order: Column, side: str) -> DataFrame:
    """``phrases`` with ``side``, the counts of their beginnings of 0, 1, ... words in the word order
    ``order``, and ``{side}_fixed``, whether one further word always follows them.

    Sorted by ``order``, the last phrase of k words before a longer one is the longer one's beginning,
    since all phrases between them share it. An extension as frequent as the phrase itself is its only
    one, so it comes right behind.
    """
    ranges = max(1, phrases.count() // RANGE_ROWS)
    dealt = stage(phrases.withColumn("_order", order)
                  .repartitionByRange(ranges, "_lang", "_order")
                  .withColumn("_range", F.spark_partition_id()), f"phrases_{side}")
    place, size = F.struct("_lang", "_order"), F.size("_order")
    entry = F.struct(size.alias("size"), F.col("_count").alias("count"))
    of_size = [F.when(size == k, F.col("_count")) for k in range(LONGEST)]
    edges = dealt.groupBy("_range").agg(
        F.min_by(entry, place).alias("head"),
        *(F.max_by(count, F.when(size == k, place)).alias(f"end{k}")
          for k, count in enumerate(of_size)))
    ranges_in_order = Window.orderBy("_range")  # one row per range
    earlier = ranges_in_order.rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(
        "_range", F.lead("head").over(ranges_in_order).alias("_after"),
        *(F.last(f"end{k}", ignorenulls=True).over(earlier).alias(f"_end{k}")
          for k in range(LONGEST)))
    scan = Window.partitionBy("_range").orderBy("_lang", "_order")
    before = scan.rowsBetween(Window.unboundedPreceding, -1)
    following = F.coalesce(F.lead(entry).over(scan), F.col("_after"))
    return dealt.join(F.broadcast(carried), "_range").select(
        *phrases.columns,
        F.array(*(F.coalesce(F.last(count, ignorenulls=True).over(before), F.col(f"_end{k}"))
                  for k, count in enumerate(of_size))).alias(side),
        F.coalesce((following["size"] == size + 1) & (following["count"] == F.col("_count")),
                   F.lit(False)).alias(f"{side}_fixed"))


def _cuts() -> Column:
    """Every cut of a phrase: its score as an exact fraction, k words in front, and both counts."""
    def cut(k: int) -> Column:
        left, right = F.col("starts")[k], F.get("ends", F.size("_words") - k)
        big = "decimal(38,0)"
        product = (F.col("_count").cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)")).cast(big)
        parts = F.struct((product * F.lit(1000)).cast(big).alias("top"),
                         (left.cast("decimal(19,0)") * right.cast("decimal(18,0)")).cast(big)
                         .alias("bottom"))
        return F.when(F.size("_words") > k, F.struct(
            parts.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))

    return F.array(*(cut(k) for k in range(1, LONGEST)))


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang",
                      least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, ``a`` (its count),
    ``l`` and ``r`` (counts of the two parts at its weakest cut), ``n`` (all words) and ``score``, which
    is floor(1000 * a * n / (l * r)).

    Phrases have two to five words of one piece of text between punctuation or line ends, A to Z count
    as a to z, and occur at least ``least`` times. A phrase that always occurs inside the same longer one
    is left out. Null languages count as ``und``; null and empty texts have no words. Repeated rows count
    each. Ties go to the higher ``a``, then to the phrase that sorts first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    named = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("_lang"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    level = _counted(named, 1, None, least)
    phrases = level
    for length in range(2, LONGEST + 1):
        level = _counted(named, length, _marks(level, length - 1), least)
        phrases = phrases.unionByName(level)
    words = F.when(F.col("_phrase") == "", F.array().cast("array<string>")).otherwise(
        F.split("_phrase", " "))
    forward = _scanned(phrases.select("_lang", "_count", words.alias("_words")), F.col("_words"),
                       "starts")
    both = _scanned(forward, F.reverse("_words"), "ends")
    scored = (both.where((F.size("_words") > 1) & ~F.col("starts_fixed") & ~F.col("ends_fixed"))
              .withColumn("n", F.col("starts")[0]).withColumn("_cut", F.array_min(F.transform(
                  F.filter(_cuts(), lambda c: c.isNotNull()), lambda c: F.struct(
                      F.call_function("div", c["score"]["top"], c["score"]["bottom"]).alias("score"),
                      c["k"].alias("k"), c["l"].alias("l"), c["r"].alias("r")))))
              .select(F.col("_lang").alias("lang"), F.array_join("_words", " ").alias("phrase"),
                      F.col("_count").alias("a"), "_cut.l", "_cut.r", "n", "_cut.score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    shares = scored.withColumn("_place", F.row_number().over(
        Window.partitionBy("lang", share).orderBy(*best))).where(F.col("_place") <= top)
    return shares.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
