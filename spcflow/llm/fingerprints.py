"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on. Where a phrase ends
depends only on the few symbols around it, which deterministic coin tossing turns into a handful of
labels: boundaries lie at the labels' local maxima. So equal passages get the same phrases,
except near their ends, wherever they stand in a text. The fingerprint holds the smallest names
among a text's phrases, and the share of names that two fingerprints have in common estimates how
much of their texts agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spcflow.llm.text_batches import text_slices, texts_of
from spcflow.session import ship_package

#: Levels of phrases; each makes phrases about three times as long.
LEVELS = 2
#: Names in a fingerprint, each written as eight hexadecimal digits.
NAMES = 48
_EDGE_LABEL = np.uint64(1 << 20)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(29))


def next_level(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases that ``symbols`` form. Zeros stand between texts and stay."""
    first = np.append(True, (symbols[1:] != symbols[:-1]) | (symbols[1:] == 0))
    at = np.flatnonzero(first)
    repeats = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    heads = symbols[at]
    repeated = repeats > 1
    heads[repeated] = _mix(heads[repeated] + repeats[repeated]) | np.uint64(1)
    edge = heads == 0
    labels = heads
    for _ in range(3):
        # the lowest bit in which a symbol differs from the one before it, and that bit's value
        differ = np.append(np.uint64(1), labels[1:] ^ labels[:-1])
        bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = np.uint64(2) * bit + ((labels >> np.minimum(bit, np.uint64(63))) & np.uint64(1))
        labels[edge] = _EDGE_LABEL
    begins = edge.copy()
    begins[1:] |= edge[:-1]
    begins[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    begins[0] = True
    starts = np.flatnonzero(begins)
    place = np.arange(len(heads)) - np.repeat(starts, np.diff(np.append(starts, len(heads))))
    names = _mix(np.add.reduceat(
        _mix(heads + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts))
    names |= np.uint64(1)
    names[edge[starts]] = 0
    return names


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The fingerprint of each text: its smallest phrase names, ascending."""
    codes = np.frombuffer(("\0" + "\0".join(t.replace("\0", "") for t in texts) + "\0")
                          .encode("utf-32-le"), "<u4").astype(np.uint64)
    for _ in range(LEVELS):
        codes = next_level(codes)
    owner = np.cumsum(codes == 0, dtype=np.uint64) - np.uint64(1)
    inside = codes != 0
    keys = np.unique(owner[inside] << np.uint64(32) | codes[inside] >> np.uint64(32))
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    names = keys.astype(np.uint32)
    return [names[a:min(b, a + NAMES)] for a, b in zip(starts, starts[1:], strict=False)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated share of phrases that two texts have in common, 0 to 1. Two empty texts are
    alike."""
    own, others = set(one.tolist()), set(other.tolist())
    smallest = sorted(own | others)[:NAMES]
    if not smallest:
        return 1.0
    return sum(name in own and name in others for name in smallest) / len(smallest)


def _with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows in blocks of consecutive keys, each with the next row's text. Every block also
    holds the row that follows it, marked by an odd ``place``; the first follows the last."""
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("long").alias("k"))
    found = keys.agg(F.min("k"), F.percentile_approx(
        "k", [i / blocks for i in range(1, blocks)], max(10_000, 10 * blocks))).first()
    bounds = np.unique([found[0], *(found[1] or [])] if found[0] is not None else [0])

    @F.pandas_udf("array<long>")
    def places(k: pd.Series) -> pd.Series:
        block = np.searchsorted(bounds, k, side="right") - 1
        leads = bounds[block] == k
        return pd.Series([[2 * b, 2 * ((b - 1) % len(bounds)) + 1] if lead else [2 * b]
                          for b, lead in zip(block.tolist(), leads, strict=True)])

    order = Window.partitionBy("block").orderBy("place", "k", text)
    return (docs.select(key, text, F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("long").alias("k"))
            .withColumn("place", F.explode(places("k")))
            .withColumn("block", F.floor(F.col("place") / 2))
            .withColumn("next_text", F.lead(text).over(order)))


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, and an edited text whose second half is taken from the start
    of the next document (ascending key; the first follows the last).

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and
    the likeness of a fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``). Keys are integers. Null texts count as empty, whose fingerprint is the empty
    string; rows with the same key follow each other in the order of their texts; null keys come
    first. Texts move once, into blocks of neighbouring keys; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    filled = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias(text))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = (_with_next_text(filled, key, text)
              .withColumn("edited", F.concat(
                  F.substring(F.col(text), F.lit(1), F.length(text) - half),
                  F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
              .select(key, text, "edited", (F.col("place") % 2 == 0).alias("own"),
                      F.length(text).cast("long").alias("n_chars"),
                      F.sha2("edited", 256).alias("edited_sha256")))
    passed = [key, "n_chars", "edited_sha256"]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row seen, until the next text is known
        for batch in text_slices(batches, text):
            both = fingerprints(texts_of(batch, text) + texts_of(batch, "edited"))
            own = both[:batch.num_rows]
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("own", *passed)),
                            own, both[batch.num_rows:], strict=True))
            if waiting:
                rows.insert(0, waiting)
            waiting = rows[-1]
            yield _result([(row, after[-2]) for row, after in zip(rows, rows[1:], strict=False)])
        if waiting:
            yield _result([(waiting, np.empty(0, np.uint32))])

    kind = docs.schema[key].dataType.simpleString()

    def _result(pairs: list) -> pa.RecordBatch:
        kept = [(*row[1:-2], row[-2].astype(">u4").tobytes().hex(),
                 row[-1].astype(">u4").tobytes().hex(), likeness(row[-2], row[-1]),
                 likeness(row[-2], after)) for row, after in pairs if row[0]]
        columns = list(zip(*kept, strict=True)) or [[]] * 7
        types = [key_type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
                 pa.float64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=[*passed, "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    key_type = {"int": pa.int32(), "smallint": pa.int16(), "tinyint": pa.int8()}.get(
        kind, pa.int64())
    return edited.mapInArrow(
        fingerprinted, f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
