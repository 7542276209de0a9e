"""Removing passages that already occur earlier in the corpus, exactly, byte by byte.

Any two equal stretches of ``length`` bytes contain the same anchor at the same place: the run of
``ANCHOR`` bytes in them whose hash is smallest. So occurrences of a passage meet by comparing
anchors only, about three for every hundred bytes. The stretches around an anchor are collapsed
when they agree as a whole. Where they differ, at the ends of passages and around edits, their
suffixes are sorted into a suffix array, and a stack scan over its common prefixes finds the tree
of repeats. A repeat whose occurrences all follow the same byte is part of a longer one and is
passed over; every other repeat is a group with all its occurrences.

Around a frequent line every text goes on differently, so an anchor can have more differing
stretches than a task can hold. Their runs of ``length`` bytes are then told apart by hashes and
only equal runs meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spcflow.llm.text_batches import text_slices
from spcflow.session import ship_package, stage

LENGTH = 100
ANCHOR = 32
#: Bytes hashed at a time; longer texts are cut into overlapping pieces.
PIECE = 1 << 20
#: Stretches whose suffixes are sorted together.
TASK_STRETCHES = 8_000
#: An anchor with more differing stretches than this is compared by hashes, over many tasks.
CROWD = 1_000
#: Spans that begin within so many bytes of a text are merged together.
REGION = 1 << 12
#: Suffixes compared at a time, so that only their sorting needs all of them in memory.
BLOCK = 1 << 14


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, powers of an odd base, and their inverses, modulo 2**64."""
    base = 0xD1342543DE82EF95
    size = 2 * PIECE + 2 * LENGTH
    rising = np.full(size, base, np.uint64)
    falling = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    rising[0] = falling[0] = 1
    return (_mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
            np.multiply.accumulate(rising), np.multiply.accumulate(falling))


def _run_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run data[begin:end], the same wherever it stands."""
    values, rising, falling = _powers()
    sums = np.append(np.uint64(0), np.cumsum(values[data] * rising[:len(data)]))
    return _mix((sums[end] - sums[begin]) * falling[begin])


def anchored_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                       length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cut the texts data[starts:ends] into overlapping stretches that hold every run of ``length``
    bytes once. Returns for each stretch its anchor, a hash of its bytes, its begin and its end."""
    if len(data) < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8")[:, 0]
    count = len(data) - ANCHOR + 1
    marks = np.zeros(count, np.uint64)
    for step in range(0, ANCHOR, 8):
        marks = _mix(marks + words[step:step + count])
    high = np.uint64(0xFFFFFFFF00000000)
    least = (marks & high) | np.arange(count, dtype=np.uint64)
    span, width = 1, length - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    window = np.zeros(len(data) + 1, np.int32)
    long = ends - starts >= length
    np.add.at(window, starts[long], 1)
    np.add.at(window, ends[long] - length + 1, -1)
    inside = np.flatnonzero(np.cumsum(window[:len(least)]))
    place = (least[inside] & ~high).astype(np.int64)
    new = np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1))[:len(inside)]
    first = np.flatnonzero(new)
    begin = inside[first]
    end = inside[np.append(first[1:], len(inside)) - 1] + length if len(first) else begin
    return marks[place[first]], _run_hashes(data, begin, end), begin, end


def repeat_groups(stretches: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, list]]:
    """All maximal repeats of at least ``length`` bytes: each repeat's size and its occurrences as
    (stretch, offset)."""
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    widest = int(sizes.max(initial=0))
    if widest < length:
        return
    # UTF-8 has no byte 255, so adding one keeps zero free to mark a stretch's end
    table = np.frombuffer(b"".join(s.ljust(widest, b"\xff") for s in stretches),
                          np.uint8).reshape(-1, widest) + np.uint8(1)
    counts = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(stretches)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = np.append(table.ravel(), np.zeros(widest, np.uint8))
    suffixes = np.lib.stride_tricks.sliding_window_view(flat, widest)[owner * widest + offset]
    left = sizes[owner] - offset
    for low in range(0, len(suffixes), BLOCK):
        suffixes[low:low + BLOCK][np.arange(widest) >= left[low:low + BLOCK, None]] = 0
    array = np.argsort(suffixes.view(f"S{widest}")[:, 0], kind="stable")
    common = np.empty(max(0, len(array) - 1), np.int64)
    for low in range(0, len(common), BLOCK):
        ranked = suffixes[array[low:low + BLOCK + 1]]
        same = (ranked[1:] == ranked[:-1]) & (ranked[1:] > 0)
        common[low:low + BLOCK] = np.where(same.all(axis=1), widest, same.argmin(axis=1))
    del suffixes
    owner, offset = owner[array], offset[array]
    # what stands before a suffix; a stretch's begin differs from everything
    before = np.where(offset > 0, table[owner, offset - 1].astype(np.int64), -1 - owner)
    linked = np.concatenate([[False], common >= length, [False]])
    lows = np.flatnonzero(~linked[:-1] & linked[1:])
    highs = np.flatnonzero(linked[:-1] & ~linked[1:])
    if not len(lows):
        return
    bounds = np.column_stack([lows, highs + 1]).ravel()
    padded = np.append(before, 0)
    diverse = (np.minimum.reduceat(padded, bounds)[::2] != np.maximum.reduceat(padded, bounds)[::2])
    for low, high in zip(lows[diverse].tolist(), highs[diverse].tolist(), strict=True):
        stack: list[tuple[int, int]] = []
        heights = common[low:high].tolist()
        for at, height in enumerate([*heights, 0], low):
            left = at
            while stack and stack[-1][0] > height:
                size, left = stack.pop()
                if len(set(before[left:at + 1].tolist())) > 1:
                    yield size, list(zip(owner[left:at + 1].tolist(),
                                         offset[left:at + 1].tolist(), strict=True))
            if height and (not stack or stack[-1][0] < height):
                stack.append((height, left))


def known_repeats(anchor: np.ndarray, whole: np.ndarray, keys: np.ndarray,
                  begins: np.ndarray) -> np.ndarray:
    """Marks the stretches that have an equal one earlier among those given."""
    order = np.lexsort((begins, keys, whole, anchor))
    known = np.zeros(len(order), bool)
    known[order[1:]] = ((anchor[order[1:]] == anchor[order[:-1]])
                        & (whole[order[1:]] == whole[order[:-1]]))
    return known


def merge_spans(keys: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple:
    """The same spans as few rows: those of one text that touch or overlap become one."""
    order = np.lexsort((begins, keys))
    keys, begins, ends = keys[order], begins[order], ends[order]
    if not len(keys):
        return keys, begins, ends
    # texts laid out one after the other, so that one running maximum serves them all
    base = np.cumsum(np.append(0, keys[1:] != keys[:-1])) * (int(ends.max()) + 1)
    reached = np.maximum.accumulate(ends + base)
    first = np.flatnonzero(np.append(True, (begins + base)[1:] > reached[:-1]))
    last = np.append(first[1:], len(keys)) - 1
    return keys[first], begins[first], reached[last] - base[last]


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id",
                   text: str = "text", keep_row: bool = False) -> DataFrame:
    """Remove every byte that lies in a stretch of ``length`` bytes which also starts earlier: in a
    text of smaller key, or further up in the same text.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept``
    (binary: what remains of the UTF-8 bytes, joined). All is judged on the input, so passages that
    overlap are removed whole. Null texts count as empty; rows need distinct integer keys. Other
    columns are ignored, or returned as the struct ``row`` if ``keep_row`` is set.
    """
    ship_package(docs.sparkSession)
    filled_columns = (F.col(key).cast("long").alias("key"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    filled = docs.select(*filled_columns)

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            pieces, owners, offsets = [], [], []
            for row, value in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for start in range(0, max(1, len(value) - length + 1), PIECE):
                    pieces.append(value[start:start + PIECE + length - 1])
                    owners.append(row)
                    offsets.append(start)
            sizes = np.cumsum([0, *map(len, pieces)])
            group = sizes[:-1] // PIECE
            for low, high in ((g[0], g[-1] + 1) for g in np.split(
                    np.arange(len(pieces)), np.flatnonzero(np.diff(group)) + 1)):
                starts = sizes[low:high] - sizes[low]
                anchor, whole, begin, end = anchored_stretches(
                    np.frombuffer(b"".join(pieces[low:high]), np.uint8), starts,
                    sizes[low + 1:high + 1] - sizes[low], length)
                piece = np.searchsorted(starts, begin, side="right") - 1
                places = begin + np.array(offsets[low:high])[piece] - starts[piece]
                keys = batch.column("key").take(pa.array(np.array(owners[low:high])[piece]))
                known = known_repeats(anchor, whole, keys.to_numpy(), places)
                # Known repeats need not meet the others, so they are spread over all tasks: a
                # passage found everywhere sends a few stretches per batch to its own.
                spread = _mix(whole + np.arange(len(whole), dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(known, spread, anchor).view(np.int64)),
                     pa.array(whole.view(np.int64)), keys, pa.array(places),
                     pa.array((end - begin).astype(np.int16)), pa.array(known)],
                    names=["anchor", "whole", "key", "begin", "size", "known"])

    by_anchor = Window.partitionBy("anchor", "known")
    by_whole = Window.partitionBy("anchor", "known", "whole").orderBy("key", "begin")
    met = stage(
        filled.mapInArrow(anchored, "anchor long, whole long, key long, begin long, size short, "
                                    "known boolean")
        .select("*", F.row_number().over(by_whole).alias("turn"))
        .select("*", (F.min("whole").over(by_anchor) < F.max("whole").over(by_anchor)).alias("odd"),
                (F.count(F.when(F.col("turn") == 1, 1)).over(by_anchor) > CROWD).alias("crowded"))
        .filter("known or turn > 1 or odd")
        .select("anchor", "key", "begin", "size", "crowded",
                (F.col("known") | (F.col("turn") > 1)).alias("repeated")), "anchors")
    covered = met.filter("repeated").select("key", "begin", (F.col("begin") + F.col("size"))
                                            .alias("end"))
    spans = stage(covered.unionByName(_compared(filled, met.filter("not repeated"), length))
                  .groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for value, found in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column("spans"), strict=True):
                kept, at, runs = [], 0, 0
                if found.is_valid:
                    begins, ends = (pc.struct_field(found.values, i).to_numpy() for i in (0, 1))
                    spans = merge_spans(np.zeros(len(begins), np.int64), begins, ends)
                    for begin, end in zip(*(x.tolist() for x in spans[1:]), strict=True):
                        kept.append(value[at:begin])
                        at, runs = end, runs + 1
                kept = b"".join([*kept, value[at:]])
                rows.append((len(value), len(value) - len(kept), runs, kept))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *map(pa.array, columns, kinds)],
                names=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for kept in cut([batch]):
                yield kept.append_column("row", batch.column("row"))

    schema = "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    if keep_row:
        others = [c for c in docs.columns if c != text]
        rows = docs.select(*filled_columns, F.struct(*others).alias("row"))
        result, schema = cut_rows, f"{schema}, row {rows.schema['row'].dataType.simpleString()}"
    else:
        rows, result = filled, cut
    return (rows.join(spans, "key", "left").mapInArrow(result, schema)
            .withColumnRenamed("key", key))


def _compared(texts: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """Compare stretches that share an anchor but differ. ``asked`` has each distinct stretch at
    its earliest place; returns the spans in them that also start earlier."""
    sizes = {row["crowded"]: row["count"] for row in asked.groupBy("crowded").count().collect()}
    tasks = max(1, round(sizes.get(False, 0) / TASK_STRETCHES))
    wanted = asked.groupBy("key").agg(F.collect_list(F.struct("begin", "size", "anchor", "crowded"))
                                      .alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for key, value, places in zip(batch.column("key"), batch.column("text").cast(
                    pa.binary()).to_pylist(), batch.column("asked"), strict=True):
                begins, sizes, anchors, crowded = (pc.struct_field(places.values, i)
                                                   for i in range(4))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(begins), pa.int64()), begins, anchors, crowded,
                     pa.array([value[b:b + s] for b, s in zip(
                         begins.to_pylist(), sizes.to_pylist(), strict=True)], pa.binary())],
                    names=["key", "begin", "anchor", "crowded", "stretch"])

    def searched(table: pa.Table) -> pa.Table:
        keys, begins = table.column("key").to_numpy(), table.column("begin").to_numpy()
        found = set()
        for size, places in repeat_groups(table.column("stretch").to_pylist(), length):
            hits = [(keys[at], begins[at] + offset) for at, offset in places]
            earliest = min(hits)
            found.update((*hit, hit[1] + size) for hit in hits if hit != earliest)
        spans = merge_spans(*np.array(list(found), np.int64).reshape(-1, 3).T)
        return pa.table([pa.array(column) for column in spans], names=["key", "begin", "end"])

    stretches = texts.join(wanted, "key").select("key", "text", "asked").mapInArrow(
        read, "key long, begin long, anchor long, crowded boolean, stretch binary")
    if True in sizes:
        stretches = stage(stretches, "stretches")
    found = (stretches.filter("not crowded")
             .select("key", "begin", "stretch",
                     F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
             .groupBy("task").applyInArrow(searched, "key long, begin long, end long"))
    if True in sizes:
        found = found.unionByName(_repeated_runs(stretches.filter("crowded"), length))
    return found


def equal_runs(keys: np.ndarray, begins: np.ndarray, anchors: np.ndarray, stretches: list[bytes],
               length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """All runs of ``length`` bytes in the stretches: anchor, hash, key and begin of each, and
    whether an equal one stands earlier among them. Stretches are given by key and begin."""
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(stretches)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[owner] + offset
    hashes = _run_hashes(np.frombuffer(b"".join(stretches), np.uint8), at, at + length)
    anchors = anchors[owner]
    order = np.argsort(hashes, kind="stable")
    known = np.zeros(len(order), bool)
    known[order[1:]] = ((hashes[order[1:]] == hashes[order[:-1]])
                        & (anchors[order[1:]] == anchors[order[:-1]]))
    return anchors, hashes.view(np.int64), keys[owner], begins[owner] + offset, known


def _repeated_runs(stretches: DataFrame, length: int) -> DataFrame:
    """Spans of the runs of ``length`` bytes that start earlier in another of the stretches. A run
    found everywhere sends one row per batch to its task, and no task holds an anchor's texts."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "stretch", PIECE):
            order = np.lexsort((batch.column("begin").to_numpy(), batch.column("key").to_numpy()))
            batch = batch.take(pa.array(order))
            anchors, hashes, keys, begins, known = equal_runs(
                *(batch.column(c).to_numpy() for c in ("key", "begin", "anchor")),
                batch.column("stretch").to_pylist(), length)
            again = merge_spans(keys[known], begins[known], begins[known] + length)
            new = ~known
            # known repeats need not meet the others; their own places spread them over all tasks
            for columns, repeated in (
                    ((anchors[new], hashes[new], keys[new], begins[new], begins[new] + length), False),
                    ((again[0], again[1], *again), True)):
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(np.full(len(columns[0]), repeated))],
                    names=["anchor", "run", "key", "begin", "end", "known"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            keys = np.repeat(batch.column("key").to_numpy(), pc.list_value_length(spans).to_numpy())
            begins, ends = (pc.struct_field(spans.flatten(), i).to_numpy() for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*map(pa.array, merge_spans(keys, begins, ends))],
                                             names=["key", "begin", "end"])

    alike = Window.partitionBy("anchor", "run", "known").orderBy("key", "begin")
    return (stretches.mapInArrow(runs, "anchor long, run long, key long, begin long, end long, "
                                       "known boolean")
            .withColumn("turn", F.row_number().over(alike)).filter("known or turn > 1")
            .groupBy("key", F.floor(F.col("begin") / REGION).alias("region"))
            .agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
            .mapInArrow(merged, "key long, begin long, end long"))
