"""Near-duplicate documents: the exact Jaccard join of their word n-gram sets.

Two sets of similarity t share at least t times the larger one's elements. So, in any fixed order
of shingles, they already share several among the first ones, and a document can be skipped
unless enough of its first shingles occur elsewhere. What remains is grouped by rare shared
shingles, and each group is searched with inverted lists: short lists are merged with a heap, long
ones are only probed for the documents that can still reach the overlap (DivideSkip).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spcflow.llm.components import connected_components
from spcflow.llm.text_batches import text_slices, texts_of
from spcflow.session import ship_package, stage

WORDS = 5
PERCENT = 80
#: Share of a set by which its examined first part exceeds the least possible one. More of it
#: moves more shingles and rules out more documents.
SPARE = 0.1
#: Shingles searched in one task; larger groups are split into pairs of parts.
TASK_SHINGLES = 4_000_000
#: Weight of probing against merging: the lower, the more lists are probed instead of merged.
#: Probes run on arrays, so they are much cheaper than steps of the heap.
MERGE_COST = 0.001
#: Most list elements that are merged with a heap.
HEAP_ELEMENTS = 1000
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """The distinct ``words``-word shingles of each text as sorted 64-bit hashes. Words are what
    ASCII white space separates, with A-Z lower-cased; a shorter text is one shingle."""
    data = [text.encode().lower() for text in texts]
    joined = np.frombuffer(b" ".join([b"", *data, b""]), np.uint8)
    white = _WHITE[joined]
    begins = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    if not len(begins):
        return [np.empty(0, np.uint64)] * len(texts)
    place = np.arange(len(joined)) - np.repeat(
        np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(joined)]])))
    marks = _mix(joined + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 + np.uint64(0x632BE59BD9B4E019))
    marks[white] = 0
    names = _mix(np.add.reduceat(marks, begins))
    ends = np.cumsum([len(d) + 1 for d in data]) + 1
    first = np.searchsorted(begins, np.append(1, ends))
    rolled = np.zeros(len(names), np.uint64)
    sets = []
    if len(names) >= words:
        for step in range(words):
            shifted = names[step:len(names) - words + 1 + step]
            rolled[:len(shifted)] = _mix(rolled[:len(shifted)] + shifted)
    for start, end in zip(first, first[1:], strict=False):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for name in names[start:end]:
                whole = _mix(whole + name)
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def least_overlap(size: int, percent: int = PERCENT) -> int:
    """The fewest elements that a set of ``size`` shares with any set similar to it."""
    return -(-size * percent // 100)


def _spare(size: int) -> int:
    return 1 + int(SPARE * size)


def _examined(size: int, percent: int) -> tuple[int, int]:
    """How many first elements of a set are examined, and how many of them any similar set has
    among its own. That set may be smaller, down to the least overlap."""
    return (min(size, size - least_overlap(size, percent) + _spare(size)),
            min(least_overlap(size, percent), _spare(least_overlap(size, percent))))


def _signature(shingles: np.ndarray) -> int:
    return int(_mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


class Groups:
    """Disjoint sets with path halving."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, at: int) -> int:
        parent = self.parent
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    def unite(self, one: int, other: int) -> None:
        one, other = self.find(one), self.find(other)
        self.parent[max(one, other)] = min(one, other)


def merged_counts(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in ascending lists, and how many lists hold each. A heap merges the lists
    element by element; many thousand elements are merged faster by sorting them in one array."""
    if sum(map(len, lists)) > HEAP_ELEMENTS:
        return np.unique(np.concatenate(lists), return_counts=True)
    counted = [(number, sum(1 for _ in hits))
               for number, hits in groupby(merge(*(x.tolist() for x in lists)))]
    return tuple(np.array(counted, np.int64).reshape(-1, 2).T.copy())


def similar_groups(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the first member of its group, where similar sets are in one group. Every set
    is searched for among those before it in order of size."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    members = np.repeat(np.arange(len(sets)), sizes)
    _, tokens, counts = np.unique(np.concatenate([sets[at] for at in order]),
                                  return_inverse=True, return_counts=True)
    shared = counts[tokens] > 1
    tokens, members = tokens[shared], members[shared]
    # the inverted lists, one after the other, and where each set stands in the lists it is in
    by_token = np.argsort(tokens, kind="stable")
    postings = members[by_token]
    standing = np.empty(len(tokens), np.int64)
    standing[by_token] = np.arange(len(tokens))
    begins = np.searchsorted(tokens[by_token], tokens)
    own = np.searchsorted(members, np.arange(len(sets) + 1))
    groups = Groups(len(sets))
    for number, size in enumerate(sizes.tolist()):
        begin, end = (x[own[number]:own[number + 1]] for x in (begins, standing))
        filled = np.flatnonzero(end > begin)
        needed = least_overlap(size, percent)
        if len(filled) < needed:
            continue
        lists = [postings[begin[at]:end[at]]
                 for at in filled[np.argsort((end - begin)[filled], kind="stable")]]
        probed = min(needed - 1, int(needed / (
            MERGE_COST * math.log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[:len(lists) - probed], lists[len(lists) - probed:]
        others, overlap = merged_counts(short)
        open_ = overlap >= needed - probed
        others, overlap = others[open_], overlap[open_]
        for seen, other_list in enumerate(long):
            if seen % 8 == 0:
                reachable = overlap + len(long) - seen >= needed
                others, overlap = others[reachable], overlap[reachable]
                if not len(others):
                    break
            at = np.minimum(np.searchsorted(other_list, others), len(other_list) - 1)
            overlap += other_list[at] == others
        if len(others):
            similar = 100 * overlap >= percent * (size + sizes[others] - overlap)
            for other in others[similar].tolist():
                groups.unite(number, other)
    result = np.empty(len(sets), np.int64)
    result[order] = order[[groups.find(number) for number in range(len(sets))]]
    return result.tolist()


def _candidate_groups(filled: DataFrame, percent: int, words: int) -> DataFrame:
    """``node`` and ``root`` for every shingle set that may have a similar one: sets with equal
    root share rare shingles, directly or through others, and all similar sets do."""
    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, owners, sizes = [], [], []
            for shingles in shingle_sets(texts_of(batch), words):
                if len(shingles):
                    count = _examined(len(shingles), percent)[0]
                    tokens.append(shingles[:count])
                    owners.append(np.full(count, _signature(shingles)))
                    sizes.append(np.full(count, len(shingles)))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)),
                     pa.array(np.concatenate(owners)), pa.array(np.concatenate(sizes))],
                    names=["token", "node", "size"])

    def at_least(size):
        return F.ceil(size * F.lit(percent) / 100)

    def spare(size):
        return F.floor(size * F.lit(SPARE)) + 1

    token = Window.partitionBy("token")
    shared = (filled.mapInArrow(first_shingles, "token long, node long, size long")
              .select("token", "node", "size", F.count("*").over(token).alias("frequency"),
                      (F.min("node").over(token) < F.max("node").over(token)).alias("shared"))
              .filter("shared").drop("shared")
              .repartition("node").distinct())
    least = at_least(F.col("size"))
    examined = F.least("size", F.col("size") - least + spare(F.col("size")))
    common = F.least(at_least(F.col("size")), spare(at_least(F.col("size"))))
    own = Window.partitionBy("node")
    # of the examined shingles all but (common - 1) are kept, rarest first; those that occur in
    # no other set come first of all and are already gone
    rare = (shared.withColumn("rank", F.row_number().over(own.orderBy("frequency", "token")))
            .withColumn("found", F.count("*").over(own))
            .filter((F.col("found") >= common)
                    & (F.col("rank") <= F.col("found") - common + 1)))
    links = rare.select(F.col("node").alias("a"), F.min("node").over(token).alias("b"))
    return connected_components(links)


def _search_tasks(candidates: DataFrame, sizes: DataFrame) -> DataFrame:
    """``node`` and ``task`` for each search: small groups share tasks; a group beyond
    ``TASK_SHINGLES`` is dealt into parts, and every pair of parts is a task."""
    sized = candidates.join(sizes, "node")
    groups = sized.groupBy("root").agg(F.sum("size").alias("total"))
    tasks = max(1, math.ceil((groups.agg(F.sum("total")).first()[0] or 0) / (TASK_SHINGLES / 16)))
    parts = F.ceil(2 * F.col("total") / TASK_SHINGLES).cast("int")
    dealt = sized.join(groups.withColumn("parts", F.when(F.col("total") > TASK_SHINGLES, parts)
                                         .otherwise(1)), "root")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (dealt.withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .filter("parts = 1 or part <> other")
            .select("node", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks)))
                    .otherwise(F.xxhash64("root", F.least("part", "other"),
                                          F.greatest("part", "other"))).alias("task")))


def join_similar(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` (distinct ``words``-word shingles) and
    ``component_id``, the smallest key it reaches over links, itself included. Documents link when
    their sets share at least ``percent`` percent of their union.

    Documents with equal sets are one node from the start, so thousands of copies cost one search.
    No pair of documents is ever written out. Texts without words, null ones included, link with
    nothing. Other columns are ignored. Keys are integers.
    """
    ship_package(docs.sparkSession)
    filled = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(texts_of(batch), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_signature(s) for s in sets], pa.int64())],
                names=["key", "size", "node"])

    kind = docs.schema[key].dataType.simpleString()
    sets = stage(filled.mapInArrow(summed, f"key {kind}, size long, node long"), "sets")
    nodes = sets.filter("size > 0").groupBy("node").agg(F.min("key").alias("key"),
                                                         F.min("size").alias("size"))
    candidates = stage(_candidate_groups(filled.select("text"), percent, words), "candidates")
    tasks = (_search_tasks(candidates, nodes.select("node", "size")).groupBy("node")
             .agg(F.collect_set("task").alias("tasks")).join(nodes, "node").select("key", "tasks"))

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = shingle_sets(texts_of(batch), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("tasks"), pa.array([_signature(s) for s in found], pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())],
                names=["tasks", "node", "shingles"])

    def searched(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        roots = similar_groups([np.frombuffer(s, np.uint64)
                                for s in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": node, "b": node[roots]})

    links = (filled.join(tasks, "key").select("text", "tasks")
             .mapInArrow(emitted, "tasks array<long>, node long, shingles binary")
             .select(F.explode("tasks").alias("task"), "node", "shingles")
             .groupBy("task").applyInArrow(searched, "a long, b long"))
    rooted = (sets.join(connected_components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.filter("size > 0").groupBy("root").agg(F.min("key").alias("smallest"))
    return (rooted.join(smallest, "root", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("key"))
                    .alias("component_id")))
