"""Exact top-k search by inner product over a pivot-distance index.

Vectors are lifted by one coordinate so that all have the same length; the largest inner products
then belong to the nearest vectors. Each vector is keyed by its nearest pivot and its distance to
it, and the index is sorted by that key. Around a pivot, a query at distance D can only be within r
of vectors whose own distance lies between D - r and D + r. A task therefore starts with the
annulus closest to the queries and moves outwards, and a query drops out as soon as the triangle
inequality shows that nothing further away can enter its list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spcflow.session import ship_package, stage

PIVOTS = 32
#: Expected size of the sample that pivots and first thresholds come from.
SAMPLE = 2048
#: Queries searched together, and vectors of an annulus scored together.
QUERY_BLOCK, ANNULUS = 4096, 512


def whole_vectors(vectors: DataFrame, key: str, embedding: str, scale: int) -> DataFrame:
    """``key``, ``vector`` (64-bit integers floor(scale * x), as binary) and ``energy`` (its
    squared length). Vectors that are null or hold a null or non-finite component are left out."""
    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, values in enumerate(batch.column(embedding).to_pylist()):
                if values is not None and None not in values:
                    exact = np.floor(scale * np.array(values, np.float64))
                    if np.isfinite(exact).all():
                        rows.append((row, exact.astype("<i8").tobytes(), float(exact @ exact)))
            at, data, energy = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(at, pa.int64())), pa.array(data, pa.binary()),
                 pa.array(energy, pa.float64())], names=[key, "vector", "energy"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, embedding).mapInArrow(
        converted, f"`{key}` {kind}, vector binary, energy double")


def _whole(vectors: Iterable[bytes]) -> np.ndarray:
    return np.array([np.frombuffer(v, "<i8") for v in vectors], np.int64)


def _matrix(vectors: Iterable[bytes]) -> np.ndarray:
    return _whole(vectors).astype(np.float64)


def _rounding(most: float, dimension: int) -> float:
    """How far an inner product of vectors with squared lengths up to ``most`` may be off in floating
    point. It is exact while all its sums fit the 53 bits of a double."""
    return 0.0 if most < 2 ** 52 else 2 * (dimension + 2) * most * 2 ** -52


def _lifted(matrix: np.ndarray, most: float) -> np.ndarray:
    rest = np.maximum(most - (matrix * matrix).sum(axis=1), 0)
    return np.column_stack([matrix, np.sqrt(rest)])


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = ((points * points).sum(axis=1)[:, None] + (others * others).sum(axis=1)
               - 2 * points @ others.T)
    return np.sqrt(np.maximum(squares, 0))


def _far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Pivots: sampled points, each the farthest from those chosen before it."""
    chosen, gap = [0], _distances(points, points[:1])[:, 0]
    while len(chosen) < min(count, len(points)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                       key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the highest inner product
    of vectors rounded down to multiples of 1 / ``scale``.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (an integer); ties go to the
    smaller key. Vectors that are null or hold a null or non-finite component take no part, and
    vectors are compared with those of the same dimension. Keys are integers; rows that repeat a
    key count each, except against themselves. Every vector is indexed; only the pivots come from a
    sample, and they do not change the result. Queries are searched in blocks, one after the other, so
    what the driver holds and sends to the tasks has a fixed size. Scores are exact as far as they fit
    64 bits: where doubles would round them, they only choose candidates, with a margin for the error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = stage(whole_vectors(vectors,
                                 key, embedding, scale)
                   .withColumn("dimension", (F.octet_length("vector") / 8).cast("int")), "vectors")
    parts = [_search(points.filter(F.col("dimension") == row["dimension"]), row, is_query, k, key)
             for row in points.groupBy("dimension").agg(
                 F.max("energy").alias("most"), F.count("*").alias("size")).collect()]
    found = spark.createDataFrame([], "query_id long, vec_id long, score long").withColumnRenamed(
        "vec_id", key)
    for part in (p for block in parts for p in block):
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))


def _search(points: DataFrame, facts, is_query: Column, k: int, key: str) -> list[DataFrame]:
    """Index vectors of one dimension and search each block of queries in it."""
    spark, most = points.sparkSession, facts["most"]
    sample = points.filter(F.pmod(F.xxhash64(key, F.lit("pivot")), F.lit(1 << 30))
                           < int(min(1, SAMPLE / facts["size"]) * (1 << 30))).toPandas()
    if not len(sample):
        sample = points.limit(1).toPandas()
    sampled, sampled_ids = _matrix(sample["vector"]), sample[key].to_numpy()
    pivots = _far_apart(_lifted(sampled, most), PIVOTS)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gaps = _distances(_lifted(_matrix(batch.column("vector").to_pylist()), most),
                                  pivots)
                nearest = gaps.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key), batch.column("vector"), pa.array(nearest),
                     pa.array(gaps[np.arange(len(gaps)), nearest])],
                    names=[key, "vector", "pivot", "distance"])

    kind = points.schema[key].dataType.simpleString()
    index = stage(points.select(key, "vector")
                  .mapInArrow(keyed, f"`{key}` {kind}, vector binary, pivot long, distance double")
                  .repartitionByRange("pivot", "distance", key)
                  .sortWithinPartitions("pivot", "distance", key), "pivot-index")
    queries = points.filter(is_query).select(key, "vector")
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)) == block
                               ).toPandas()
        if not len(asked):
            continue
        matrix, ids = _matrix(asked["vector"]), asked[key].to_numpy()
        # the k-th best score within the sample is a floor for the k-th best of all
        scores = np.where(ids[:, None] == sampled_ids, -np.inf, matrix @ sampled.T)
        floor = (np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k
                 else np.full(len(ids), -np.inf))
        # queries keep a zero in the added coordinate, so inner products stay as they are
        flat = np.column_stack([matrix, np.zeros(len(matrix))])
        sent = spark.sparkContext.broadcast(
            (ids, _whole(asked["vector"]), _distances(flat, pivots), floor, most, k))
        found.append(stage(index.mapInArrow(
            _searcher(sent, key), f"query_id long, `{key}` long, score long"), "nearest"))
        sent.unpersist()
    return found


def _searcher(sent, key: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, whole_queries, to_pivots, floor, most, k = sent.value
        matrix = whole_queries.astype(np.float64)
        margin = _rounding(most, matrix.shape[1])
        floor = floor - margin
        # twice the inner product of a query and a vector is this sum less their squared distance
        reach = (matrix * matrix).sum(axis=1) + most
        slack = 1e-6 * reach + 1
        best: list[list[tuple[int, int]]] = [[] for _ in ids]
        for batch in batches:
            if not batch.num_rows:
                continue
            whole, keys = _whole(batch.column("vector").to_pylist()), batch.column(key).to_numpy()
            vectors = whole.astype(np.float64)
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(pivot, prepend=-1)),
                                             np.arange(0, len(pivot), ANNULUS), [len(pivot)]]))
            # index files may be read in any order, so a ring's ends can lie anywhere in it
            inner = np.minimum.reduceat(distance, cuts[:-1])[:, None]
            outer = np.maximum.reduceat(distance, cuts[:-1])[:, None]
            away = to_pivots.T[pivot[cuts[:-1]]]
            gaps = np.maximum(0, np.maximum(inner - away, away - outer))
            for ring in np.argsort(gaps.mean(axis=1), kind="stable"):
                open_queries = np.flatnonzero(reach - gaps[ring] ** 2 + slack >= 2 * floor)
                if not len(open_queries):
                    continue
                rows = slice(cuts[ring], cuts[ring + 1])
                scores = matrix[open_queries] @ vectors[rows].T
                scores[ids[open_queries][:, None] == keys[rows]] = -np.inf
                hits = np.isfinite(scores) & (scores >= floor[open_queries][:, None])
                for at in np.flatnonzero(hits.any(axis=1)):
                    query = open_queries[at]
                    exact = (whole[rows][hits[at]] @ whole_queries[query] if margin
                             else scores[at][hits[at]].astype(np.int64))
                    merged = best[query] + list(zip((-exact).tolist(), keys[rows][hits[at]].tolist(),
                                                    strict=True))
                    best[query] = sorted(merged)[:k]
                    if len(best[query]) == k:
                        floor[query] = max(floor[query], -best[query][-1][0] - margin)
        rows = [(int(ids[q]), found, -score) for q, own in enumerate(best)
                for score, found in own]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         names=["query_id", key, "score"])
    return search
