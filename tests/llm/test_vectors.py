"""Vector search against all inner products."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from spcflow.llm import vector_search
from spcflow.llm.vector_search import top_inner_products
from spcflow.session import stage


def _brute_force(whole: dict) -> set:
    expected = set()
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i)
                        for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    return expected


def test_top_inner_products_equal_brute_force(spark):
    chance = random.Random(3)
    rows = [(i, [chance.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    odd = [(400, None), (410, [None] * 8), (420, [math.nan] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    assert set(map(tuple, top_inner_products(table, F.col("vec_id") % 10 == 0).collect())
               ) == _brute_force(whole)


def test_index_files_may_be_read_in_any_order(spark, monkeypatch):
    def reversed_files(table, label):
        table = stage(table, label)
        return table if label != "pivot-index" else table.coalesce(1).sortWithinPartitions(
            "pivot", F.floor(F.col("distance") / 500).desc(), "distance")

    monkeypatch.setattr(vector_search, "stage", reversed_files)
    monkeypatch.setattr(vector_search, "PIVOTS", 2)
    monkeypatch.setattr(vector_search, "SAMPLE", 20)
    chance = random.Random(4)
    rows = [(i, [chance.gauss(0, 1) for _ in range(3)]) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    assert set(map(tuple, top_inner_products(table, F.col("vec_id") % 10 == 0).collect())
               ) == _brute_force(whole)


def test_scores_beyond_the_precision_of_doubles_are_exact(spark):
    chance = random.Random(5)
    rows = [(i, [chance.uniform(90_000, 110_000) for _ in range(16)]) for i in range(200)]
    # differences in the last component alone decide between these
    rows += [(200 + i, rows[0][1][:-1] + [rows[0][1][-1] + i / 1024]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    assert set(map(tuple, top_inner_products(table, F.col("vec_id") % 10 == 0).collect())
               ) == _brute_force(whole)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    chance = random.Random(6)
    rows = [(i, [chance.gauss(0, 1) for _ in range(4)]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    assert set(map(tuple, top_inner_products(table, F.col("vec_id") % 10 == 0).collect())
               ) == _brute_force(whole)
