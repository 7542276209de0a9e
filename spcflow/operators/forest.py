"""A distributed, repeatable isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting, per model (the whole input, one group such as a metric, or one micro-batch):

1. Every row gets a uniform hash ``u`` of (seed, row identity), never of position, so the
   forest does not depend on partitioning or row order. The ``trees * sample`` rows with the
   smallest ``u`` form the model's pool: a threshold filter keeps about twice that many
   candidates, and a window over the candidates (bounded by the pool size) keeps the exact
   smallest ones. The full input is never copied per tree or sorted globally.
2. ``groupBy(model).applyInPandas`` grows the trees from the pool (at most trees * sample rows
   per group): each tree draws psi = min(sample, n) pool rows with its own seeded generator and
   splits on a random feature at a uniform point between the node's minimum and maximum, to
   depth ceil(log2 psi).

The fitted forest is a table of nodes, at most trees * (2 * psi - 1) per model: bounded by
construction, independent of the input size. Scoring broadcasts it (after checking its size)
and runs a vectorised traversal in ``mapInPandas``: score = 2 ** (-mean path / c(psi)), where a
leaf holding m rows adds c(m) to its depth, c(n) = 2 H(n-1) - 2 (n-1) / n, c(2) = 1, c(1) = 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spcflow import config
from spcflow.session import ship_package

MODEL_COL = "_model"
NODE_FIELDS = [
    ("tree", T.IntegerType()),
    ("node", T.IntegerType()),
    ("depth", T.IntegerType()),
    ("feature", T.IntegerType()),
    ("split", T.DoubleType()),
    ("left", T.IntegerType()),
    ("right", T.IntegerType()),
    ("size", T.LongType()),
    ("psi", T.LongType()),
]


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n) = 2 H(n - 1) - 2 (n - 1) / n, with H the exact harmonic number: the average path
    length of an unsuccessful search in a binary search tree of n points; 0 for n below 2."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    many = n > 1
    harmonic = np.cumsum(1.0 / np.arange(1, max(2, int(n.max(initial=0)))))
    out[many] = 2.0 * harmonic[n[many].astype(int) - 2] - 2.0 * (n[many] - 1.0) / n[many]
    return out


def filled_feature(col: str):
    """A forest feature: null and NaN count as 0.0. Features have single precision, so that the last
    digits of a mean, which depend on the order of summation, do not shape the trees."""
    value = F.coalesce(F.nanvl(F.col(col).cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.greatest(F.lit(-3e38), F.least(F.lit(3e38), value)).cast("float").cast("double")


def _model_column(rows: DataFrame, model_keys: Sequence[str]) -> DataFrame:
    if model_keys:
        return rows.withColumn(MODEL_COL, F.to_json(F.struct(*model_keys)))
    return rows.withColumn(MODEL_COL, F.lit("all"))


def sample_pool(rows: DataFrame, features: Sequence[str], identity: Sequence[str],
                model_keys: Sequence[str] = (), trees: int = config.FOREST_TREES,
                sample: int = config.FOREST_SAMPLE, seed: int = config.FOREST_SEED) -> DataFrame:
    """Per model, the ``trees * sample`` rows with the smallest identity hash, with features.

    Columns: _model, _u, f0..fk. A model whose input is smaller than the pool keeps all rows.
    """
    pool_size = trees * sample
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
    keyed = _model_column(rows, model_keys).select(
        MODEL_COL, u.alias("_u"), *[filled_feature(c).alias(f"f{i}") for i, c in
                                    enumerate(features)])
    counts = keyed.groupBy(MODEL_COL).agg(F.count(F.lit(1)).alias("_n"))
    # Keep about twice the pool (plus slack) per model; with uniform hashes a shortfall below
    # the pool size is vanishingly unlikely.
    cut = F.least(F.lit(1.0), (F.lit(2.0 * pool_size + 64.0)) / F.col("_n"))
    thresholds = counts.select(MODEL_COL, cut.alias("_cut"))
    candidates = keyed.join(thresholds, MODEL_COL).where(F.col("_u") <= F.col("_cut"))
    order = Window.partitionBy(MODEL_COL).orderBy("_u", *[f"f{i}" for i in range(len(features))])
    return candidates.withColumn("_rank", F.row_number().over(order)).where(
        F.col("_rank") <= pool_size).drop("_rank", "_cut")


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int, psi: int,
               tree: int) -> list[tuple]:
    """Nodes of one isolation tree over sample ``x`` (rows x features), breadth first."""
    nodes: list[list] = []
    queue = [(np.arange(len(x)), 0, -1, 0)]
    while queue:
        idx, depth, parent, side = queue.pop(0)
        node_id = len(nodes)
        nodes.append([tree, node_id, depth, -1, 0.0, -1, -1, len(idx), psi])
        if parent >= 0:
            nodes[parent][5 if side == 0 else 6] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if len(splittable) == 0:
            continue
        feature = int(splittable[rng.integers(len(splittable))])
        split = float(rng.uniform(lo[feature], hi[feature]))
        goes_left = sub[:, feature] < split
        nodes[node_id][3] = feature
        nodes[node_id][4] = split
        queue.append((idx[goes_left], depth + 1, node_id, 0))
        queue.append((idx[~goes_left], depth + 1, node_id, 1))
    return [tuple(n) for n in nodes]


def _grow_forest_fn(n_features: int, trees: int, sample: int, seed: int):
    def grow(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["_u"] + [f"f{i}" for i in range(n_features)], kind="stable")
        x = pool[[f"f{i}" for i in range(n_features)]].to_numpy(dtype="float64")
        n = len(x)
        rows: list[tuple] = []
        if n >= 2:
            psi = min(sample, n)
            max_depth = int(math.ceil(math.log2(psi)))
            for t in range(trees):
                rng = np.random.default_rng([seed, t])
                pick = rng.choice(n, size=psi, replace=False)
                rows.extend(_grow_tree(x[np.sort(pick)], rng, max_depth, psi, t))
        out = pd.DataFrame(rows, columns=[f for f, _ in NODE_FIELDS])
        out.insert(0, MODEL_COL, pool[MODEL_COL].iloc[0] if n else None)
        return out
    return grow


def fit_forest(rows: DataFrame, features: Sequence[str], identity: Sequence[str],
               model_keys: Sequence[str] = (), trees: int = config.FOREST_TREES,
               sample: int = config.FOREST_SAMPLE, seed: int = config.FOREST_SEED) -> DataFrame:
    """The forest as a node table: one row per (model, tree, node).

    Columns: _model, tree, node, depth, feature (-1 for a leaf), split, left, right, size,
    psi. A model of fewer than two rows has no trees.
    """
    ship_package(rows.sparkSession)
    pool = sample_pool(rows, features, identity, model_keys, trees, sample, seed)
    schema = T.StructType([T.StructField(MODEL_COL, T.StringType())]
                          + [T.StructField(f, t) for f, t in NODE_FIELDS])
    return pool.groupBy(MODEL_COL).applyInPandas(
        _grow_forest_fn(len(features), trees, sample, seed), schema)


def _pack_forest(nodes: pd.DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """Per model, node arrays of shape (trees, max_nodes) for vectorised traversal."""
    packed = {}
    for model, g in nodes.groupby(MODEL_COL):
        n_trees = int(g["tree"].max()) + 1
        width = int(g["node"].max()) + 1
        shape = (n_trees, width)
        feature = np.full(shape, -1, dtype="int64")
        split = np.zeros(shape)
        left = np.full(shape, -1, dtype="int64")
        right = np.full(shape, -1, dtype="int64")
        leaf_path = np.zeros(shape)
        t, i = g["tree"].to_numpy(), g["node"].to_numpy()
        feature[t, i] = g["feature"].to_numpy()
        split[t, i] = g["split"].to_numpy()
        left[t, i] = g["left"].to_numpy()
        right[t, i] = g["right"].to_numpy()
        leaf_path[t, i] = g["depth"].to_numpy() + average_path(g["size"].to_numpy())
        psi = float(g["psi"].iloc[0])
        packed[model] = {
            "feature": feature, "split": split, "left": left, "right": right,
            "leaf_path": leaf_path, "depth": int(g["depth"].max()),
            "norm": float(average_path(np.array([psi]))[0]),
        }
    return packed


#: Rows of a model that a process scores by walking its trees before it builds a table of their leaves,
#: and the most cells that one tree may have in it.
ROWS_BEFORE_TABLE = 20_000
TABLE_CELLS = 1 << 15


def leaf_table(forest: dict[str, np.ndarray]) -> dict | None:
    """Where each tree sends every value, looked up instead of walked; None if that takes too much room.

    The splits of a tree cut each feature into intervals, and all values in one cell of that grid end in
    one leaf. ``cells[t]`` names the leaf of each cell; ``steps[j][t]`` gives a cell's share by feature j
    for the rank of a value among the splits of all trees, ``splits[j]``.
    """
    n_features = int(forest["feature"].max()) + 1
    own = [[np.unique(split[feature == j]) for j in range(n_features)]
           for feature, split in zip(forest["feature"], forest["split"], strict=True)]
    if not n_features or max(math.prod(len(s) + 1 for s in tree) for tree in own) > TABLE_CELLS:
        return None
    splits = [np.unique(np.concatenate([tree[j] for tree in own])) for j in range(n_features)]
    steps = [np.zeros((len(own), len(s) + 1), np.int32) for s in splits]
    cells = []
    for t, tree in enumerate(own):
        size = 1
        for j, cuts in enumerate(tree):
            # a value of rank r is at least splits[r - 1] and below splits[r]
            steps[j][t, 1:] = np.searchsorted(cuts, splits[j], side="right") * size
            size *= len(cuts) + 1
        # the lowest value of each interval stands for it
        lowest = np.meshgrid(*[np.append(-np.inf, cuts) for cuts in reversed(tree)], indexing="ij")
        x = np.stack([side.ravel() for side in reversed(lowest)], axis=1)
        one = {name: forest[name][t:t + 1] for name in ("feature", "split", "left", "right")}
        cells.append(_leaves(x, one | {"depth": forest["depth"]})[0].astype(np.int32))
    return {"splits": splits, "steps": steps, "cells": cells}


def _table_scores(x: np.ndarray, forest: dict[str, np.ndarray], table: dict) -> np.ndarray:
    ranks = [np.searchsorted(splits, x[:, j], side="right") for j, splits in enumerate(table["splits"])]
    total = np.zeros(len(x))
    for t, cells in enumerate(table["cells"]):
        cell = np.take(table["steps"][0][t], ranks[0])
        for step, rank in zip(table["steps"][1:], ranks[1:], strict=True):
            cell += np.take(step[t], rank)
        total += np.take(forest["leaf_path"][t], np.take(cells, cell))
    return np.power(2.0, -(total / len(table["cells"])) / forest["norm"])


def score_matrix(x: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    """Anomaly scores of rows ``x`` (rows x features) under one packed forest."""
    forest["scored"] = forest.get("scored", 0) + len(x)
    if forest["scored"] > ROWS_BEFORE_TABLE and "table" not in forest:
        forest["table"] = leaf_table(forest)
    if forest.get("table"):
        return _table_scores(x, forest, forest["table"])
    width = forest["feature"].shape[1]
    base = np.arange(len(forest["feature"]), dtype=np.int32)[:, None] * width
    mean_path = np.take(forest["leaf_path"].ravel(), base + _leaves(x, forest)).mean(axis=0)
    return np.power(2.0, -mean_path / forest["norm"])


def _leaves(x: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    """The leaf of every tree (trees x rows) that each row ends in.

    All trees advance together one level at a time; node arrays are read with flat ``take``
    lookups (tree offset + node), and the loop stops once every row has reached a leaf.
    """
    n_trees, width = forest["feature"].shape
    feature = forest["feature"].ravel().astype(np.int32)
    split = forest["split"].ravel()
    left = forest["left"].ravel().astype(np.int32)
    right = forest["right"].ravel().astype(np.int32)
    columns = x.T
    base = (np.arange(n_trees, dtype=np.int32) * width)[:, None]
    node = np.broadcast_to(base, (n_trees, len(x))).copy()
    for _ in range(forest["depth"]):
        feat = np.take(feature, node)
        internal = feat >= 0
        if not internal.any():
            break
        value = np.broadcast_to(columns[0], node.shape)
        for j in range(1, columns.shape[0]):
            value = np.where(feat == j, columns[j], value)
        child = np.where(value < np.take(split, node), np.take(left, node), np.take(right, node))
        node = np.where(internal, base + child, node)
    return node - base


def _score_frame(frame: pd.DataFrame, forests: dict, n_features: int, passthrough: list[str],
                 score_col: str) -> pd.DataFrame:
    """Scores of one pandas batch whose rows may belong to several models."""
    scores = np.full(len(frame), np.nan)
    for model, idx in frame.groupby(MODEL_COL).indices.items():
        forest = forests.get(model)
        if forest is None:
            continue
        x = frame[[f"_f{i}" for i in range(n_features)]].to_numpy("float64")[idx]
        scores[idx] = score_matrix(x, forest)
    out = frame[passthrough].copy()
    out[score_col] = pd.Series(scores, index=frame.index).where(~np.isnan(scores))
    return out


def score_rows(rows: DataFrame, nodes: DataFrame, features: Sequence[str],
               model_keys: Sequence[str] = (), score_col: str = "iforest_score",
               max_nodes: int = 5_000_000, identity: Sequence[str] | None = None,
               rows_per_group: int = 200_000) -> DataFrame:
    """``rows`` with ``score_col``: the isolation score under its model (null without one).

    The node table is bounded by trees * (2 * sample - 1) per model. Up to ``max_nodes`` nodes
    in all it is broadcast to the scoring tasks. Beyond that (very many models) the scoring is
    shuffled instead: each model's rows are split into hash buckets of about
    ``rows_per_group`` rows by ``identity``, the model's nodes are replicated once per bucket,
    and each (model, bucket) group is scored on its own, so no group grows with the data.
    """
    spark = rows.sparkSession
    ship_package(spark)
    keyed = _model_column(rows, model_keys)
    n_features = len(features)
    with_features = keyed.select(
        "*", *[filled_feature(c).alias(f"_f{i}") for i, c in enumerate(features)])
    out_schema = T.StructType(keyed.schema.fields + [T.StructField(score_col, T.DoubleType())])
    passthrough = [f.name for f in keyed.schema.fields]
    n_nodes = nodes.count()

    if n_nodes <= max_nodes:
        packed = _pack_forest(nodes.toPandas())
        shared = spark.sparkContext.broadcast(packed)

        names = [MODEL_COL, *[f"_f{i}" for i in range(n_features)]]

        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            frame = pd.concat(columns, axis=1, keys=names)
            return _score_frame(frame, shared.value, n_features, [], score_col)[score_col]

        # only the features and the model's name travel to Python
        return with_features.select(*rows.columns, score(*names).alias(score_col))

    if not identity:
        raise ValueError("scoring beyond the broadcast bound needs the row identity columns")
    counts = keyed.groupBy(MODEL_COL).agg(F.count(F.lit(1)).alias("_n"))
    buckets = counts.select(
        MODEL_COL, F.greatest(F.lit(1), F.ceil(F.col("_n") / rows_per_group)).alias("_b"))
    bucketed = with_features.join(buckets, MODEL_COL).withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in identity]), F.col("_b"))).drop("_b")
    replicated = nodes.join(buckets, MODEL_COL).withColumn(
        "_bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_b") - 1))).drop("_b")

    def score_group(batch: pd.DataFrame, group_nodes: pd.DataFrame) -> pd.DataFrame:
        if batch.empty:
            return pd.DataFrame({name: pd.Series(dtype="object") for name in out_schema.names})
        forests = _pack_forest(group_nodes) if not group_nodes.empty else {}
        return _score_frame(batch, forests, n_features, passthrough, score_col)

    scored = bucketed.groupBy(MODEL_COL, "_bucket").cogroup(
        replicated.groupBy(MODEL_COL, "_bucket")).applyInPandas(score_group, out_schema)
    return scored.drop(MODEL_COL)


def flag_isolated(scored: DataFrame, score_col: str = "iforest_score",
                  contamination: float = config.FOREST_CONTAMINATION,
                  group_cols: Sequence[str] = (), exact: bool = True,
                  flag_col: str = "is_iforest_anomaly", stored: bool = False) -> DataFrame:
    """Adds ``flag_col``: 1 when the score is strictly above the (1 - contamination) quantile of
    its scope's scores (the whole input, or each group), else 0; null scores give 0.

    ``exact`` uses the exact nearest-rank percentile (the value at rank ceil(p * n)), so at most
    the contamination share of a scope lies strictly above it; otherwise an approximate one
    whose rank is within 0.01% of the row count. Ties at the threshold are not flagged, and
    constant or single-row scopes flag nothing. ``stored`` tells that ``scored`` is materialised.
    """
    from spcflow.operators.joins import bounded_broadcast
    from spcflow.operators.quantiles import approx_percentile, exact_percentile
    from spcflow.session import stage

    p = 1.0 - contamination
    if exact:
        thresholds = exact_percentile(scored, score_col, p, group_cols, "nearest_rank", stored=stored)
    else:
        thresholds = approx_percentile(scored, score_col, p, group_cols)
    keys = list(group_cols) or ["_scope"]
    thresholds = thresholds.select(*group_cols, F.col("percentile").alias("_threshold"))
    if not group_cols:
        thresholds = thresholds.withColumn("_scope", F.lit(0))
        scored = scored.withColumn("_scope", F.lit(0))
    side = bounded_broadcast(stage(thresholds, "forest_thresholds"), 1_000_000)
    joined = scored.join(side, keys, "left")
    flag = F.when(F.col(score_col) > F.col("_threshold"), F.lit(1)).otherwise(F.lit(0))
    out = joined.withColumn(flag_col, flag.cast("long")).drop("_threshold")
    return out.drop("_scope") if not group_cols else out
