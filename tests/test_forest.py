"""Isolation forest and percentiles: determinism, ranking of planted outliers, flag shares."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spcflow.operators.forest import (
    _grow_forest_fn,
    _pack_forest,
    average_path,
    fit_forest,
    flag_isolated,
    score_matrix,
    score_rows,
)


def _rows(spark, n=2000, spikes=20, seed=7):
    rng = np.random.default_rng(seed)
    values = 25 + 5 * np.sin(np.arange(n) / 10) + rng.normal(0, 0.5, n)
    z = np.abs(rng.normal(0, 1, n))
    spike_idx = np.arange(spikes) * (n // spikes)
    values[spike_idx] *= 5
    z[spike_idx] = 8.0
    data = [(int(i), float(v), float(zz), bool(i in set(spike_idx)))
            for i, (v, zz) in enumerate(zip(values, z))]
    return spark.createDataFrame(data, "id long, metric_value double, z_score double, spike boolean")


def _scores(spark, df):
    nodes = fit_forest(df, ["metric_value", "z_score"], ["id"])
    return score_rows(df, nodes, ["metric_value", "z_score"])


def test_average_path():
    assert average_path(np.array([1.0, 2.0]))[0] == 0.0
    assert average_path(np.array([2.0]))[0] == 1.0
    assert average_path(np.array([3.0]))[0] == pytest.approx(5 / 3)
    harmonic = sum(1 / i for i in range(1, 256))
    assert average_path(np.array([256.0]))[0] == pytest.approx(2 * harmonic - 2 * 255 / 256)


def test_scores_repeatable_and_rank_spikes(spark):
    df = _rows(spark)
    a = {r.id: r.iforest_score for r in _scores(spark, df).collect()}
    b = {r.id: r.iforest_score for r in _scores(spark, df.repartition(7).orderBy(F.rand(3)))
         .collect()}
    assert a == b
    scores = np.array(list(a.values()))
    assert ((scores > 0) & (scores <= 1)).all()
    spikes = [r.id for r in df.where("spike").collect()]
    assert min(a[i] for i in spikes) > np.median(scores)


def test_flags_share_and_edges(spark):
    scored = _scores(spark, _rows(spark))
    flagged = flag_isolated(scored).collect()
    share = sum(r.is_iforest_anomaly for r in flagged) / len(flagged)
    assert 0.04 <= share <= 0.05
    assert all(r.is_iforest_anomaly == 1 for r in flagged if r.spike)
    single = _scores(spark, _rows(spark, n=1, spikes=1))
    assert [r.iforest_score for r in single.collect()] == [None]
    constant = spark.createDataFrame([(i, 1.0, 0.0) for i in range(50)],
                                     "id long, metric_value double, z_score double")
    assert flag_isolated(_scores(spark, constant)).where("is_iforest_anomaly = 1").count() == 0
    empty = constant.limit(0)
    assert flag_isolated(_scores(spark, empty)).count() == 0


def test_shuffled_scoring_matches_broadcast(spark):
    df = _rows(spark, n=600, spikes=6)
    groups = df.withColumn("grp", (F.col("id") % 3).cast("string"))
    nodes = fit_forest(groups, ["metric_value", "z_score"], ["id"], ["grp"])
    broadcast = score_rows(groups, nodes, ["metric_value", "z_score"], ["grp"])
    shuffled = score_rows(groups, nodes, ["metric_value", "z_score"], ["grp"], max_nodes=10,
                          identity=["id"], rows_per_group=50)
    a = {r.id: r.iforest_score for r in broadcast.collect()}
    b = {r.id: r.iforest_score for r in shuffled.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)


@pytest.mark.parametrize("features", [1, 2])
def test_leaf_table_gives_the_scores_of_the_trees(features):
    rng = np.random.default_rng(3)
    pool = pd.DataFrame(rng.normal(size=(3000, features)).round(1),
                        columns=[f"f{i}" for i in range(features)])
    nodes = _grow_forest_fn(features, 20, 256, 5)(pool.assign(_u=rng.random(3000), _model="all"))
    forest = _pack_forest(nodes)["all"]
    x = rng.normal(size=(5000, features)) * 3
    at_splits = nodes.loc[nodes["feature"] == 0, "split"].to_numpy()[:1000]
    x[:len(at_splits), 0] = at_splits
    walked = score_matrix(x, forest)
    assert "table" not in forest
    for _ in range(4):
        looked_up = score_matrix(x, forest)
    assert forest["table"]
    assert np.array_equal(walked, looked_up)


def test_stored_rows_are_not_stored_again(spark, monkeypatch):
    from spcflow.plans import forest

    stored = []

    def stage(rows, label):
        stored.append(label)
        return rows

    monkeypatch.setattr(forest, "stage", stage)
    rows = _rows(spark, 200)
    again = forest.forest_flags(rows, identity=["id"])
    once = forest.forest_flags(rows, identity=["id"], stored=True)
    assert stored == ["forest_input", "forest_nodes", "forest_scores", "forest_nodes", "forest_scores"]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_scored_telemetry_is_not_written_before_it_is_scored(spark, tables_dir, monkeypatch):
    from spcflow.plans import forest

    stored = []
    real = forest.stage

    def stage(rows, label):
        stored.append(label)
        return real(rows, label)

    monkeypatch.setattr(forest, "stage", stage)
    once = forest.iforest_scores(spark, tables_dir).collect()
    assert stored == ["forest_nodes"]
    written = forest.forest_scores(forest._scored(spark, tables_dir)).select(*forest.SCORE_COLUMNS)
    assert sorted(map(str, once)) == sorted(map(str, written.collect()))
