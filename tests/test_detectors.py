"""Baseline statistics, limits and flags on golden windows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spcflow.functions.payloads import land_telemetry
from spcflow.operators.baseline import attach_baseline, window_baseline
from spcflow.operators.detectors import with_spc_flag, with_z_score
from spcflow.operators.windows import assign_windows
from spcflow.plans import telemetry
from tests.helpers import T0, messages, reading

GOLDEN = [
    # values, mean, deviation, z of the last value, spc flag, z flag
    ([7.0], 7.0, 0.0, 0.0, 0, 0),
    ([5.0] * 4, 5.0, 0.0, 0.0, 0, 0),
    ([1.0, 2.0, 3.0], 2.0, 1.0, 1.0, 0, 0),
    ([10.0] * 9 + [110.0], 20.0, 31.622777, 2.846050, 0, 0),
    ([10.0] * 10 + [110.0], 19.090909, 30.151134, 3.015113, 1, 0),
    ([10.0] * 13 + [110.0], 17.142857, 26.726124, 3.474396, 1, 0),
    ([10.0] * 14 + [110.0], 16.666667, 25.819889, 3.614784, 1, 1),
    ([10.0] * 14 + [-90.0], 3.333333, 25.819889, 3.614784, 1, 1),
    ([0.1] * 3, 0.1, 0.0, 0.0, 0, 0),
]


def _score(spark, values):
    # One tumbling 5-minute window holds every reading (one second apart).
    msgs = messages(spark, [reading(v, seconds=i) for i, v in enumerate(values)])
    landed = land_telemetry(msgs)
    base = window_baseline(landed, ["metric_name"], "metric_value", length="5 minutes",
                           slide="5 minutes")
    joined = attach_baseline(landed, base, ["metric_name"], length="5 minutes",
                             slide="5 minutes")
    return with_z_score(with_spc_flag(joined, "metric_value"), "metric_value")


@pytest.mark.parametrize("values,mean,sd,z,spc,zf", GOLDEN)
def test_golden_windows(spark, values, mean, sd, z, spc, zf):
    rows = {r.offset: r for r in _score(spark, values).collect()}
    last = rows[len(values) - 1]
    assert last.moving_avg == pytest.approx(mean, abs=1e-6)
    assert last.moving_stddev == pytest.approx(sd, abs=1e-6)
    assert last.lcl == pytest.approx(mean - 3 * sd, abs=1e-5)
    assert last.ucl == pytest.approx(mean + 3 * sd, abs=1e-5)
    assert last.z_score == pytest.approx(z, abs=1e-6)
    assert (last.is_spc_anomaly, last.is_z_score_outlier) == (spc, zf)
    if values == [0.1] * 3:
        assert all(r.is_spc_anomaly == 0 for r in rows.values())


def test_null_and_nan_values(spark):
    values = [1.0, 3.0, None]
    rows = {r.offset: r for r in _score(spark, values).collect()}
    assert rows[2].z_score is None and rows[2].is_spc_anomaly == 0
    base = window_baseline(land_telemetry(messages(spark, [reading(v, i) for i, v in
                                                          enumerate(values)])),
                           ["metric_name"], "metric_value", length="5 minutes",
                           slide="5 minutes").collect()
    assert base[0].sample_count == 2 and base[0].moving_stddev == pytest.approx(math.sqrt(2))
    # NaN counts as null: no flags from 1, 2, NaN
    nan_rows = _score(spark, [1.0, 2.0, float("nan")]).collect()
    assert all(r.is_spc_anomaly == 0 for r in nan_rows)


def test_window_boundary(spark):
    df = spark.createDataFrame([(T0.replace(minute=5),)], "timestamp timestamp")
    starts = sorted(r.win_start.minute for r in assign_windows(df).collect())
    assert starts == [1, 2, 3, 4, 5]
    nulls = spark.createDataFrame([(None,)], "timestamp timestamp")
    assert assign_windows(nulls).count() == 0


def test_sliding_rows_per_event(spark):
    msgs = messages(spark, [reading(1.0 + i % 3, seconds=i * 7) for i in range(60)])
    landed = land_telemetry(msgs)
    base = window_baseline(landed, ["metric_name"], "metric_value")
    joined = attach_baseline(landed, base, ["metric_name"])
    assert joined.count() == 60 * 5
    assert joined.where((F.col("timestamp") < F.col("win_start"))
                        | (F.col("timestamp") >= F.col("win_end"))).count() == 0


def test_salted_shuffle_join_equals_broadcast(spark):
    # one hot metric holds most rows; the shuffled join salts it over several partitions
    payloads = [reading(1.0 + (i % 5), seconds=i, metric="hot" if i % 4 else "cold")
                for i in range(400)]
    landed = land_telemetry(messages(spark, payloads))
    base = window_baseline(landed, ["metric_name"], "metric_value")
    broadcast = attach_baseline(landed, base, ["metric_name"])
    salted = attach_baseline(landed, base, ["metric_name"], broadcast_max_rows=0, salt_buckets=4)
    cols = ["partition", "offset", "win_start", "moving_avg", "moving_stddev", "sample_count"]
    assert sorted(map(tuple, broadcast.select(*cols).collect())) == sorted(
        map(tuple, salted.select(*cols).collect()))
    assert salted.count() == 400 * 5


def _shuffled_rows(spark, events, base, **kw):
    """Rows on both sides of the shuffled join, and its result."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = attach_baseline(events, base, ["metric_name"], broadcast_max_rows=0, **kw)
        rows = sorted(map(tuple, joined.collect()))
        plan = joined._jdf.queryExecution().optimizedPlan()
        while not plan.nodeName().startswith("Join"):
            plan = plan.children().head()
        sides = [spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, side).count()
                 for side in (plan.left(), plan.right())]
        return sum(sides), rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("metrics, length, most", [(2, "5 minutes", 800), (2, "150 seconds", 800),
                                                   (400, "5 minutes", 4000)])
def test_shuffled_join_repeats_the_smaller_side(spark, metrics, length, most):
    payloads = [reading(1.0 + i % 5, seconds=i % 60, metric=f"m{i % metrics}") for i in range(400)]
    landed = land_telemetry(messages(spark, payloads))
    base = window_baseline(landed, ["metric_name"], "metric_value", length=length)
    rows, shuffled = _shuffled_rows(spark, landed, base, length=length)
    assert rows <= most
    broadcast = attach_baseline(landed, base, ["metric_name"], length=length)
    assert shuffled == sorted(map(tuple, broadcast.collect()))


def test_verdicts_need_no_sort(spark):
    # the same reading in two windows; the later one gives its verdict, with null for a null score
    row = (0, 1, T0, "d", "m", 1.0, T0, T0, 2.0, 0.5, 2.0, 1, 0)
    later = (*row[:6], T0.replace(minute=1), T0.replace(minute=6), 3.0, 0.0, None, 0, 0)
    names = [*telemetry.READING_COLUMNS, *telemetry.LATEST_COLUMNS]
    verdicts = telemetry.per_message_verdicts(spark.createDataFrame([later, row], ", ".join(
        f"{name} {kind}" for name, kind in zip(names, (
            "int", "long", "timestamp", "string", "string", "double", "timestamp", "timestamp", "double",
            "double", "double", "long", "long"), strict=True))), with_latest=True)
    assert "SortAggregate" not in verdicts._jdf.queryExecution().executedPlan().toString()
    found = verdicts.select("windows", "any_spc", *[f"latest_{c}" for c in telemetry.LATEST_COLUMNS[2:]])
    assert [tuple(r) for r in found.collect()] == [(2, 1, 3.0, 0.0, None, 0, 0)]
