"""Stored metrics history: replacing-key collapse against a brute force, and keyed merges."""

from __future__ import annotations

import datetime as dt
import math

from spcflow.operators.history import METRIC_COLUMNS, latest_versions, merge_into_keyed_table

T = dt.datetime(2024, 1, 1, 0, 0, 0, 1000)


def _rows(spark):
    w1, w2 = dt.datetime(2024, 1, 1, 0, 5), dt.datetime(2024, 1, 1, 0, 6)
    feb = dt.datetime(2024, 2, 1)
    data = [
        (T, "d", "m", 1.0, 1.0, 0.1, 0.0, 0, w1),
        (T, "d", "m", 1.0, 1.1, 0.1, 0.5, 0, w2),
        (T, "d", "m", 1.0, 1.1, 0.1, 0.5, 0, w2),          # exact repeat
        (T, "", "m", 2.0, 1.0, 0.1, 0.0, 0, w1),           # empty device is its own key
        (T, "", "m", float("nan"), 1.0, 0.1, float("nan"), 0, w1),  # NaN ranks highest
        (feb, "d", "m", 3.0, 3.0, 0.0, 0.0, 0, feb),
    ]
    return spark.createDataFrame(data, "timestamp timestamp, device_id string, metric_name "
                                 "string, metric_value double, moving_avg double, moving_stddev "
                                 "double, z_score double, is_spc_anomaly long, win_end timestamp")


def test_latest_versions(spark):
    out = {(r.device_id, r.timestamp): r for r in latest_versions(_rows(spark)).collect()}
    assert len(out) == 3
    assert out[("d", T)].moving_avg == 1.1
    assert math.isnan(out[("", T)].metric_value)
    again = latest_versions(latest_versions(_rows(spark)))
    assert again.count() == 3


def test_keyed_merge_equals_collapse(spark, scratch_dir):
    rows = _rows(spark)
    path = scratch_dir + "/keyed"
    jan = rows.where("timestamp < '2024-02-01'")
    feb = rows.where("timestamp >= '2024-02-01'")
    merge_into_keyed_table(path, jan, first=True)
    merge_into_keyed_table(path, feb, first=False)
    merge_into_keyed_table(path, jan, first=False)   # re-applied batch changes nothing
    table = spark.read.parquet(path).select(*METRIC_COLUMNS)
    expected = latest_versions(rows)
    key = ["metric_name", "device_id", "timestamp", "win_end", "moving_avg"]
    assert sorted(map(tuple, table.select(*key).collect())) == sorted(
        map(tuple, expected.select(*key).collect()))


def test_range_read_prunes_months(spark, scratch_dir):
    from spcflow.operators.history import write_month_layout
    from spcflow.plans.history import read_history_range
    path = scratch_dir + "/layout"
    write_month_layout(_rows(spark), path)
    rows = read_history_range(spark, path, "m", dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc),
                              dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "yyyymm" in partition_filters and "202402" in partition_filters
    assert rows.count() == 1


def test_release_staged_removes_only_staged_tables(spark, scratch_dir):
    import os

    from spcflow.session import checkpoint_root, release_staged, stage
    release_staged(spark)
    kept = scratch_dir + "/kept"
    _rows(spark).write.parquet(kept)
    staged = stage(_rows(spark), "release_check")
    assert staged.count() == 6
    root = checkpoint_root(spark).replace("file:", "")
    before = os.listdir(root + "/spcflow-stage")
    assert any(name.startswith("release_check-") for name in before)
    assert release_staged(spark) == 1
    after = os.listdir(root + "/spcflow-stage")
    assert not any(name.startswith("release_check-") for name in after)
    assert os.path.isdir(kept)
