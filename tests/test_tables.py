"""Jobs over the sample tables: brute-force checks and invariants over whole tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spcflow.plans import history, telemetry

MINUTE_US = 60_000_000


def _brute_force_scores(landed: pd.DataFrame) -> pd.DataFrame:
    """Baselines, flags and z-scores with plain pandas: five 5-minute windows per reading."""
    rows = landed.dropna(subset=["timestamp", "metric_name"]).copy()
    ts = rows["timestamp"].astype("datetime64[us]").astype("int64")
    parts = []
    for k in range(5):
        part = rows.copy()
        part["win_start_us"] = (ts // MINUTE_US - k) * MINUTE_US
        parts.append(part)
    exp = pd.concat(parts)
    stats = exp.groupby(["win_start_us", "metric_name"])["metric_value"].agg(
        moving_avg="mean", moving_stddev=lambda s: s.std(ddof=1), sample_count="count")
    stats["moving_stddev"] = stats["moving_stddev"].fillna(0.0)
    out = exp.join(stats, on=["win_start_us", "metric_name"])
    sd, v, m = out["moving_stddev"], out["metric_value"], out["moving_avg"]
    out["spc"] = ((sd > 0) & ((v > m + 3 * sd) | (v < m - 3 * sd))).astype(int)
    with np.errstate(divide="ignore", invalid="ignore"):
        z = np.where(sd == 0, 0.0, (v - m).abs() / sd)
    out["z"] = np.where(v.isna(), np.nan, z)
    return out


def test_z_score_flags_brute_force(spark, tables_dir):
    landed = telemetry.landed_rows(spark, tables_dir, telemetry.READING_COLUMNS).toPandas()
    expected = _brute_force_scores(landed)
    got = telemetry.z_score_flags(spark, tables_dir).withColumn(
        "win_start_us", F.unix_micros("win_start")).toPandas()
    assert len(got) == len(expected)
    merged = got.merge(expected, on=["partition", "offset", "win_start_us"], suffixes=("", "_e"))
    assert len(merged) == len(expected)
    assert np.allclose(merged["moving_avg"], merged["moving_avg_e"], equal_nan=True)
    assert np.allclose(merged["moving_stddev"], merged["moving_stddev_e"])
    assert (merged["is_spc_anomaly"] == merged["spc"]).all()
    assert np.allclose(merged["z_score"].astype(float), merged["z"], equal_nan=True)
    # at the defaults a z flag implies an SPC flag
    assert ((merged["is_z_score_outlier"] == 1) <= (merged["is_spc_anomaly"] == 1)).all()


def test_landing_one_row_per_message(spark, tables_dir):
    landed = telemetry.telemetry_landing(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/telemetry_messages.parquet")
    assert landed.count() == raw.select("partition", "offset").distinct().count()


def test_history_collapse_and_layout(spark, tables_dir):
    latest = history.latest_per_reading(spark, tables_dir)
    keys = latest.select("metric_name", "device_id", "timestamp")
    assert keys.distinct().count() == latest.count()
    layout = history.metrics_month_layout(spark, tables_dir)
    stored = history.stored_metrics(spark, tables_dir)
    assert layout.drop("yyyymm").exceptAll(stored).count() == 0
    assert layout.count() == stored.count()
