"""Incidents, and detectors measured against injected faults, recomputed row by row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from spcflow.plans import forest, telemetry
from tests.helpers import messages


def _flagged(rows, flag):
    """Window rows with the flag, by message."""
    found = defaultdict(list)
    for row in rows:
        if row[flag]:
            found[row.partition, row.offset].append(row)
    return found


def test_incidents(spark, tables_dir):
    rows = telemetry.z_score_flags(spark, tables_dir).collect()
    series = defaultdict(list)
    for hits in _flagged(rows, "is_spc_anomaly").values():
        series[hits[0].device_id, hits[0].metric_name].append(
            (hits[0].timestamp, max(r.is_z_score_outlier for r in hits),
             max(r.z_score for r in hits)))
    expected = set()
    for key, readings in series.items():
        readings.sort()
        parts = [[readings[0]]]
        for reading in readings[1:]:
            if reading[0] - parts[-1][-1][0] > dt.timedelta(minutes=5):
                parts.append([])
            parts[-1].append(reading)
        expected |= {(*key, p[0][0], p[-1][0], len(p), sum(r[1] for r in p),
                      round(max(r[2] for r in p), 6)) for p in parts}
    got = [(*row[:6], round(row[6], 6)) for row in map(
        tuple, telemetry.anomaly_incidents(spark, tables_dir).collect())]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_incident_gap_is_inclusive(spark):
    start = dt.datetime(2024, 1, 1, 0, 4)
    rows = [(None, "m", start + dt.timedelta(seconds=s), 0, 4.0) for s in (0, 300, 601, 601)]
    flagged = spark.createDataFrame(
        rows, "device_id string, metric_name string, timestamp timestamp, any_z int, peak_z double")
    got = telemetry.group_incidents(flagged).orderBy("started_at").collect()
    assert [row.readings for row in got] == [2, 2]


def test_precision_by_fault(spark, tables_dir):
    rows = telemetry.z_score_flags(spark, tables_dir).collect()
    faults = {(r.device_id, r.metric_name, r.injected_at) for r in spark.read.parquet(
        f"{tables_dir}/fault_injections.parquet").collect()}
    expected = {}
    for flag, detector in (("is_spc_anomaly", "SPC_3SIGMA"),
                           ("is_z_score_outlier", "Z_SCORE_OUTLIER")):
        for metric in {r.metric_name for r in rows}:
            hits = [h[0] for h in _flagged(rows, flag).values() if h[0].metric_name == metric]
            matched = sum((h.device_id, metric, h.timestamp) in faults for h in hits)
            expected[metric, detector] = (len(hits), matched, len(hits) - matched,
                                          matched / len(hits) if hits else None)
    got = telemetry.detector_precision_by_fault(spark, tables_dir).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == expected


def test_history_forest(spark, tables_dir):
    rows = forest.history_forest_scoring(spark, tables_dir).collect()
    assert len(rows) == telemetry.z_score_flags(spark, tables_dir).count()
    assert len({row.threshold for row in rows}) == 1
    assert all(row.is_iforest_anomaly == (row.iforest_score > row.threshold) for row in rows)
    assert 0 < sum(row.is_iforest_anomaly for row in rows) < len(rows)
