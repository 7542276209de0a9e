"""Detector settings weighed against faults, and lasting shifts, on readings made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spcflow.plans import tuning

START = dt.datetime(2024, 1, 1)


def test_settings_are_weighed_by_faults_and_false_alarms(spark):
    # a caught fault whose message came twice, a missed one, and two false alarms, one without device
    peaks = spark.createDataFrame(
        [("d", "m", START, 4.5, 5), ("d", "m", START, 4.5, 5), ("e", "m", START, 2.2, 5),
         (None, "m", START, 3.2, 5), ("d", "other", START, 9.0, 5)],
        "device_id string, metric_name string, timestamp timestamp, peak double, window_minutes int")
    faults = spark.createDataFrame(
        [("d", "m", START), ("f", "m", START)],
        "device_id string, metric_name string, injected_at timestamp")
    rows = tuning.weigh_settings(peaks, faults, minutes=(5, 15)).collect()
    counts = {(r.window_minutes, r.threshold): (r.faults, r.caught, r.false_alarms) for r in rows}
    assert [counts[5, t] for t in tuning.THRESHOLDS] == [
        (2, 1, 2), (2, 1, 1), (2, 1, 1), (2, 1, 0), (2, 1, 0), (2, 0, 0)]
    assert {counts[15, t] for t in tuning.THRESHOLDS} == {(2, 0, 0)}
    assert [(r.window_minutes, r.threshold) for r in rows if r.best] == [(5, 4.0)]
    assert {r.precision for r in rows if r.window_minutes == 15} == {None}


def test_shifts_last_over_gaps_and_end_at_the_historical_level(spark):
    # eight windows above with a gap, one at the level, then seven below: too few
    levels = [12.0] * 4 + [None] * 3 + [13.0] * 4 + [10.0] + [8.0] * 7
    rows = [("d", "m", START + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(levels)]
    rows += [("unknown", "m", START + dt.timedelta(minutes=5 * i), 1.0) for i in range(9)]
    readings = spark.createDataFrame(
        rows, "device_id string, metric_name string, timestamp timestamp, metric_value double")
    baselines = spark.createDataFrame(
        [("d", "m", 10.0, 2.0)],
        "device_id string, metric_name string, historical_mean double, historical_stddev double")
    [shift] = tuning.find_shifts(readings, baselines).collect()
    assert (shift.side, shift.windows, shift.readings, shift["shift"]) == ("above", 8, 8, 1.25)
    assert shift.ended_at - shift.started_at == dt.timedelta(minutes=55)
    assert tuning.find_shifts(readings.limit(0), baselines).count() == 0
