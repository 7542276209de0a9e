"""The monitor's account of its messages, corrections of live verdicts, and scoring by stored history, on
small made-up streams."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from spcflow.plans import monitoring
from spcflow.plans.telemetry import z_score_flags
from spcflow.sources.messages import read_message_stream
from spcflow.streaming import jobs
from spcflow.streaming.monitor import END_OF_INPUT_METRIC
from spcflow.streaming.screening import unseen
from tests.test_streaming_semantics import _marker_batches, _write_batch


def test_offsets_are_kept_as_intervals():
    draw = np.random.default_rng(1)
    order = np.concatenate([draw.permutation(400), draw.integers(-5, 400, 100)])
    spans, seen = np.zeros((0, 2), np.int64), set()
    for chunk in np.array_split(order, 23):
        new, spans = unseen(chunk, spans)
        for number, fresh in zip(chunk.tolist(), new.tolist(), strict=True):
            assert fresh == (number not in seen)
            seen.add(number)
    assert sorted(seen) == [n for a, b in spans for n in range(a, b)]
    assert len(spans) <= 6  # gaps count, not numbers


def _source(spark, folder):
    """Half an hour of readings with a spike, then an hour later a second file with stragglers."""
    source = f"{folder}/telemetry_messages.parquet"
    os.makedirs(source)
    first = [(i, (i * 10, 500.0 if i == 100 else float(i % 7))) for i in range(180)]
    _write_batch(spark, source, 0, first, 1_000)
    _write_batch(spark, source, 1, [(180, (880, 900.0)), (181, (1100, 3.0)), (182, (5400, 1.0)), first[0]],
                 1_010)
    _marker_batches(spark, source, 2, 2_000)
    return source


def test_account_and_corrections(spark, scratch_dir):
    stream = read_message_stream(spark, _source(spark, scratch_dir), max_files_per_trigger=1)
    jobs.start_audited_monitor(stream, f"{scratch_dir}/out", f"{scratch_dir}/cp").awaitTermination()
    scored = monitoring.monitor_output(spark, f"{scratch_dir}/out", "scored")
    account = monitoring.monitor_output(spark, f"{scratch_dir}/out", "messages")
    # The first file ends at second 1790, so the watermark stands at 1190 for the second.
    late = {r.offset: (r.dropped_windows, r.windows, r.fully_dropped)
            for r in monitoring.late_readings(account).collect()}
    assert late == {180: (5, 5, True), 181: (1, 5, False)}
    ledger = monitoring.batch_ledger(account, scored).first()
    assert (ledger.messages, ledger.unusable, ledger.late, ledger.partly_late, ledger.on_time,
            ledger.flagged) == (183, 0, 1, 1, 181, 1)

    complete = z_score_flags(spark, scratch_dir).where(F.col("metric_name") != END_OF_INPUT_METRIC)
    corrections = monitoring.verdict_corrections(scored, complete)
    kinds = {r.correction: r["count"] for r in corrections.groupBy("correction").count().collect()}
    assert kinds["added"] == 6 and kinds["changed"] > 0  # the late spike hides the earlier one
    once = monitoring.corrected_verdicts(scored, corrections)
    twice = monitoring.corrected_verdicts(once, corrections)
    expected = complete.select(once.columns)
    for corrected in (once, twice):
        assert corrected.exceptAll(expected).count() == expected.exceptAll(corrected).count() == 0


def test_flagged_and_other_rows_reach_a_memory_table(spark, scratch_dir):
    stream = read_message_stream(spark, _source(spark, scratch_dir), max_files_per_trigger=1)
    jobs.start_spc_monitor(stream, "", f"{scratch_dir}/cp", name="monitor_rows_test",
                           sink_format="memory").awaitTermination()
    flags = {r.is_spc_anomaly: r["count"]
             for r in spark.table("monitor_rows_test").groupBy("is_spc_anomaly").count().collect()}
    assert flags[1] == 5 and flags[0] > 800


def test_scoring_by_history(spark, scratch_dir):
    history = spark.createDataFrame(
        [("d1", "m", v) for v in (1.0, 2.0, 3.0, float("nan"))] + [("d2", "m", 4.0), ("d3", "m", float("inf"))],
        "device_id string, metric_name string, metric_value double")
    baselines = monitoring.device_baselines(history).cache()
    known = {r.device_id: (r.historical_mean, r.historical_stddev, r.sample_count, r.ucl)
             for r in baselines.collect()}
    assert known == {"d1": (2.0, 1.0, 3, 5.0), "d2": (4.0, 0.0, 1, 4.0), "d3": (None, None, 0, None)}
    stream = read_message_stream(spark, _source(spark, scratch_dir), max_files_per_trigger=1)
    jobs.start_historical_scoring(stream, baselines, f"{scratch_dir}/out",
                                  f"{scratch_dir}/cp").awaitTermination()
    rows = {r.offset: r for r in spark.read.parquet(f"{scratch_dir}/out").where("metric_name = 'm'")
            .collect()}
    assert len(rows) == 183  # nothing is too late, and the copy counts once
    assert (rows[180].is_spc_anomaly, rows[180].is_z_score_outlier, rows[180].z_score) == (1, 1, 898.0)
    assert (rows[3].is_spc_anomaly, rows[3].z_score) == (0, 1.0)


def test_devices_without_history(spark):
    readings = spark.createDataFrame(
        [(0, 1, None, "d9", "m", 1.0)], "partition int, offset long, timestamp timestamp, "
        "device_id string, metric_name string, metric_value double")
    baselines = monitoring.device_baselines(readings.where("false"))
    row = monitoring.scored_by_history(readings, baselines).first()
    assert (row.sample_count, row.historical_mean, row.ucl, row.z_score, row.is_spc_anomaly,
            row.is_z_score_outlier) == (0, None, None, None, 0, 0)
