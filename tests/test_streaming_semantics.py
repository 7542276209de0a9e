"""Streaming monitor semantics on small file streams built here: append emission, late rows,
the end-of-input flush and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os

from spcflow.sources.messages import MESSAGE_SCHEMA, read_message_stream
from spcflow.streaming.jobs import STATE_PARTITIONS_PER_CORE, start_spc_monitor
from spcflow.streaming.monitor import END_OF_INPUT_TIME, end_of_input_payload

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _write_batch(spark, folder, index, events, mtime):
    """One micro-batch file of telemetry messages (event seconds after T0, value)."""
    rows = []
    for offset, (seconds, value) in events:
        payload = {"timestamp": (T0 + dt.timedelta(seconds=seconds)).isoformat(),
                   "device_id": "d1", "metric_name": "m", "metric_value": value}
        rows.append((b"d1", bytearray(json.dumps(payload).encode()), "t", 0, offset,
                     T0 + dt.timedelta(seconds=seconds)))
    tmp = f"{folder}/_tmp{index}"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = f"{folder}/batch-{index:03d}.parquet"
    os.rename(f"{tmp}/{name}", target)
    os.utime(target, (mtime, mtime))


def _marker_batches(spark, folder, first_index, mtime):
    for i in range(2):
        row = [(None, bytearray(end_of_input_payload().encode()), "t", 0, 10_000 + i,
                END_OF_INPUT_TIME)]
        tmp = f"{folder}/_m{i}"
        spark.createDataFrame(row, MESSAGE_SCHEMA).coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = f"{folder}/batch-{first_index + i:03d}.parquet"
        os.rename(f"{tmp}/{name}", target)
        os.utime(target, (mtime + i, mtime + i))


def _steady(spark, folder, late=False):
    """Five files of 60 events, one key, 30 s apart from 00:00:00."""
    offset = 0
    for b in range(5):
        events = []
        for _ in range(60):
            events.append((offset, (offset * 30, float(offset % 7))))
            offset += 1
        if late and b == 4:
            events.append((offset, (60, 3.0)))   # an event at 00:01:00, far behind
            offset += 1
        _write_batch(spark, folder, b, events, 1_000 + b * 10)
    return offset


def _run(spark, src, out, checkpoint):
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    start_spc_monitor(stream, out, checkpoint).awaitTermination()
    return spark.read.parquet(out)


def test_append_emits_closed_windows_only(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _steady(spark, src)
    out = _run(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    assert out.count() == 1370
    assert out.groupBy("partition", "offset", "win_start").count().where("count > 1").count() == 0


def test_late_row_dropped_and_flush_releases_rest(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _steady(spark, src, late=True)
    _marker_batches(spark, src, 5, 2_000)
    out = _run(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    assert out.where("offset = 300").count() == 0          # the late row is in no window
    assert out.count() == 1500                             # all 300 events x 5 windows


def test_restart_equals_uninterrupted(spark, scratch_dir):
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    os.makedirs(whole)
    os.makedirs(parts)
    _steady(spark, whole)
    _marker_batches(spark, whole, 5, 2_000)
    expected = _run(spark, whole, f"{scratch_dir}/out1", f"{scratch_dir}/cp1")
    files = sorted(f for f in os.listdir(whole) if f.endswith(".parquet"))
    for name in files[:3]:
        st = os.stat(f"{whole}/{name}")
        os.link(f"{whole}/{name}", f"{parts}/{name}")
        os.utime(f"{parts}/{name}", (st.st_mtime, st.st_mtime))
    _run(spark, parts, f"{scratch_dir}/out2", f"{scratch_dir}/cp2")
    for name in files[3:]:
        st = os.stat(f"{whole}/{name}")
        os.link(f"{whole}/{name}", f"{parts}/{name}")
        os.utime(f"{parts}/{name}", (st.st_mtime, st.st_mtime))
    resumed = _run(spark, parts, f"{scratch_dir}/out2", f"{scratch_dir}/cp2")
    assert resumed.count() == expected.count() == 1500
    assert resumed.exceptAll(expected).count() == 0


def test_await_any_ends_job_when_one_query_stops(spark, scratch_dir):
    from spcflow.streaming.jobs import _start, await_any
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _steady(spark, src)
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    finite = _start(stream.select("offset"), f"{scratch_dir}/a", f"{scratch_dir}/cpa")
    endless = _start(stream.select("offset"), f"{scratch_dir}/b", f"{scratch_dir}/cpb",
                     available_now=False)
    await_any([finite, endless])
    assert not finite.isActive and not endless.isActive
    assert spark.read.parquet(f"{scratch_dir}/a").count() == 300


def test_lagging_partitions_lose_no_message(spark, scratch_dir):
    """Messages that reach the stream hours behind others come through once, made up for the
    test: four files, the later ones with older broker times, and one message sent twice."""
    import datetime as dt

    from spcflow.sources.messages import MESSAGE_SCHEMA
    from spcflow.streaming.jobs import start_dead_letter_replay

    start = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)
    rows = [(None, bytearray(b"{}"), "letters", part, offset,
             start - dt.timedelta(hours=5 * part, minutes=-offset))
            for part in range(4) for offset in range(10)]
    for part in range(4):
        batch = [r for r in rows if r[3] == part] + rows[:1]
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/in")
    stream = (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1")
              .parquet(f"{scratch_dir}/in"))
    start_dead_letter_replay(stream, f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out").select("partition", "offset").collect()
    assert sorted(map(tuple, got)) == [(part, offset) for part in range(4) for offset in range(10)]


def test_window_closed_by_the_batch_before_takes_no_more_readings(spark, scratch_dir):
    """A reading that arrives right after the watermark has passed its windows is in none of them; one
    with some windows still open is in those alone."""
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _write_batch(spark, src, 0, [(0, (3600, 1.0))], 1_000)
    _write_batch(spark, src, 1, [(1, (600, 2.0)), (2, (2850, 3.0)), (0, (3600, 1.0))], 1_010)
    _marker_batches(spark, src, 2, 2_000)
    out = _run(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    ends = {}
    for row in out.collect():
        ends.setdefault(row.offset, []).append(
            int((row.win_end.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) // 60)
    # The watermark stands at minute 50 when the second file comes.
    assert {k: sorted(v) for k, v in ends.items()} == {0: [61, 62, 63, 64, 65], 2: [51, 52]}


def test_state_has_one_entry_per_window_not_per_reading(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _write_batch(spark, src, 0, [(i, (i % 60, float(i % 7))) for i in range(400)], 1_000)
    stream = read_message_stream(spark, src, max_files_per_trigger=1)
    query = start_spc_monitor(stream, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    query.awaitTermination()
    stored = [sum(step["numRowsUpdated"] for step in progress["stateOperators"])
              for progress in query.recentProgress]
    assert 0 < max(stored) < 50  # five windows hold all 400 readings


def test_state_is_dealt_by_cores_not_by_shuffle_partitions(spark, scratch_dir):
    """Each state partition costs a micro-batch time, however few rows it has."""
    src, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(src)
    _write_batch(spark, src, 0, [(n, (n * 30, 1.0)) for n in range(5)], 1_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = start_spc_monitor(read_message_stream(spark, src), out, f"{scratch_dir}/cp")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    steps = query.lastProgress.stateOperators
    assert steps and all(step.numShufflePartitions == most for step in steps)


def test_a_reading_is_stored_once_for_all_its_windows(spark, scratch_dir):
    """An hour of readings lies in 64 windows, which share a few state entries, and each window is complete
    as soon as the watermark reaches its end."""
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _write_batch(spark, src, 0, [(n, (n * 60, float(n % 7))) for n in range(61)], 1_000)
    query = start_spc_monitor(read_message_stream(spark, src), f"{scratch_dir}/out", f"{scratch_dir}/cp")
    query.awaitTermination()
    stored = [sum(step["numRowsUpdated"] for step in progress["stateOperators"])
              for progress in query.recentProgress]
    assert 0 < max(stored) < 40
    # The last reading, at minute 60, puts the watermark at minute 50.
    held = {}
    for row in spark.read.parquet(f"{scratch_dir}/out").collect():
        end = int((row.win_end.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) // 60
        held.setdefault(end, []).append(row.metric_value)
        minutes = range(max(0, end - 5), end)
        assert abs(row.moving_avg - sum(n % 7 for n in minutes) / len(minutes)) < 1e-9
    assert {end: len(values) for end, values in held.items()} == {end: min(end, 5) for end in range(1, 51)}


def test_copies_are_found_where_readings_wait_for_their_windows(spark, scratch_dir):
    """One state step does the whole work, and a message that comes again, in the same file or a later
    one, counts once in every window."""
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    _write_batch(spark, src, 0, [(0, (0, 1.0)), (1, (10, 3.0)), (0, (0, 1.0))], 1_000)
    _write_batch(spark, src, 1, [(1, (10, 3.0)), (2, (20, 5.0)), (0, (0, 1.0))], 1_010)
    _marker_batches(spark, src, 2, 2_000)
    query = start_spc_monitor(read_message_stream(spark, src, max_files_per_trigger=1),
                              f"{scratch_dir}/out", f"{scratch_dir}/cp")
    query.awaitTermination()
    assert {len(progress["stateOperators"]) for progress in query.recentProgress} == {1}
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted(row.offset for row in rows) == [0] * 5 + [1] * 5 + [2] * 5
    assert {row.moving_avg for row in rows} == {3.0}
