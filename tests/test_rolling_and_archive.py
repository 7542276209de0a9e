"""Incremental rolling statistics, bucketed history and archive compaction on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spcflow.operators.history import (
    METRIC_COLUMNS,
    latest_versions,
    refresh_rolling_statistics,
    rolling_statistics,
    write_bucketed_readings,
)
from spcflow.sources.messages import MESSAGE_SCHEMA, read_message_stream
from spcflow.streaming.jobs import start_dead_letter_archive

UTC = dt.timezone.utc
HISTORY = ("timestamp timestamp, device_id string, metric_name string, metric_value double, "
           "moving_avg double, moving_stddev double, z_score double, is_spc_anomaly long, "
           "win_end timestamp")


def _history(spark, times, value=1.0, version=0):
    return spark.createDataFrame(
        [(t, "", "m", value + i, 0.0, 0.0, 0.0, 0, t + dt.timedelta(minutes=5 + version))
         for i, t in enumerate(times)], HISTORY).select(*METRIC_COLUMNS)


def test_refresh_touches_changed_months_only(spark, scratch_dir):
    readings, statistics = f"{scratch_dir}/readings", f"{scratch_dir}/statistics"
    new_year = dt.datetime(2024, 1, 1, tzinfo=UTC)
    batches = [_history(spark, [new_year - dt.timedelta(days=40), new_year - dt.timedelta(minutes=2)]),
               _history(spark, [new_year + dt.timedelta(minutes=1), new_year + dt.timedelta(days=10)]),
               # a newer version of a reading stored before
               _history(spark, [new_year - dt.timedelta(minutes=2)], value=9.0, version=1)]
    written = [refresh_rolling_statistics(batch, readings, statistics, first=i == 0)
               for i, batch in enumerate([*batches, batches[1]])]
    assert written == [[202311, 202312], [202312, 202401], [202312], [202312, 202401]]
    everything = batches[0].union(batches[1]).union(batches[2])
    expected = rolling_statistics(latest_versions(everything), ["metric_name", "device_id"])
    found = spark.read.parquet(statistics).select(*expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.where("sample_count = 2").count() == 2  # windows across the new year


def test_latest_of_bucketed_readings_needs_no_exchange(spark):
    name = "bucketed_readings_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    times = [dt.datetime(2024, 1, 1, 0, i, tzinfo=UTC) for i in range(20)]
    rows = _history(spark, times).union(_history(spark, times, 5.0, 1))
    write_bucketed_readings(rows, name, 4)
    latest = latest_versions(spark.table(name))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert latest.exceptAll(latest_versions(rows)).count() == 0 and latest.count() == 20
    spark.sql(f"DROP TABLE {name}")


def _archive(spark, path, letters):
    rows = spark.createDataFrame(letters, "topic string, offset long, day string, device_id string, "
                                          "metric_name string, payload string")
    (rows.select("*", F.lit(0).alias("partition"), F.lit("2024").alias("year"), F.lit("03").alias("month"),
                 F.lit("key").alias("archive_key"), F.timestamp_micros(F.lit(1_700_000_000_123_456))
                 .alias("received_at")).repartition(3).write.mode("append")
     .partitionBy("year", "month", "day", "device_id", "metric_name").json(path))


def test_archive_adds_one_file_per_folder_and_micro_batch(spark, scratch_dir):
    # Dead letters made up for this test.
    payload = bytearray(b'{"device_id": "d1", "metric_name": "m"}')
    arrived = dt.datetime(2024, 3, 4, tzinfo=UTC)
    spark.createDataFrame([(None, payload, "dlq", 0, offset, arrived) for offset in range(60)],
                          MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in")
    for query in start_dead_letter_archive(read_message_stream(spark, f"{scratch_dir}/in"),
                                           f"{scratch_dir}/archive", f"{scratch_dir}/rejects",
                                           f"{scratch_dir}/cp"):
        query.awaitTermination()
    letters = spark.read.json(f"{scratch_dir}/archive")
    assert letters.count() == 60 and len(letters.inputFiles()) == 1
