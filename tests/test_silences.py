"""The watch for silent devices, on messages made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from spcflow.sources.messages import read_message_stream
from spcflow.streaming.silences import device_silences, start_silence_watch
from tests.helpers import T0, messages, reading

# (minute received, minute measured, device)
HEARD = [(0, 0, "a"), (5, 5, "a"), (5, 5, "b"), (15, 15, "b"), (30, 29, "a"), (31, 12, "a"), (32, 20, "a"),
         (33, 30, "a"), (34, 5, "a"), (50, 50, None), (60, 25, "a"), (61, 45, "a"), (61, 45, "a")]


def _watched(spark, folder, splits):
    """The silences found when messages arrive in one file per split, with a restart after each."""
    table = messages(spark, [reading(1.0, 60 * at, device=d) for _, at, d in HEARD])
    times = F.array(*[F.lit(60 * received) for received, _, _ in HEARD])
    timed = table.withColumn("timestamp", F.timestamp_seconds(
        F.get(times, F.col("offset").cast("int")) + int(T0.timestamp())))
    for start, end in zip([0, *splits], [*splits, len(HEARD)], strict=True):
        part = timed.where(F.col("offset").between(start, end - 1))
        part.unionByName(part.limit(1)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        start_silence_watch(read_message_stream(spark, f"{folder}/in"), f"{folder}/out",
                            f"{folder}/cp").awaitTermination()
        yield {(r.device_id, (r.silent_from.timestamp() - T0.timestamp()) / 60): (r.silence_s, r.recovered)
               for r in device_silences(spark, f"{folder}/out").collect()}


def test_silences_end_and_tell_lost_connections(spark, scratch_dir):
    # b's gap of exactly ten minutes is none; a returns twice, later with messages from its silences
    final = {("a", 5): (1500.0, 4), ("a", 34): (1560.0, 2), ("b", 15): (None, 0)}
    assert list(_watched(spark, f"{scratch_dir}/whole", [])) == [final]
    first, second, last = _watched(spark, f"{scratch_dir}/parts", [4, 10])
    assert first == {}
    assert second == {("a", 5): (1500.0, 3), ("a", 34): (None, 0), ("b", 15): (None, 0)}
    assert last == final
