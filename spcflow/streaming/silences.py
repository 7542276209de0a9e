"""Watch for devices that fall silent.

Each micro-batch writes what it adds to three small tables, in folders of its own that it replaces if it
runs again: when every device was last heard (``devices``), silences that ended (``ended``), and how many
messages from within known silences arrived afterwards (``recovered``). ``device_silences`` reads the
current state from them, silences still open included, while the watch goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spcflow.functions.payloads import land_telemetry
from spcflow.session import stage, staged_for_block
from spcflow.streaming.jobs import begin_query
from spcflow.streaming.screening import distinct_stream_messages

SILENCE_LIMIT = "10 minutes"
SILENCE = ["device_id", "silent_from"]


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def heard(messages: DataFrame, earlier: DataFrame | None, limit: str) -> DataFrame:
    """Per device, stretches ``first`` to ``last`` without a silence: one per interval of ``limit`` with
    messages, and the time it was last heard in ``earlier``. A busy device has no more of them than others."""
    stretches = messages.groupBy("device_id", F.window("received_at", limit).alias("_part")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("_part")
    if earlier is None:
        return stretches
    return stretches.unionByName(earlier.select("device_id", F.col("last").alias("first"), "last"))


def ended_silences(stretches: DataFrame, limit: str) -> DataFrame:
    """Gaps longer than ``limit`` between one device's stretches."""
    before = F.lag("last").over(Window.partitionBy("device_id").orderBy("first", "last"))
    return stretches.select("device_id", before.alias("silent_from"), F.col("first").alias("resumed_at")
                            ).where(F.col("device_id").isNotNull() & (
                                F.col("resumed_at") > F.col("silent_from") + F.expr(f"INTERVAL {limit}")))


def recovered_messages(messages: DataFrame, silences: DataFrame) -> DataFrame:
    """Per silence, the messages that tell of times within it and came once it had ended. Both sides
    meet by device and hour, which spreads a busy device."""
    hours = silences.select(*SILENCE, "resumed_at", F.explode(F.sequence(
        _hour(F.col("silent_from")), _hour(F.col("resumed_at")))).alias("_hour"))
    inside = (F.col("timestamp") > F.col("silent_from")) & (F.col("timestamp") < F.col("resumed_at"))
    return messages.withColumn("_hour", _hour(F.col("timestamp"))).join(hours, ["device_id", "_hour"]).where(
        inside & (F.col("received_at") >= F.col("resumed_at"))).groupBy(*SILENCE).agg(
        F.count("*").alias("recovered"))


def start_silence_watch(messages: DataFrame, path: str, checkpoint: str, limit: str = SILENCE_LIMIT,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the tables under ``path`` up to date with a stream of telemetry messages that come in the order
    of their broker times. Messages without a device only tell that time has passed."""
    landed = land_telemetry(distinct_stream_messages(messages)).select(
        "device_id", "timestamp", "received_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/{table}/batch_no={batch_id}")

        with staged_for_block(spark):
            rows = stage(batch, "silence_messages")
            earlier = spark.read.parquet(f"{path}/devices/batch_no={batch_id - 1}") if batch_id else None
            stretches = stage(heard(rows, earlier, limit), "silence_stretches")
            put(ended_silences(stretches, limit), "ended")
            known = spark.read.parquet(f"{path}/ended").where(F.col("batch_no") <= batch_id)
            put(recovered_messages(rows, known), "recovered")
            put(stretches.groupBy("device_id").agg(F.max("last").alias("last")), "devices")

    return begin_query(landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write),
                       landed, available_now)


def device_silences(spark: SparkSession, path: str, limit: str = SILENCE_LIMIT) -> DataFrame:
    """Every silence longer than ``limit`` found so far by the watch that writes to ``path``.

    An open silence has no ``resumed_at``. ``recovered`` messages arrived after a silence though they were
    measured during it: with some, the connection was lost; with none, the device had stopped.
    """
    devices = spark.read.parquet(f"{path}/devices")
    latest = devices.where(F.col("batch_no") == devices.agg(F.max("batch_no")).first()[0])
    now = latest.agg(F.max("last").alias("_now"))  # a single row
    still_open = latest.join(F.broadcast(now), F.col("_now") > F.col("last") + F.expr(
        f"INTERVAL {limit}")).where("device_id IS NOT NULL").select(
        "device_id", F.col("last").alias("silent_from"))
    recovered = spark.read.parquet(f"{path}/recovered").groupBy(*SILENCE).agg(
        F.sum("recovered").alias("recovered"))
    ended = spark.read.parquet(f"{path}/ended").drop("batch_no").join(recovered, SILENCE, "left")
    seconds = (F.unix_micros("resumed_at") - F.unix_micros("silent_from")) / 1e6
    return ended.unionByName(still_open, allowMissingColumns=True).select(
        *SILENCE, "resumed_at", seconds.alias("silence_s"),
        F.coalesce("recovered", F.lit(0)).cast("long").alias("recovered"))
