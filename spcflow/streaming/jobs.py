"""Streaming jobs: each starts a checkpointed query (or several sharing one input).

Sinks default to Parquet folders, which Spark's file sink commits exactly once per
micro-batch; ``sink_format="kafka"`` with ``sink_options`` publishes to a topic instead
(at-least-once, so readers de-duplicate by message identity or alert id). ``foreachBatch``
writers name their folders by batch id, so a replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spcflow import config
from spcflow.functions.payloads import land_readings, land_telemetry
from spcflow.operators.deadletters import is_archivable, with_archive_fields, with_archive_key
from spcflow.operators.detectors import with_spc_flag, with_z_score
from spcflow.operators.routing import alert_rows, keyed_json_messages, with_route
from spcflow.operators.validation import strictly_quarantined, strictly_valid
from spcflow.operators.forest import score_rows
from spcflow.plans.forest import FEATURES, ROW_IDENTITY, forest_flags
from spcflow.plans.monitoring import scored_by_history
from spcflow.plans.routing import ROUTED_COLUMNS, SENSOR_SCORED_COLUMNS
from spcflow.session import stage, staged_for_block
from spcflow.sinks.tables import write_alerts_batch, write_metrics_batch
from spcflow.streaming.monitor import (
    END_OF_INPUT_METRIC,
    monitor_rows,
    monitored_messages,
    spc_monitor_stream,
    with_streaming_baseline,
)
from spcflow.streaming.screening import distinct_stream_messages


#: Size of the quantile sketches of forest scores; their rank error is far below a thousandth.
SKETCH_SIZE = 4096


def _start(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
           sink_format: str = "parquet", sink_options: dict[str, str] | None = None,
           output_mode: str = "append", partition_by: list[str] | None = None,
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.format(sink_format)
    for key, value in (sink_options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return begin_query(writer, df, available_now,
                  path if sink_format in ("parquet", "json", "text", "csv", "orc") else None)


#: Most state partitions per core of the cluster. Every micro-batch opens and commits each of them, also
#: the empty ones, which in a Python state step takes longer than a small share of the rows.
STATE_PARTITIONS_PER_CORE = 2

#: State in RocksDB, which the jobs' own operators need, saved as a log of changes per micro-batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def begin_query(writer: DataStreamWriter, df: DataFrame, available_now: bool, path: str | None = None
           ) -> StreamingQuery:
    """Start a query with ``STATE_STORE`` and no more state partitions than the cluster's cores can use. A
    query keeps the settings it started with, so the session's are put back; one that starts again from
    its checkpoint keeps its number of partitions."""
    spark = df.sparkSession
    conf = spark.conf
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(
        min(int(conf.get("spark.sql.shuffle.partitions")), most))}
    before = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start(path)
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def start_spc_monitor(messages: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """The SPC monitor: flagged and unflagged rows appended to ``path`` as windows close."""
    return _start(spc_monitor_stream(messages), path, checkpoint, **kw)


def start_audited_monitor(messages: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """The monitor with z-scores and, from the same run, an account of every message it read.

    Both go to one table in the same commits, under ``output=scored`` and ``output=messages``; see
    ``spcflow.plans.monitoring`` for reports on them."""
    scored = monitor_rows(messages).withColumn("output", F.lit("scored"))
    account = monitored_messages(messages).withColumn("output", F.lit("messages"))
    return _start(scored.unionByName(account, allowMissingColumns=True), path, checkpoint,
                  partition_by=["output"], **kw)


def start_historical_scoring(messages: DataFrame, baselines: DataFrame, path: str, checkpoint: str,
                             **kw) -> StreamingQuery:
    """Score each telemetry reading against its own device's stored history (``baselines``, a stored
    table of ``spcflow.plans.monitoring.device_baselines``), whatever its time. Restart with the same
    table: live readings never change it."""
    landed = land_telemetry(distinct_stream_messages(messages)).select(
        "partition", "offset", "timestamp", "device_id", "metric_name", "metric_value").where(
        F.col("device_id").isNotNull() & F.col("metric_name").isNotNull())
    return _start(scored_by_history(landed, baselines), path, checkpoint, **kw)


def start_live_forest(messages: DataFrame, nodes: DataFrame, path: str, checkpoint: str,
                      share: float = config.FOREST_CONTAMINATION, available_now: bool = True
                      ) -> StreamingQuery:
    """Flag live rows by a stored forest (``nodes``) and one threshold over all scores so far.

    The scores seen are kept as one mergeable quantile sketch per micro-batch, each holding all earlier
    ones too, so a restart goes on where it stopped. Rows go to ``path/rows/batch_no=<n>``, sketches to
    ``path/sketches/batch_no=<n>``; a repeated micro-batch replaces its own."""
    scored = monitor_rows(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with staged_for_block(spark):
            rows = stage(score_rows(batch, nodes, FEATURES, identity=ROW_IDENTITY), "live_scores")
            sketch = rows.agg(F.kll_sketch_agg_double("iforest_score", SKETCH_SIZE).alias("sketch"))
            if batch_id > 0:
                # The last sketch before this micro-batch holds all scores before it.
                earlier = (spark.read.parquet(f"{path}/sketches").where(F.col("batch_no") < batch_id)
                           .agg(F.max_by("sketch", "batch_no").alias("sketch")))
                sketch = sketch.unionByName(earlier).where("sketch IS NOT NULL").agg(
                    F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
            sketch = stage(sketch, "sketch")
            cut = sketch.select(F.when(F.kll_sketch_get_n_double("sketch") > 0,
                                       F.kll_sketch_get_quantile_double("sketch", F.lit(1 - share)))
                                .alias("cut")).first().cut
            flag = F.when(F.col("iforest_score") > F.lit(cut).cast("double"), 1).otherwise(0)
            if not rows.isEmpty():
                rows.select("*", F.lit(cut).cast("double").alias("threshold"),
                            flag.cast("long").alias("is_iforest_anomaly")).write.mode(
                    "overwrite").parquet(f"{path}/rows/batch_no={batch_id}")
            sketch.write.mode("overwrite").parquet(f"{path}/sketches/batch_no={batch_id}")

    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return begin_query(writer, scored, available_now)


def start_control_limits(messages: DataFrame, path: str, checkpoint: str, **kw
                         ) -> StreamingQuery:
    """Per-metric baselines and limits appended to ``path`` as windows close."""
    from spcflow.streaming.monitor import control_limit_stream
    return _start(control_limit_stream(messages), path, checkpoint, **kw)


def start_telemetry_landing(messages: DataFrame, path: str, checkpoint: str,
                            **kw) -> StreamingQuery:
    """Land the telemetry topic as typed rows, one per message identity, nothing dropped for
    lateness or bad payloads."""
    distinct = distinct_stream_messages(messages)
    landed = land_telemetry(distinct)
    return _start(landed, path, checkpoint, **kw)


def start_dead_letter_replay(messages: DataFrame, path: str, checkpoint: str,
                            **kw) -> StreamingQuery:
    """Replay dead letters as decoded text records, one per message identity."""
    distinct = distinct_stream_messages(messages)
    records = distinct.select(
        "topic", "partition", "offset", F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"))
    return _start(records, path, checkpoint, **kw)


def start_dead_letter_archive(messages: DataFrame, archive_path: str, rejects_path: str,
                              checkpoint_root: str, **kw
                              ) -> tuple[StreamingQuery, StreamingQuery]:
    """Archive dead letters as JSON lines partitioned by date, device and metric, and keep the
    rejects as a second output. Each sink has its own checkpoint under ``checkpoint_root``."""
    ok = F.coalesce(is_archivable(F.col("payload")), F.lit(False))

    def letters() -> DataFrame:
        # Spark changes the settings of a Python step while it runs, so queries that run at the same time
        # must not share one.
        return distinct_stream_messages(messages).select(
            "topic", "partition", "offset", F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("payload"))

    folders = ["year", "month", "day", "device_id", "metric_name"]
    # A folder's letters meet in one task, so that each micro-batch adds one file to it.
    archivable = with_archive_key(with_archive_fields(letters().where(ok)), "received_at").select(
        "topic", "partition", "offset", "received_at", "archive_key", "payload", *folders).repartition(*folders)
    rejected = letters().where(~ok).select(
        "topic", "partition", "offset", "received_at", F.col("payload").alias("value"))
    archive = _start(archivable, archive_path, f"{checkpoint_root}/archive", sink_format="json",
                     partition_by=folders, **kw)
    rejects = _start(rejected, rejects_path, f"{checkpoint_root}/rejects", **kw)
    return archive, rejects


def start_streaming_alerts(messages: DataFrame, alerts_path: str, checkpoint: str,
                           **kw) -> StreamingQuery:
    """SPC and z-score alerts of closed windows, appended to the alerts table per micro-batch;
    a replayed micro-batch rewrites its own folders, so each alert_id is stored once."""
    scored = monitor_rows(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = alert_rows(batch, ["is_spc_anomaly", "is_z_score_outlier"],
                            keep=("partition", "offset", "win_start"))
        write_alerts_batch(alerts, alerts_path, batch_id, keep=("partition", "offset"))

    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return begin_query(writer, scored, kw.get("available_now", True))


def start_scored_metrics(messages: DataFrame, metrics_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Every scored reading-window row, flagged or not, appended to the metrics table as windows
    close; a micro-batch written again replaces its own rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_metrics_batch(batch, metrics_path, batch_id)

    scored = monitor_rows(messages)
    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return begin_query(writer, scored, available_now)


def _publish(messages: DataFrame, path: str, batch_id: int, sink_format: str,
             options: dict[str, str] | None) -> None:
    """Send one micro-batch's topic messages to Kafka, or write them under their batch id."""
    if sink_format == "kafka":
        messages.write.format("kafka").options(**(options or {})).save()
    else:
        messages.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_detect_and_route(messages: DataFrame, routed_path: str, anomaly_path: str,
                           metrics_path: str, checkpoint: str,
                           anomaly_sink_format: str = "parquet",
                           anomaly_sink_options: dict[str, str] | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """The full telemetry detection job as one stateful query with one input read.

    Each micro-batch of closed-window rows is stored once, gets its own isolation forest
    (one model per micro-batch), is routed, and feeds both sinks: anomalies as JSON keyed by
    device to the dead-letter topic, clean rows to the metrics table. The routed rows are also
    kept under ``routed_path/batch_id=<id>`` for audit. All writes are by batch id.
    """
    scored = monitor_rows(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with staged_for_block(spark):
            kept = stage(batch.drop("sample_count"), "closed_windows")
            if kept.isEmpty():
                return
            # the stored audit rows feed both sinks
            stored = f"{routed_path}/batch_id={batch_id}"
            with_route(forest_flags(kept, stored=True)).write.mode("overwrite").parquet(stored)
            routed = spark.read.parquet(stored)
            anomalies = routed.where(F.col("route") == "anomaly")
            _publish(keyed_json_messages(anomalies.select(*ROUTED_COLUMNS), "device_id"),
                     anomaly_path, batch_id, anomaly_sink_format, anomaly_sink_options)
            write_metrics_batch(routed.where(F.col("route") == "clean"), metrics_path, batch_id)

    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return begin_query(writer, scored, available_now)


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Strictly invalid sensor messages with their original text, once per message identity."""
    return strictly_quarantined(land_readings(distinct_stream_messages(messages))).select(
        "partition", "offset", F.lit(None).cast("string").alias("key"),
        F.col("json_payload").alias("value"))


def sensor_streams(messages: DataFrame, length: str = config.WINDOW_LENGTH,
                   slide: str = config.WINDOW_SLIDE, delay: str = config.WATERMARK_DELAY,
                   sigma: float = config.SIGMA, threshold: float = config.Z_THRESHOLD
                   ) -> tuple[DataFrame, DataFrame]:
    """(quarantined, scored) streams of the sensor job from one message stream.

    Quarantined: strictly invalid messages with their original text. Scored: valid readings
    with their sensor baseline, SPC flag, z-score and z flag, emitted as windows close.
    """
    quarantined = quarantined_messages(messages)
    joined = with_streaming_baseline(
        strictly_valid(land_readings(messages)), ("sensor_id", "metric_type"), "reading",
        ("metric_type", END_OF_INPUT_METRIC), length, slide, delay, sigma).select(
        "partition", "offset", "sensor_id", "timestamp", "reading", "metric_type", "json_payload",
        "kafka_received_at", "win_start", "win_end", "moving_avg", "moving_stddev", "ucl", "lcl")
    scored = with_z_score(with_spc_flag(joined, "reading"), "reading", threshold)
    return quarantined, scored


def run_sensor_pipeline(messages: DataFrame, output_path: str, dead_letter_path: str,
                        checkpoint_root: str, output_format: str = "parquet",
                        output_options: dict[str, str] | None = None,
                        dead_letter_format: str = "parquet",
                        dead_letter_options: dict[str, str] | None = None,
                        rows_path: str | None = None,
                        available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """The sensor job: corrupt payloads unchanged to the dead-letter output (stateless), and
    valid readings scored with limits and three detectors to the output, as JSON messages.

    Two queries share the input; each has its own checkpoint under ``checkpoint_root``
    (``dead_letters`` and ``enriched``) and resumes from it after a stop. With Kafka, pass
    ``output_format="kafka"`` and the topic and brokers in the options. With ``rows_path`` the
    scored rows are also kept there as a table.
    """
    quarantined, scored = sensor_streams(messages)
    if dead_letter_format == "kafka":
        # A Kafka sink reads a ``partition`` column as the target partition: publish key and
        # value only.
        quarantined = quarantined.select("key", "value")
    dlq = _start(quarantined, dead_letter_path, f"{checkpoint_root}/dead_letters",
                 sink_format=dead_letter_format, sink_options=dead_letter_options,
                 available_now=available_now)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with staged_for_block(spark):
            kept = stage(batch, "closed_windows")
            if kept.isEmpty():
                return
            flagged = forest_flags(kept, features=["reading", "z_score"], stored=True)
            if rows_path:
                stored = f"{rows_path}/batch_id={batch_id}"
                flagged.write.mode("overwrite").parquet(stored)
                flagged = spark.read.parquet(stored)
            _publish(keyed_json_messages(flagged.select(*SENSOR_SCORED_COLUMNS), None),
                     output_path, batch_id, output_format, output_options)

    writer = scored.writeStream.option("checkpointLocation",
                                       f"{checkpoint_root}/enriched").foreachBatch(write)
    return dlq, begin_query(writer, scored, available_now)


def start_corrupt_forwarding(messages: DataFrame, path: str, checkpoint: str,
                             sink_format: str = "parquet",
                             sink_options: dict[str, str] | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Forward strictly quarantined sensor payloads, unchanged and unkeyed, to the sensor
    dead-letter output, once per message identity, with its own checkpoint."""
    quarantined = quarantined_messages(messages)
    if sink_format == "kafka":
        quarantined = quarantined.select("key", "value")
    return _start(quarantined, path, checkpoint, sink_format=sink_format,
                  sink_options=sink_options, available_now=available_now)


def await_any(queries: list[StreamingQuery], poll_seconds: float = 2.0) -> None:
    """Block until any of ``queries`` stops (or fails), then stop the others, so a job made of
    several sinks over one input runs and ends as one unit; a failure is raised.

    Only the given queries are watched: other queries of the session, running or finished,
    do not end the wait.
    """
    if not queries:
        return
    slice_seconds = max(poll_seconds / len(queries), 0.1)
    try:
        while all(query.isActive for query in queries):
            for query in queries:
                if query.awaitTermination(slice_seconds):
                    break
    except Exception:
        # A failed query raises here; its error is raised below, once the others have stopped.
        pass
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def start_clean_metrics_jdbc(messages: DataFrame, url: str, checkpoint: str,
                             table: str = "sensor_metrics",
                             properties: dict[str, str] | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Detection with clean rows appended to a JDBC metrics table per micro-batch (one forest
    per micro-batch, as in ``start_detect_and_route``)."""
    from spcflow.sinks.tables import write_metrics_jdbc
    scored = monitor_rows(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            if kept.isEmpty():
                return
            with staged_for_block(batch.sparkSession):
                routed = with_route(forest_flags(kept.drop("sample_count")))
                write_metrics_jdbc(routed.where(F.col("route") == "clean"), url, table,
                                   properties)
        finally:
            kept.unpersist()

    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return begin_query(writer, scored, available_now)
