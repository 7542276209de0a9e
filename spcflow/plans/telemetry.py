"""Batch jobs of the telemetry flow: landing, baselines, SPC and z-score scoring, reports.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
The shared spine is::

    telemetry_messages -> parse -> one row per message -> stage
        -> baseline per (window, metric)            (partial aggregation, small output)
        -> readings x windows joined to baselines   (broadcast after a row-count check)
        -> SPC flag, z-score, z flag                (in-stage expressions)

The raw payload text is parsed before the identity de-duplication, so that the shuffle of the
de-duplication carries only the narrow typed columns the scoring needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow import config
from spcflow.functions.payloads import TELEMETRY_SCHEMA, land_telemetry, parse_json
from spcflow.functions.timekeys import utc_hour_start
from spcflow.operators.baseline import attach_baseline, window_baseline
from spcflow.operators.detectors import with_spc_flag, with_z_score
from spcflow.operators.windows import assign_windows
from spcflow.plans.tables import FAULT_INJECTIONS, TELEMETRY_MESSAGES, table_path
from spcflow.session import stage
from spcflow.sources.messages import MESSAGE_IDENTITY, distinct_messages, read_messages

LANDED_COLUMNS = ["partition", "offset", "received_at", "message_key", "json_payload",
                  "timestamp", "device_id", "metric_name", "metric_value"]
READING_COLUMNS = ["partition", "offset", "timestamp", "device_id", "metric_name", "metric_value"]
SPC_COLUMNS = READING_COLUMNS + ["win_start", "win_end", "moving_avg", "moving_stddev", "ucl",
                                 "lcl", "is_spc_anomaly"]
Z_COLUMNS = SPC_COLUMNS + ["z_score", "is_z_score_outlier"]
MESSAGE_KEY = ["partition", "offset"]
#: What a reading's verdict takes from its latest window.
LATEST_COLUMNS = ["win_start", "win_end", "moving_avg", "moving_stddev", "z_score", "is_spc_anomaly",
                  "is_z_score_outlier"]


def landed_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None
                ) -> DataFrame:
    """Typed telemetry, one row per message identity, restricted to ``columns``."""
    messages = read_messages(spark, table_path(tables_dir, TELEMETRY_MESSAGES))
    parsed = land_telemetry(messages, keep=("topic",))
    wanted = columns or LANDED_COLUMNS
    return distinct_messages(parsed.select("topic", *wanted), MESSAGE_IDENTITY).drop("topic")


def telemetry_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw telemetry messages as typed flat readings, one row per message, written as a table.

    The landed table keeps the raw text (``json_payload``), key and broker time, and is the
    input every other telemetry job starts from.
    """
    return stage(landed_rows(spark, tables_dir, LANDED_COLUMNS), "telemetry_landing")


def staged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow reading columns of the landed telemetry, materialised once per job."""
    return stage(landed_rows(spark, tables_dir, READING_COLUMNS), "telemetry_readings")


def window_assignment(spark: SparkSession, tables_dir: str, length: str = config.WINDOW_LENGTH,
                      slide: str = config.WINDOW_SLIDE) -> DataFrame:
    """Every epoch-aligned sliding window containing each reading's event time."""
    rows = landed_rows(spark, tables_dir, ["partition", "offset", "timestamp"])
    return assign_windows(rows, "timestamp", length, slide).select(
        "partition", "offset", "timestamp", "win_start", "win_end")


def metric_baseline(readings: DataFrame, length: str = config.WINDOW_LENGTH,
                    slide: str = config.WINDOW_SLIDE, sigma: float = config.SIGMA,
                    keys: tuple[str, ...] = ("metric_name",)) -> DataFrame:
    """Baseline per window and key over landed readings (devices pooled by default)."""
    return window_baseline(readings, list(keys), "metric_value", "timestamp", length, slide, sigma)


def baseline_by_metric(spark: SparkSession, tables_dir: str, length: str = config.WINDOW_LENGTH,
                       slide: str = config.WINDOW_SLIDE, sigma: float = config.SIGMA) -> DataFrame:
    """Per window and metric, pooling all devices: mean, sample deviation, count and limits."""
    rows = landed_rows(spark, tables_dir, ["timestamp", "metric_name", "metric_value"]
                       + MESSAGE_KEY)
    return metric_baseline(rows, length, slide, sigma).select(
        "win_start", "win_end", "metric_name", "moving_avg", "moving_stddev", "sample_count",
        "lcl", "ucl")


def joined_baseline(spark: SparkSession, tables_dir: str, length: str = config.WINDOW_LENGTH,
                    slide: str = config.WINDOW_SLIDE, sigma: float = config.SIGMA,
                    keys: tuple[str, ...] = ("metric_name",)) -> DataFrame:
    """Each reading once per window containing it, with that window's baseline of its key."""
    readings = staged_readings(spark, tables_dir)
    baseline = stage(metric_baseline(readings, length, slide, sigma, keys), "metric_baseline")
    return attach_baseline(readings, baseline, list(keys), "timestamp", length, slide)


def metric_baseline_join(spark: SparkSession, tables_dir: str, length: str = config.WINDOW_LENGTH,
                         slide: str = config.WINDOW_SLIDE) -> DataFrame:
    """Each telemetry reading with the baseline of every window and metric it falls in."""
    return joined_baseline(spark, tables_dir, length, slide).select(
        *READING_COLUMNS, "win_start", "win_end", "moving_avg", "moving_stddev", "sample_count",
        "ucl", "lcl")


def scored_telemetry(spark: SparkSession, tables_dir: str, length: str = config.WINDOW_LENGTH,
                     slide: str = config.WINDOW_SLIDE, sigma: float = config.SIGMA,
                     threshold: float = config.Z_THRESHOLD,
                     keys: tuple[str, ...] = ("metric_name",)) -> DataFrame:
    """Reading-window rows with baseline, SPC flag, z-score and z flag (all columns kept)."""
    joined = joined_baseline(spark, tables_dir, length, slide, sigma, keys)
    return with_z_score(with_spc_flag(joined, "metric_value"), "metric_value", threshold)


def spc_flags(spark: SparkSession, tables_dir: str, length: str = config.WINDOW_LENGTH,
              slide: str = config.WINDOW_SLIDE, sigma: float = config.SIGMA) -> DataFrame:
    """Reading-window rows flagged when the value lies strictly outside the control limits."""
    joined = joined_baseline(spark, tables_dir, length, slide, sigma)
    return with_spc_flag(joined, "metric_value").select(*SPC_COLUMNS)


def z_score_flags(spark: SparkSession, tables_dir: str, length: str = config.WINDOW_LENGTH,
                  slide: str = config.WINDOW_SLIDE, sigma: float = config.SIGMA,
                  threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """Reading-window rows with SPC flag, absolute z-score and z flag."""
    return scored_telemetry(spark, tables_dir, length, slide, sigma, threshold).select(*Z_COLUMNS)


def flagged_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside their metric's limits: in which windows, on which side, by how much."""
    scored = scored_telemetry(spark, tables_dir).where(F.col("is_spc_anomaly") == 1)
    upper = F.col("metric_value") > F.col("ucl")
    return scored.select(
        *READING_COLUMNS, "win_start", "win_end", "ucl", "lcl",
        F.when(upper, F.lit("upper")).otherwise(F.lit("lower")).alias("side"),
        F.when(upper, F.col("metric_value") - F.col("ucl"))
        .otherwise(F.col("lcl") - F.col("metric_value")).alias("excess"),
        "z_score",
    )


def per_message_verdicts(scored: DataFrame, with_latest: bool = False) -> DataFrame:
    """One row per message over its window rows: counts of windows and flags, earliest flagged
    window, and (``with_latest``) the latest window's ``LATEST_COLUMNS``, named ``latest_<column>``.

    The message's own fields depend only on its identity, so they are grouping keys rather
    than ``first`` buffers; the buffers stay numeric and Spark keeps a hash aggregation. All
    window rows of a message come from one input row, so map-side partial aggregation reduces
    them to one row per message before the shuffle.
    """
    flagged_any = (F.col("is_spc_anomaly") == 1) | (F.col("is_z_score_outlier") == 1)
    aggs = [
        F.count(F.lit(1)).alias("windows"),
        F.sum("is_spc_anomaly").alias("spc_windows"),
        F.sum("is_z_score_outlier").alias("z_windows"),
        F.min(F.when(flagged_any, F.col("win_start"))).alias("first_flagged_start"),
        F.max("is_spc_anomaly").alias("any_spc"),
        F.max("is_z_score_outlier").alias("any_z"),
    ]
    if with_latest:
        # column by column: one struct of them would need a sort of all window rows
        aggs += [(F.max(c) if c in ("win_start", "win_end") else F.max_by(c, "win_start")).alias(f"latest_{c}")
                 for c in LATEST_COLUMNS]
    return scored.groupBy(*READING_COLUMNS).agg(*aggs)


def mixed_verdict_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings flagged in some of their windows and clean in others."""
    verdicts = per_message_verdicts(scored_telemetry(spark, tables_dir))
    windows = F.col("windows")
    mixed = ((F.col("spc_windows") > 0) & (F.col("spc_windows") < windows)) | (
        (F.col("z_windows") > 0) & (F.col("z_windows") < windows))
    return verdicts.where(mixed).select(
        *READING_COLUMNS, "windows", "spc_windows", "z_windows", "first_flagged_start")


def event_final_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per reading, from the window that closes last, plus whether any window
    flagged it."""
    verdicts = per_message_verdicts(scored_telemetry(spark, tables_dir), with_latest=True)
    return verdicts.select(
        *READING_COLUMNS, *[F.col(f"latest_{c}").alias(c) for c in LATEST_COLUMNS], "any_spc")


def detector_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of SPC and z-score verdicts per metric: rows and distinct readings."""
    scored = scored_telemetry(spark, tables_dir)
    keys = ["metric_name", "is_spc_anomaly", "is_z_score_outlier"]
    per_message = scored.groupBy(*keys, *MESSAGE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_message.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("reading_count"))


def underpowered_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric, baseline windows too small for the SPC (n < 11) or z (n < 15) flag to fire."""
    baseline = baseline_by_metric(spark, tables_dir)
    return baseline.groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("sample_count") < 11, True)).alias("below_11"),
        F.count(F.when(F.col("sample_count") < 15, True)).alias("below_15"),
    ).withColumn("share_below_11", F.col("below_11") / F.col("windows"))


def device_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and metric, the share of readings flagged in at least one window."""
    verdicts = per_message_verdicts(scored_telemetry(spark, tables_dir))
    return verdicts.groupBy("device_id", "metric_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("any_spc").alias("flagged"),
        F.sum("any_z").alias("z_flagged"),
    ).withColumn("rate", F.col("flagged") / F.col("readings"))


def top_anomalous_devices(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most SPC-flagged readings across all metrics."""
    rates = device_anomaly_rate(spark, tables_dir).where(F.col("device_id").isNotNull())
    per_device = rates.groupBy("device_id").agg(
        F.sum("flagged").alias("flagged"), F.sum("readings").alias("readings")
    ).where(F.col("flagged") > 0)
    order = [F.col("flagged").desc(), F.col("device_id").asc()]
    top = per_device.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("device_rank"),
        "device_id", "flagged", "readings")


def hourly_metric_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-device, per-metric count, minimum, maximum, mean and deviation of readings."""
    rows = landed_rows(spark, tables_dir, READING_COLUMNS).where(
        F.col("timestamp").isNotNull() & F.col("metric_name").isNotNull())
    value = F.col("metric_value")
    return rows.groupBy(
        utc_hour_start(F.col("timestamp")).alias("hour_start"), "device_id", "metric_name"
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(value).alias("value_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("avg_value"),
        F.stddev_samp(value).alias("stddev_value"),
    )


def lateness_report(spark: SparkSession, tables_dir: str,
                    watermark_seconds: float = 600.0) -> DataFrame:
    """Per device, how late telemetry reaches the broker and how much would miss a watermark."""
    rows = landed_rows(spark, tables_dir, ["partition", "offset", "received_at", "timestamp",
                                           "device_id"]).where(F.col("timestamp").isNotNull())
    lateness = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    return rows.withColumn("lateness", lateness).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lateness") > watermark_seconds, True)).alias("late_over_10m"),
        F.count(F.when(F.col("lateness") < 0, True)).alias("ahead"),
        F.max("lateness").alias("max_lateness_s"),
        F.avg("lateness").alias("avg_lateness_s"),
    )


def dedup_redeliveries(landed: DataFrame) -> DataFrame:
    """Drop producer retries: among messages with equal (key, payload), byte for byte and with
    null keys equal, keep the earliest (received_at, partition, offset). Null payloads all stay.
    """
    order = F.struct("received_at", "partition", "offset")
    payloads = landed.where(F.col("json_payload").isNotNull())
    kept = payloads.groupBy("message_key", "json_payload").agg(
        F.min_by(F.struct(*LANDED_COLUMNS), order).alias("row")).select("row.*")
    return kept.unionByName(landed.where(F.col("json_payload").isNull()))


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed telemetry without producer retries (same key and payload under a new offset)."""
    return dedup_redeliveries(landed_rows(spark, tables_dir, LANDED_COLUMNS))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed device, raw rows, messages, distinct payloads, retried messages and the
    largest number of copies of one payload."""
    messages = read_messages(spark, table_path(tables_dir, TELEMETRY_MESSAGES))
    # Copies agree in every column, so key and value are grouping keys of the identity.
    per_message = messages.groupBy(*MESSAGE_IDENTITY, "key", "value").agg(
        F.count(F.lit(1)).alias("raw_rows"))
    parsed = per_message.select(
        "raw_rows",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("json_payload"),
    )
    parsed = parsed.withColumn(
        "device_id", parse_json(F.col("json_payload"), TELEMETRY_SCHEMA).getField("device_id"))
    pairs = parsed.groupBy("device_id", "message_key", "json_payload").agg(
        F.sum("raw_rows").alias("raw_rows"), F.count(F.lit(1)).alias("copies"))
    has_payload = F.col("json_payload").isNotNull()
    return pairs.groupBy("device_id").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("copies").alias("messages"),
        F.count(F.when(has_payload, True)).alias("payloads"),
        F.coalesce(F.sum(F.when(has_payload, F.col("copies") - 1)), F.lit(0)).alias("retried"),
        F.coalesce(F.max(F.when(has_payload, F.col("copies"))), F.lit(0)).alias("max_copies"),
    )


def metric_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct metric-name spelling with its message count and folded form."""
    rows = landed_rows(spark, tables_dir, ["partition", "offset", "metric_name"]).where(
        F.col("metric_name").isNotNull())
    folded = F.lower(F.regexp_replace("metric_name", r"(?U)^\s+|\s+$", ""))
    return rows.groupBy("metric_name").agg(F.count(F.lit(1)).alias("messages")).select(
        "metric_name", "messages", folded.alias("folded"),
        (F.col("metric_name") != folded).alias("variant"))


def device_spc_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device control charts: baselines keyed by device and metric, SPC and z flags."""
    scored = scored_telemetry(spark, tables_dir, keys=("device_id", "metric_name"))
    return scored.select(
        *READING_COLUMNS, "win_start", "win_end", "moving_avg", "moving_stddev", "sample_count",
        "ucl", "lcl", "is_spc_anomaly", "z_score", "is_z_score_outlier")


def detector_recall_by_fault(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of injected faults, per fault type, that the SPC and z-score detectors catch."""
    faults = spark.read.parquet(table_path(tables_dir, FAULT_INJECTIONS))
    verdicts = per_message_verdicts(scored_telemetry(spark, tables_dir))
    # Retried copies of a fault's message share its device, metric and time: one row each.
    per_reading = verdicts.groupBy("device_id", "metric_name", "timestamp").agg(
        F.max(F.col("metric_value").isNotNull().cast("int")).alias("delivered"),
        F.max("any_spc").alias("spc"),
        F.max("any_z").alias("z"),
    ).withColumnRenamed("timestamp", "injected_at")
    matched = faults.join(per_reading, ["device_id", "metric_name", "injected_at"], "left")
    per_type = matched.groupBy("fault_type").agg(
        F.count(F.lit(1)).alias("faults"),
        F.count(F.when(F.col("delivered") == 1, True)).alias("delivered"),
        F.count(F.when(F.col("spc") == 1, True)).alias("caught_spc"),
        F.count(F.when(F.col("z") == 1, True)).alias("caught_z"),
    )
    rows = per_type.select(
        "fault_type", "faults", "delivered",
        F.explode(F.array(
            F.struct(F.lit("SPC_3SIGMA").alias("detector"), F.col("caught_spc").alias("caught")),
            F.struct(F.lit("Z_SCORE_OUTLIER").alias("detector"), F.col("caught_z").alias("caught")),
        )).alias("d"))
    return rows.select(
        "fault_type", "d.detector", "faults", "delivered", "d.caught",
        (F.col("d.caught") / F.col("faults")).alias("recall"))


def group_incidents(flagged: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Flagged readings of one device and metric as incidents: a reading that follows the previous
    one by at most ``gap`` belongs to the same incident.

    Readings are first summed up per interval of ``gap``, whose readings always belong together. So
    what is ordered per device and metric grows with the time covered, not with the readings.
    """
    keys = ["device_id", "metric_name"]
    parts = flagged.groupBy(*keys, F.window("timestamp", gap).alias("part")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"), F.sum("any_z").alias("z_flagged"),
        F.max("peak_z").alias("peak_z"))
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    apart = F.col("started_at") > F.lag("ended_at").over(in_time) + F.expr(f"INTERVAL {gap}")
    numbered = parts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "incident", F.sum("apart").over(in_time))
    return numbered.groupBy(*keys, "incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"), F.sum("z_flagged").alias("z_flagged"),
        F.max("peak_z").alias("peak_z")).drop("incident")


def anomaly_incidents(spark: SparkSession, tables_dir: str, gap: str = "5 minutes") -> DataFrame:
    """Readings outside their control limits, grouped into one row per incident."""
    rows = scored_telemetry(spark, tables_dir).where(F.col("is_spc_anomaly") == 1)
    flagged = rows.groupBy(*READING_COLUMNS).agg(
        F.max("is_z_score_outlier").alias("any_z"), F.max("z_score").alias("peak_z"))
    return group_incidents(flagged, gap)


def detector_precision_by_fault(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and detector, the share of flagged readings that an injected fault explains."""
    faults = spark.read.parquet(table_path(tables_dir, FAULT_INJECTIONS)).select(
        "device_id", "metric_name", F.col("injected_at").alias("timestamp")).distinct()
    verdicts = per_message_verdicts(scored_telemetry(spark, tables_dir))
    matched = verdicts.join(faults.withColumn("fault", F.lit(1)),
                            ["device_id", "metric_name", "timestamp"], "left")
    fault = F.coalesce(F.col("fault"), F.lit(0))
    counts = matched.groupBy("metric_name").agg(
        F.sum("any_spc").alias("spc"), F.sum(F.col("any_spc") * fault).alias("spc_matched"),
        F.sum("any_z").alias("z"), F.sum(F.col("any_z") * fault).alias("z_matched"))
    rows = counts.select("metric_name", F.inline(F.array(*[
        F.struct(F.lit(detector).alias("detector"), F.col(name).alias("flagged"),
                 F.col(f"{name}_matched").alias("matched"))
        for detector, name in (("SPC_3SIGMA", "spc"), ("Z_SCORE_OUTLIER", "z"))])))
    return rows.select("*", (F.col("flagged") - F.col("matched")).alias("false_alarms"),
                       F.try_divide("matched", "flagged").alias("precision"))
