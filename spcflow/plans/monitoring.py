"""Reports on runs of the telemetry monitor, and baselines from stored history.

The monitor's own account of its messages (``spcflow.streaming.jobs.start_audited_monitor``) tells what
the watermark dropped; comparing its verdicts with those over all readings gives the corrections to make
afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow import config
from spcflow.functions.payloads import is_finite
from spcflow.functions.timekeys import utc_date
from spcflow.operators.baseline import control_limits
from spcflow.operators.detectors import with_spc_flag, with_z_score
from spcflow.operators.joins import bounded_broadcast, salted_join

ROW_KEY = ["partition", "offset", "win_start"]
READING = ["timestamp", "device_id", "metric_name", "metric_value"]


def monitor_output(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The ``scored`` rows or the account of ``messages`` of an audited monitor run."""
    return spark.read.parquet(path).where(F.col("output") == output)


def late_readings(account: DataFrame) -> DataFrame:
    """Readings that the monitor left out of closed windows: how many of their windows, and whether
    of all."""
    return account.where(F.col("usable") & (F.col("late_windows") > 0)).select(
        "partition", "offset", *READING, "received_at", "watermark", "windows",
        F.col("late_windows").alias("dropped_windows"),
        (F.col("late_windows") == F.col("windows")).alias("fully_dropped"))


def batch_ledger(account: DataFrame, scored: DataFrame) -> DataFrame:
    """What became of the messages of each broker day, for a monitor fed one day per micro-batch."""
    flagged = scored.where("is_spc_anomaly = 1").select("partition", "offset").distinct().withColumn(
        "_flagged", F.lit(True))
    usable, late = F.col("usable"), F.col("late_windows")

    def number(which) -> F.Column:
        return F.count(F.when(which, True))

    return account.join(flagged, ["partition", "offset"], "left").groupBy(
        utc_date(F.col("received_at")).alias("batch_day")).agg(
        F.max("watermark").alias("watermark"), F.count("*").alias("messages"),
        number(~usable).alias("unusable"),
        number(usable & (late == F.col("windows"))).alias("late"),
        number(usable & (late > 0) & (late < F.col("windows"))).alias("partly_late"),
        number(usable & (late == 0)).alias("on_time"), F.count("_flagged").alias("flagged"))


def verdict_corrections(live: DataFrame, complete: DataFrame) -> DataFrame:
    """Rows of ``complete`` (verdicts over all readings) that ``live`` lacks (``added``) or holds with
    another SPC or z flag (``changed``, with the live flags)."""
    seen = live.select(*ROW_KEY, F.col("is_spc_anomaly").alias("live_spc"),
                       F.col("is_z_score_outlier").alias("live_z"))
    added = F.col("live_spc").isNull()
    changed = ((F.col("live_spc") != F.col("is_spc_anomaly"))
               | (F.col("live_z") != F.col("is_z_score_outlier")))
    return complete.join(seen, ROW_KEY, "left").where(added | changed).select(
        *ROW_KEY, *READING, F.when(added, "added").otherwise("changed").alias("correction"),
        "live_spc", "live_z", "is_spc_anomaly", "is_z_score_outlier", "z_score")


def corrected_verdicts(live: DataFrame, corrections: DataFrame) -> DataFrame:
    """``live`` flags with ``corrections`` applied. Applying them again changes nothing."""
    flags = [*ROW_KEY, "is_spc_anomaly", "is_z_score_outlier"]
    return live.select(*flags).join(corrections.select(*ROW_KEY), ROW_KEY, "left_anti").unionByName(
        corrections.select(*flags))


def device_baselines(history: DataFrame, sigma: float = config.SIGMA) -> DataFrame:
    """Per device and metric of stored readings: ``historical_mean``, ``historical_stddev`` (0.0 for a
    single value), ``sample_count`` of finite values, and control limits; nulls where there are none."""
    value = F.when(is_finite(F.col("metric_value")), F.col("metric_value"))
    known = history.groupBy("device_id", "metric_name").agg(
        F.avg(value).alias("historical_mean"), F.stddev_samp(value).alias("_deviation"),
        F.count(value).alias("sample_count"))
    deviation = F.when(F.col("sample_count") > 0, F.coalesce("_deviation", F.lit(0.0)))
    lcl, ucl = control_limits(F.col("historical_mean"), F.col("historical_stddev"), sigma)
    return known.withColumn("historical_stddev", deviation).drop("_deviation").withColumns(
        {"ucl": ucl, "lcl": lcl})


def scored_by_history(readings: DataFrame, baselines: DataFrame,
                      threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """Readings, live or stored, with their device's own baseline, SPC flag, z-score and z flag.
    Devices without history get a count of 0, nulls and flags of 0."""
    keys = ["device_id", "metric_name"]
    if baselines.count() <= config.BROADCAST_MAX_ROWS:
        joined = readings.join(bounded_broadcast(baselines, config.BROADCAST_MAX_ROWS), keys, "left")
    else:
        joined = salted_join(readings, baselines, keys, ["partition", "offset"],
                             config.JOIN_SALT_BUCKETS, "left")
    named = joined.withColumnsRenamed({"historical_mean": "moving_avg",
                                       "historical_stddev": "moving_stddev"})
    scored = with_z_score(with_spc_flag(named, "metric_value"), "metric_value", threshold)
    return scored.select(
        "partition", "offset", "timestamp", *keys, "metric_value",
        F.col("moving_avg").alias("historical_mean"), F.col("moving_stddev").alias("historical_stddev"),
        F.coalesce("sample_count", F.lit(0)).cast("long").alias("sample_count"), "ucl", "lcl",
        "is_spc_anomaly", "z_score", "is_z_score_outlier")
