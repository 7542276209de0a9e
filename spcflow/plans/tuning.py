"""Settings of the detectors weighed against injected faults, and lasting shifts that they miss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow.operators.baseline import attach_baseline
from spcflow.operators.detectors import with_z_score
from spcflow.plans.history import LATEST_PER_READING_SQL, latest_per_reading
from spcflow.plans.monitoring import device_baselines
from spcflow.plans.reference_sql import TELEMETRY_LANDING_SQL
from spcflow.plans.tables import FAULT_INJECTIONS, table_path
from spcflow.plans.telemetry import READING_COLUMNS, landed_rows, metric_baseline, staged_readings
from spcflow.session import stage

WINDOW_MINUTES = (5, 15, 60)
THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 5.0)
PAIR = ["device_id", "metric_name"]
EVENT = [*PAIR, "timestamp"]

# Reference SQL (DuckDB, tables registered as views under their names) for the jobs below.
DETECTOR_TUNING_SQL = f"""
WITH landed AS ({TELEMETRY_LANDING_SQL}),
lengths AS (SELECT unnest([5, 15, 60]) AS window_minutes),
expanded AS (
  SELECT *, epoch_us("timestamp") // (window_minutes * 12000000) - k AS win
  FROM landed, lengths, range(5) AS steps(k)
  WHERE "timestamp" IS NOT NULL AND metric_name IS NOT NULL),
baseline AS (
  SELECT window_minutes, win, metric_name, avg(metric_value) AS mean, stddev_samp(metric_value) AS dev
  FROM expanded GROUP BY ALL),
peaks AS (
  SELECT window_minutes, "partition", "offset", metric_name, device_id, "timestamp",
         max(CASE WHEN dev > 0 THEN abs(metric_value - mean) / dev END) AS peak
  FROM expanded JOIN baseline USING (window_minutes, win, metric_name) GROUP BY ALL),
thresholds AS (SELECT unnest([2.0, 2.5, 3.0, 3.5, 4.0, 5.0])::DOUBLE AS threshold),
totals AS (SELECT metric_name, count(*) AS faults FROM fault_injections GROUP BY 1),
counts AS (
  SELECT t.metric_name, l.window_minutes, h.threshold, t.faults,
    (SELECT count(*) FROM fault_injections f WHERE f.metric_name = t.metric_name AND EXISTS (
       SELECT 1 FROM peaks p WHERE p.window_minutes = l.window_minutes AND p.peak > h.threshold
         AND p.device_id = f.device_id AND p.metric_name = f.metric_name
         AND p."timestamp" = f.injected_at)) AS caught,
    (SELECT count(*) FROM peaks p WHERE p.window_minutes = l.window_minutes AND p.peak > h.threshold
       AND p.metric_name = t.metric_name AND NOT EXISTS (
       SELECT 1 FROM fault_injections f WHERE p.device_id = f.device_id
         AND p.metric_name = f.metric_name AND p."timestamp" = f.injected_at)) AS false_alarms
  FROM totals t, lengths l, thresholds h)
SELECT *, caught / nullif(caught + false_alarms, 0) AS precision, caught / faults AS recall,
       2 * caught / (caught + false_alarms + faults) AS f1,
       row_number() OVER (PARTITION BY metric_name ORDER BY
         2 * caught / (caught + false_alarms + faults) DESC, window_minutes, threshold DESC) = 1 AS best
FROM counts
"""

SUSTAINED_SHIFTS_SQL = f"""
WITH history AS (
  SELECT device_id, metric_name, avg(metric_value) AS mean, coalesce(stddev_samp(metric_value), 0) AS dev
  FROM ({LATEST_PER_READING_SQL}) WHERE isfinite(metric_value) GROUP BY ALL),
means AS (
  SELECT device_id, metric_name, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS win,
         avg(metric_value) AS level, count(*) AS readings
  FROM ({TELEMETRY_LANDING_SQL}) WHERE metric_value IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL),
sided AS (
  SELECT *, CASE WHEN abs(level - mean) <= 1e-9 * greatest(abs(level), abs(mean)) THEN 'level'
                 WHEN level > mean THEN 'above' ELSE 'below' END AS side
  FROM means JOIN history USING (device_id, metric_name)),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, metric_name ORDER BY win)
          - row_number() OVER (PARTITION BY device_id, metric_name, side ORDER BY win) AS run
  FROM sided)
SELECT device_id, metric_name, min(win) AS started_at, max(win) + INTERVAL 5 MINUTE AS ended_at, side,
       count(*) AS windows, sum(readings)::BIGINT AS readings,
       (avg(level) - any_value(mean)) / nullif(any_value(dev), 0) AS shift
FROM runs WHERE side <> 'level' GROUP BY device_id, metric_name, side, run HAVING count(*) >= 8
"""


def peak_scores(readings: DataFrame, minutes: int) -> DataFrame:
    """Each reading's highest z-score over its windows of ``minutes``, which slide by a fifth of that.
    Readings without any score are left out."""
    length, slide = f"{minutes} minutes", f"{minutes * 12} seconds"
    baseline = stage(metric_baseline(readings, length, slide), "tuning_baseline")
    scored = with_z_score(attach_baseline(readings, baseline, ["metric_name"], "timestamp", length, slide),
                          "metric_value")
    return scored.where(F.col("z_score").isNotNull() & ~F.isnan("z_score")).groupBy(
        *READING_COLUMNS).agg(F.max("z_score").alias("peak")).withColumn(
        "window_minutes", F.lit(minutes))


def weigh_settings(peaks: DataFrame, faults: DataFrame, minutes: tuple[int, ...] = WINDOW_MINUTES,
                   thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Per metric with injected faults, window length and threshold: faults caught, false alarms, and
    the precision, recall and F1 that follow. ``best`` marks one setting per metric: the largest F1, then
    the shortest window, then the largest threshold.

    ``peaks`` holds readings with their ``peak`` score per ``window_minutes``. A reading matches the
    faults of its device, metric and time; copies of a reading catch a fault once, but each counts as a
    false alarm of its own.
    """
    above = {f"_above_{i}": limit for i, limit in enumerate(thresholds)}
    events = peaks.where(F.col("peak") > min(thresholds)).groupBy("window_minutes", *EVENT).agg(
        *[F.count(F.when(F.col("peak") > limit, True)).alias(name) for name, limit in above.items()])
    logged = faults.withColumnRenamed("injected_at", "timestamp").groupBy(*EVENT).agg(
        F.count("*").alias("_faults"))
    counts = events.join(logged, EVENT, "left").groupBy("metric_name", "window_minutes").agg(
        F.array(*[F.struct(
            F.sum(F.when(F.col(name) > 0, F.col("_faults"))).alias("caught"),
            F.sum(F.when(F.col("_faults").isNull(), F.col(name))).alias("false_alarms"))
            for name in above]).alias("_counts"))
    settings = faults.groupBy("metric_name").agg(F.count("*").alias("faults")).withColumn(
        "window_minutes", F.explode(F.array(*map(F.lit, minutes)))).select(
        "*", F.posexplode(F.array(*map(F.lit, thresholds))).alias("_at", "threshold"))
    found = F.get("_counts", F.col("_at"))
    weighed = settings.join(counts, ["metric_name", "window_minutes"], "left").select(
        "metric_name", "window_minutes", "threshold", "faults",
        *[F.coalesce(found[name], F.lit(0)).cast("long").alias(name) for name in ("caught", "false_alarms")])
    alarms = F.col("caught") + F.col("false_alarms")
    # A metric has one row per setting, however much data there is.
    by_merit = Window.partitionBy("metric_name").orderBy(F.desc("f1"), "window_minutes",
                                                         F.desc("threshold"))
    return weighed.select(
        "*", F.try_divide("caught", alarms).alias("precision"),
        (F.col("caught") / F.col("faults")).alias("recall"),
        (2 * F.col("caught") / (alarms + F.col("faults"))).alias("f1"),
    ).withColumn("best", F.row_number().over(by_merit) == 1)


def detector_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each window length and z-score threshold separates injected faults from healthy
    readings, per metric, to choose the monitor's settings by."""
    faults = spark.read.parquet(table_path(tables_dir, FAULT_INJECTIONS)).select(*PAIR, "injected_at")
    readings = stage(staged_readings(spark, tables_dir).join(
        faults.select("metric_name").distinct(), "metric_name", "left_semi"), "tuning_readings")
    peaks = reduce(DataFrame.unionByName, [peak_scores(readings, m) for m in WINDOW_MINUTES])
    return weigh_settings(peaks, faults)


def find_shifts(readings: DataFrame, baselines: DataFrame, window: str = "5 minutes",
                least_windows: int = 8) -> DataFrame:
    """Runs of at least ``least_windows`` window means of one device and metric on the same side of its
    historical mean, one row per longest possible run.

    A mean equal to the historical one (within 1e-9, relative) ends a run; windows without readings don't.
    ``shift`` is in historical deviations, null where there is no deviation. Devices without a historical
    mean are left out.
    """
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*EVENT, "metric_value"]])
    means = readings.where(usable).groupBy(*PAIR, F.window("timestamp", window).alias("_window")).agg(
        F.avg("metric_value").alias("_level"), F.count("*").alias("readings"))
    known = baselines.where(F.col("historical_mean").isNotNull()).select(
        *PAIR, "historical_mean", "historical_stddev")
    level, mean = F.col("_level"), F.col("historical_mean")
    sided = means.join(known, PAIR).withColumn("side", F.when(
        F.abs(level - mean) <= 1e-9 * F.greatest(F.abs(level), F.abs(mean)), "level").when(
        level > mean, "above").otherwise("below"))
    # One row per window: what is ordered per device and metric grows with time, not with readings.
    in_time = Window.partitionBy(*PAIR).orderBy("_window.start")
    turned = F.coalesce(F.col("side") != F.lag("side").over(in_time), F.lit(True)).cast("int")
    runs = sided.withColumn("_turned", turned).withColumn("_run", F.sum("_turned").over(in_time))
    return runs.where("side <> 'level'").groupBy(
        *PAIR, "side", "_run", "historical_mean", "historical_stddev").agg(
        F.min("_window.start").alias("started_at"), F.max("_window.end").alias("ended_at"),
        F.count("*").alias("windows"), F.sum("readings").alias("readings"),
        F.avg("_level").alias("_level")).where(F.col("windows") >= least_windows).select(
        *PAIR, "started_at", "ended_at", "side", "windows", "readings",
        F.try_divide(level - mean, F.col("historical_stddev")).alias("shift"))


def sustained_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose level has moved away from their stored history and stays there."""
    return find_shifts(landed_rows(spark, tables_dir, READING_COLUMNS),
                       device_baselines(latest_per_reading(spark, tables_dir)))
