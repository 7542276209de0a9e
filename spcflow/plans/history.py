"""Batch jobs over the stored metrics history: collapse, layout, rolling statistics, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow import config
from spcflow.functions.identity import alert_id, anomaly_code
from spcflow.functions.timekeys import utc_date, yyyymm
from spcflow.operators.baseline import control_limits
from spcflow.operators.history import (
    METRIC_COLUMNS,
    latest_versions,
    merge_into_keyed_table,
    refresh_rolling_statistics,
    rolling_statistics,
    write_month_layout,
)
from spcflow.plans.tables import SENSOR_METRICS, table_path
from spcflow.session import table_location

UTC = dt.timezone.utc

# Reference SQL (DuckDB, tables registered as views under their names) for the jobs below.
# NaN tests compare the value's text with 'nan': DuckDB's isnan() and NaN equality miss some
# NaN bit patterns stored in Parquet.
LATEST_PER_READING_SQL = """
SELECT "timestamp", device_id, metric_name, metric_value, moving_avg, moving_stddev, z_score,
       is_spc_anomaly, win_end
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY metric_name, device_id, "timestamp"
    ORDER BY win_end DESC, metric_value DESC, moving_avg DESC, moving_stddev DESC,
             z_score DESC, is_spc_anomaly DESC) AS rn
  FROM sensor_metrics)
WHERE rn = 1
"""

STORED_FLAG_AUDIT_SQL = """
SELECT CAST(year(timezone('UTC', "timestamp")) * 100 + month(timezone('UTC', "timestamp"))
            AS INTEGER) AS yyyymm,
       count(*) AS row_count,
       count(*) FILTER (WHERE is_spc_anomaly <> CASE
           WHEN moving_stddev > 0 AND NOT lower(CAST(metric_value AS VARCHAR)) IN ('nan', '-nan')
                AND (metric_value > moving_avg + 3 * moving_stddev
                     OR metric_value < moving_avg - 3 * moving_stddev) THEN 1 ELSE 0 END)
         AS spc_mismatch,
       count(*) FILTER (WHERE CASE
           WHEN lower(CAST(z_score AS VARCHAR)) IN ('nan', '-nan') AND lower(CAST(zz AS VARCHAR)) IN ('nan', '-nan') THEN false
           WHEN lower(CAST(z_score AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(zz AS VARCHAR)) IN ('nan', '-nan') THEN true
           ELSE abs(z_score - zz) > 1e-6 * greatest(1.0, abs(zz)) END) AS z_mismatch
FROM (SELECT *, CASE WHEN moving_stddev = 0 THEN 0.0
                     ELSE abs(metric_value - moving_avg) / moving_stddev END AS zz
      FROM sensor_metrics)
GROUP BY 1
"""

DAILY_METRIC_DRIFT_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY metric_name, device_id, "timestamp"
      ORDER BY win_end DESC, metric_value DESC, moving_avg DESC, moving_stddev DESC,
               z_score DESC, is_spc_anomaly DESC) AS rn
    FROM sensor_metrics) WHERE rn = 1),
daily AS (
  SELECT metric_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS readings,
         avg(CASE WHEN lower(CAST(metric_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE metric_value END) AS daily_mean,
         stddev_samp(CASE WHEN lower(CAST(metric_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE metric_value END)
           AS daily_stddev
  FROM latest GROUP BY 1, 2)
SELECT metric_name, day, readings, daily_mean, daily_stddev,
       CASE WHEN day - lag(day) OVER w = 1 THEN daily_mean - lag(daily_mean) OVER w END
         AS prev_day_delta
FROM daily
WINDOW w AS (PARTITION BY metric_name ORDER BY day)
"""

STORED_ROLLING_STDDEV_SQL = """
WITH latest AS (""" + LATEST_PER_READING_SQL + """),
rows AS (
  SELECT device_id, "timestamp",
         CASE WHEN lower(CAST(metric_value AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf',
                                                             'infinity', '-infinity')
              THEN NULL ELSE metric_value END AS v
  FROM latest
  WHERE metric_name = 'temperature'
    AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND "timestamp" < TIMESTAMPTZ '2024-02-01 00:00:00+00'),
expanded AS (
  SELECT *, to_timestamp((epoch_us("timestamp") // 60000000 - k) * 60) AS win_start
  FROM (SELECT *, unnest(range(5)) AS k FROM rows))
SELECT device_id, win_start, win_start + INTERVAL 5 MINUTE AS win_end, avg(v) AS moving_avg,
       coalesce(stddev_samp(v), 0.0) AS moving_stddev, count(v) AS sample_count
FROM expanded GROUP BY device_id, win_start
"""

METRICS_MONTH_LAYOUT_SQL = """
SELECT "timestamp", device_id, metric_name, metric_value, moving_avg, moving_stddev, z_score,
       is_spc_anomaly, win_end,
       CAST(year(timezone('UTC', "timestamp")) * 100 + month(timezone('UTC', "timestamp"))
            AS INTEGER) AS yyyymm
FROM sensor_metrics
"""


def stored_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metrics table as it was appended, duplicates included."""
    return spark.read.parquet(table_path(tables_dir, SENSOR_METRICS)).select(*METRIC_COLUMNS)


def latest_per_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (metric, device, millisecond): the latest version, as after merges."""
    return latest_versions(stored_metrics(spark, tables_dir))


def read_history_range(spark: SparkSession, path: str, metric: str, start: dt.datetime,
                       end: dt.datetime) -> DataFrame:
    """Rows of one metric with start <= timestamp < end from a metrics table.

    On a month-partitioned table (a ``yyyymm`` column) the month predicate prunes partitions;
    the metric and time predicates are pushed into the Parquet scan either way.
    """
    rows = spark.read.parquet(path)
    cond = (F.col("metric_name") == metric) & (F.col("timestamp") >= F.lit(start)) & (
        F.col("timestamp") < F.lit(end))
    if "yyyymm" in rows.columns:
        last = end - dt.timedelta(microseconds=1)
        cond = cond & F.col("yyyymm").between(start.year * 100 + start.month,
                                              last.year * 100 + last.month)
    return rows.where(cond).select(*METRIC_COLUMNS)


def rolling_stddev(history: DataFrame, length: str = config.WINDOW_LENGTH,
                   slide: str = config.WINDOW_SLIDE) -> DataFrame:
    """Rolling mean and deviation per device over collapsed history rows of one metric."""
    return rolling_statistics(latest_versions(history), ["device_id"], length, slide)


def stored_rolling_stddev(spark: SparkSession, tables_dir: str, metric: str = "temperature",
                          range_start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=UTC),
                          range_end: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=UTC),
                          length: str = config.WINDOW_LENGTH,
                          slide: str = config.WINDOW_SLIDE, layout: str | None = None) -> DataFrame:
    """Rolling mean and deviation per device for one metric over [range_start, range_end).

    Reads only the months needed from ``layout``, the history partitioned by month (see
    ``metrics_month_layout``), which is written first if none is named.
    """
    if layout is None:
        layout = table_location(spark, "metrics_month_layout")
        write_month_layout(stored_metrics(spark, tables_dir), layout)
    history = read_history_range(spark, layout, metric, range_start, range_end)
    return rolling_stddev(history, length, slide)


def metrics_month_layout(spark: SparkSession, tables_dir: str, path: str | None = None
                         ) -> DataFrame:
    """Stored history rewritten partitioned by month and sorted by metric, device and time."""
    out = path or table_location(spark, "metrics_month_layout")
    write_month_layout(stored_metrics(spark, tables_dir), out)
    return spark.read.parquet(out).select(*METRIC_COLUMNS, "yyyymm")


def backfill_alerts(latest: DataFrame, sigma: float = config.SIGMA,
                    threshold: float = config.Z_THRESHOLD,
                    window_length: str = config.WINDOW_LENGTH) -> DataFrame:
    """Alert records from stored rows: the stored SPC flag, and z_score above the threshold."""
    lcl, ucl = control_limits(F.col("moving_avg"), F.col("moving_stddev"), sigma)
    z_fired = ~F.isnan("z_score") & (F.col("z_score") > threshold)
    fired = latest.select(
        "*", lcl.alias("lcl"), ucl.alias("ucl"),
        F.explode(F.array(
            F.when(F.col("is_spc_anomaly") == 1, F.lit("SPC_3SIGMA")),
            F.when(z_fired, F.lit("Z_SCORE_OUTLIER")),
        )).alias("anomaly_type"),
    ).where(F.col("anomaly_type").isNotNull())
    window_start = F.col("win_end") - F.expr(f"INTERVAL {window_length}")
    return fired.select(
        "metric_name", "device_id", "timestamp", "anomaly_type",
        alert_id(F.col("metric_name"), F.col("device_id"), F.col("timestamp"), window_start,
                 F.col("anomaly_type")).alias("alert_id"),
        F.col("metric_value").alias("observed_value"), "ucl", "lcl",
        anomaly_code(F.col("anomaly_type")).alias("anomaly_code"),
    )


def alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records backfilled from the stored history's flags and z-scores."""
    return backfill_alerts(latest_per_reading(spark, tables_dir))


def daily_metric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean and deviation per stored metric and the change from the previous day."""
    rows = latest_per_reading(spark, tables_dir).withColumn(
        "value", F.when(F.isnan("metric_value"), F.lit(None)).otherwise(F.col("metric_value")))
    daily = rows.groupBy("metric_name", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("daily_mean"),
        F.stddev_samp("value").alias("daily_stddev"),
    )
    # Daily aggregates: one row per metric and day, so the per-metric window is small.
    by_day = Window.partitionBy("metric_name").orderBy("day")
    prev_day = F.lag("day").over(by_day)
    prev_mean = F.lag("daily_mean").over(by_day)
    delta = F.when(F.date_diff(F.col("day"), prev_day) == 1, F.col("daily_mean") - prev_mean)
    return daily.withColumn("prev_day_delta", delta)


def stored_flag_audit(spark: SparkSession, tables_dir: str, sigma: float = config.SIGMA,
                      tolerance: float = 1e-6) -> DataFrame:
    """Per month, stored rows whose SPC flag or z-score disagrees with the rule recomputed
    from the stored mean and deviation."""
    rows = stored_metrics(spark, tables_dir)
    value, mean, sd = F.col("metric_value"), F.col("moving_avg"), F.col("moving_stddev")
    lcl, ucl = control_limits(mean, sd, sigma)
    spc = F.when((sd > 0) & ~F.isnan(value) & ((value > ucl) | (value < lcl)), 1).otherwise(0)
    z = F.when(sd == 0, F.lit(0.0)).otherwise(F.abs(value - mean) / sd)
    stored = F.col("z_score")
    z_mismatch = (
        F.when(F.isnan(stored) & F.isnan(z), F.lit(False))
        .when(F.isnan(stored) | F.isnan(z), F.lit(True))
        .otherwise(F.abs(stored - z) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(z)))
    )
    return rows.groupBy(yyyymm(F.col("timestamp")).alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("is_spc_anomaly") != spc, True)).alias("spc_mismatch"),
        F.count(F.when(z_mismatch, True)).alias("z_mismatch"),
    )


def _by_month(rows: DataFrame, time: str) -> list[DataFrame]:
    """``rows`` as one part per UTC month of ``time``, oldest first. Parts are plain time ranges, which the
    scan of a stored table can skip data by."""
    # One small value per month of history, not data.
    months = sorted(r.month for r in rows.select(
        F.trunc(utc_date(F.col(time)), "month").alias("month")).distinct().collect())
    starts = [dt.datetime(month.year, month.month, 1, tzinfo=UTC) for month in months]
    return [rows.where((F.col(time) >= F.lit(start))
                       & (F.col(time) < F.lit((start + dt.timedelta(days=32)).replace(day=1))))
            for start in starts]


def metrics_table_upsert(spark: SparkSession, tables_dir: str, path: str | None = None
                         ) -> DataFrame:
    """Stored rows merged month by month, oldest first, into a keyed metrics table."""
    out = path or table_location(spark, "metrics_keyed")
    for i, batch in enumerate(_by_month(stored_metrics(spark, tables_dir), "timestamp")):
        merge_into_keyed_table(out, batch, first=(i == 0))
    return spark.read.parquet(out).select(*METRIC_COLUMNS)


def rolling_stats_refresh(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rolling statistics of the whole stored history, kept up to date as each month's newly scored rows
    are stored: every refresh touches only the months that its rows change."""
    out = path or table_location(spark, "rolling_statistics")
    for i, batch in enumerate(_by_month(stored_metrics(spark, tables_dir), "win_end")):
        refresh_rolling_statistics(batch, f"{out}/readings", f"{out}/statistics", first=i == 0)
    return spark.read.parquet(f"{out}/statistics").select(
        "metric_name", "device_id", "win_start", "win_end", "moving_avg", "moving_stddev",
        "sample_count")
