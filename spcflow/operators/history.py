"""The stored metrics table: replacing-key collapse, month layout and keyed merges.

The metrics table is appended to by every scoring run, so one reading (metric, device,
millisecond) can appear once per window it was scored in and again in retried batches. The
table's replacing key keeps the row with the largest version: ``win_end``, then the value and
statistics as tie-breakers. Collapsing is a grouped ``max`` of a struct whose leading fields are
that order, which Spark aggregates partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spcflow import config
from spcflow.functions.payloads import finite_or_null
from spcflow.functions.timekeys import yyyymm
from spcflow.operators.baseline import window_baseline
from spcflow.session import stage

METRIC_COLUMNS = ["timestamp", "device_id", "metric_name", "metric_value", "moving_avg",
                  "moving_stddev", "z_score", "is_spc_anomaly", "win_end"]
REPLACING_KEY = ["metric_name", "device_id", "timestamp"]
# Version order of the replacing key: later window first, then larger value and statistics
# (NaN ranks above every number, as Spark orders doubles).
VERSION_ORDER = ["win_end", "metric_value", "moving_avg", "moving_stddev", "z_score",
                 "is_spc_anomaly"]


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per replacing key: the row that wins the version order, columns unchanged."""
    winner = F.max(F.struct(*VERSION_ORDER)).alias("v")
    return rows.groupBy(*REPLACING_KEY).agg(winner).select(
        "timestamp", "device_id", "metric_name", "v.metric_value", "v.moving_avg",
        "v.moving_stddev", "v.z_score", "v.is_spc_anomaly", "v.win_end")


def with_month(rows: DataFrame) -> DataFrame:
    """Adds the ``yyyymm`` partition key of the row's timestamp."""
    return rows.withColumn("yyyymm", yyyymm(F.col("timestamp")))


def write_month_layout(rows: DataFrame, path: str, mode: str = "errorifexists",
                       dynamic: bool = False) -> None:
    """Write rows partitioned by ``yyyymm``, sorted within files by metric, device and time.

    Rows are range-partitioned on the full sort key before writing, so a month with most of the
    rows is spread over many tasks instead of landing in one, and each file holds a contiguous,
    sorted slice that range reads can skip by its statistics. Adaptive execution merges small ranges, so
    the number of files follows the data's size.
    """
    sort_key = ["yyyymm", "metric_name", "device_id", "timestamp"]
    laid_out = with_month(rows) if "yyyymm" not in rows.columns else rows
    writer = (
        laid_out.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .write.mode(mode)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("yyyymm").parquet(path)


def merge_into_keyed_table(table_path: str, batch: DataFrame, first: bool) -> None:
    """Merge ``batch`` into the month-partitioned keyed table at ``table_path``.

    The key contains the timestamp, so a batch touches only its own months. Those partitions of
    the table are read, unioned with the batch, collapsed to the winning version per key,
    materialised (so the write does not read the partitions it replaces), and written back with
    dynamic partition overwrite. Re-applying a batch leaves the table unchanged.
    """
    spark = batch.sparkSession
    incoming = with_month(batch.select(*METRIC_COLUMNS))
    if first:
        merged = incoming
    else:
        months = incoming.select("yyyymm").distinct()
        current = spark.read.parquet(table_path).join(months, "yyyymm", "left_semi")
        merged = current.select(*METRIC_COLUMNS, "yyyymm").unionByName(incoming)
    collapsed = stage(with_month(latest_versions(merged)), "metrics_merge")
    write_month_layout(collapsed, table_path, mode="overwrite", dynamic=True)


def rolling_statistics(latest: DataFrame, keys: list[str], length: str = config.WINDOW_LENGTH,
                       slide: str = config.WINDOW_SLIDE) -> DataFrame:
    """Mean, deviation and count of collapsed history rows per sliding window and ``keys``; values that
    are not finite count as missing."""
    rows = latest.withColumn("metric_value", finite_or_null(F.col("metric_value")))
    return window_baseline(rows, keys, "metric_value", "timestamp", length, slide).select(
        *keys, "win_start", "win_end", "moving_avg", "moving_stddev", "sample_count")


def refresh_rolling_statistics(batch: DataFrame, readings_path: str, statistics_path: str,
                               first: bool, length: str = config.WINDOW_LENGTH,
                               slide: str = config.WINDOW_SLIDE) -> list[int]:
    """Merge newly stored rows into the keyed readings table and bring the table of rolling statistics
    up to date. Returns the months (yyyymm) of statistics that were written anew.

    A reading belongs to windows that start up to ``length`` before it, so a batch changes windows of
    its own months and perhaps of the one before each; those in turn need the readings that follow in
    the next month. No other month is read or written. Applying a batch again changes nothing.
    """
    spark = batch.sparkSession
    merge_into_keyed_table(readings_path, batch, first)
    reach = F.expr(f"INTERVAL {length}")
    # One small value per month, not data.
    months = sorted(r.month for r in batch.select(F.explode(F.array(
        yyyymm(F.col("timestamp")), yyyymm(F.col("timestamp") - reach))).alias("month"))
        .distinct().collect())
    following = [m + 1 if m % 100 < 12 else m + 89 for m in months]
    readings = spark.read.parquet(readings_path).where(F.col("yyyymm").isin(months + following))
    windows = rolling_statistics(readings, ["metric_name", "device_id"], length, slide).withColumn(
        "yyyymm", yyyymm(F.col("win_start"))).where(F.col("yyyymm").isin(months))
    (windows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("yyyymm").parquet(statistics_path))
    return months


def write_bucketed_readings(rows: DataFrame, table: str, buckets: int) -> None:
    """Store rows as the catalog table ``table``, dealt into ``buckets`` by metric, device and time and
    sorted within them, so that ``latest_versions`` of the table needs no shuffle."""
    (rows.select(*METRIC_COLUMNS).repartition(buckets, *REPLACING_KEY).write.mode("errorifexists")
     .bucketBy(buckets, *REPLACING_KEY).sortBy(*REPLACING_KEY).saveAsTable(table))
