"""Streaming telemetry monitor: parse, watermark, sliding baselines, SPC and z-score flags.

Shape of the stateful plan (append mode)::

    messages -> parse -> watermark(timestamp, 10 min)
        -> readings x blocks of windows
        -> one row per reading and closed window, with baseline   state: each block's readings, once

Windows overlap, so readings are stored per block of windows (see ``closing``) and meet each window's
baseline when it closes. Storing them per window, or joining them to baselines, would write every reading
once for each window that holds it. A block grows with the readings of its hour, not with the stream.

Append mode emits a window's rows once the watermark passes its end. A finite input ends with
an end-of-input marker: a message whose event time lies far in the future and whose metric is
``END_OF_INPUT_METRIC``, sent in two consecutive micro-batches. The first advances the
watermark so every real window closes; the second is the batch in which the closed windows are
evicted and emitted. Markers reach no output.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spcflow import config
from spcflow.functions.payloads import land_telemetry
from spcflow.operators.baseline import control_limits
from spcflow.operators.detectors import with_spc_flag, with_z_score
from spcflow.streaming.closing import with_closed_windows
from spcflow.streaming.screening import in_open_windows, message_audit, micros

END_OF_INPUT_METRIC = "__end_of_input__"
END_OF_INPUT_TIME = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)

MONITOR_COLUMNS = ["partition", "offset", "timestamp", "device_id", "metric_name",
                   "metric_value", "win_start", "win_end", "moving_avg", "moving_stddev", "ucl",
                   "lcl", "is_spc_anomaly"]
BASELINE_COLUMNS = ["win_start", "win_end", "metric_name", "moving_avg", "moving_stddev",
                    "sample_count", "lcl", "ucl"]


def end_of_input_payload(device_id: str = "end-of-input") -> str:
    """The JSON payload of the end-of-input marker message."""
    return json.dumps({
        "timestamp": END_OF_INPUT_TIME.isoformat(),
        "device_id": device_id,
        "metric_name": END_OF_INPUT_METRIC,
        "metric_value": 0.0,
    })


def end_of_input_reading_payload(sensor_id: str = "end-of-input") -> str:
    """The JSON payload of the end-of-input marker for the sensor-reading topic."""
    return json.dumps({
        "sensor_id": sensor_id,
        "timestamp": END_OF_INPUT_TIME.isoformat(),
        "reading": 0.0,
        "metric_type": END_OF_INPUT_METRIC,
    })


def monitored_readings(messages: DataFrame, *more: str) -> DataFrame:
    """The parsed readings that the monitor works on, with any ``more`` landed columns."""
    return land_telemetry(messages).select(
        "partition", "offset", "timestamp", "device_id", "metric_name", "metric_value", *more)


#: What marks the end of the telemetry input.
END_MARK = ("metric_name", END_OF_INPUT_METRIC)


def streaming_baseline(expanded: DataFrame, sigma: float = config.SIGMA,
                       keys: tuple[str, ...] = ("metric_name",), value_col: str = "metric_value"
                       ) -> DataFrame:
    """Per window and key statistics of ``in_open_windows`` rows, keeping the window struct."""
    value = F.col(value_col)
    agg = expanded.groupBy("window", *keys).agg(
        F.avg(value).alias("moving_avg"),
        F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias("moving_stddev"),
        F.count(value).alias("sample_count"),
    )
    lcl, ucl = control_limits(F.col("moving_avg"), F.col("moving_stddev"), sigma)
    return agg.withColumns({"lcl": lcl, "ucl": ucl})


def with_streaming_baseline(readings: DataFrame, keys: tuple[str, ...], value_col: str,
                            end_mark: tuple[str, str], length: str = config.WINDOW_LENGTH,
                            slide: str = config.WINDOW_SLIDE, delay: str = config.WATERMARK_DELAY,
                            sigma: float = config.SIGMA) -> DataFrame:
    """Readings with the bounds, statistics and control limits of each window and key, once it closes."""
    closed = with_closed_windows(readings, keys, value_col, end_mark, length, slide, delay)
    lcl, ucl = control_limits(F.col("moving_avg"), F.col("moving_stddev"), sigma)
    return closed.select(
        "*", F.timestamp_micros("ts_us").alias("timestamp"),
        F.timestamp_micros(F.col("win_end_us") - micros(length)).alias("win_start"),
        F.timestamp_micros("win_end_us").alias("win_end"), lcl.alias("lcl"), ucl.alias("ucl"))


def window_bounds(length: str) -> list[Column]:
    """``win_start`` and ``win_end`` of the sliding window that a ``window`` struct stands for."""
    end = F.col("window.end")
    return [F.timestamp_micros(F.unix_micros(end) - micros(length)).alias("win_start"),
            end.alias("win_end")]


def monitor_rows(messages: DataFrame, length: str = config.WINDOW_LENGTH,
                 slide: str = config.WINDOW_SLIDE, delay: str = config.WATERMARK_DELAY,
                 sigma: float = config.SIGMA, threshold: float = config.Z_THRESHOLD) -> DataFrame:
    """Reading-window rows with baseline, SPC flag, z-score and z flag, from a message
    stream."""
    restored = with_streaming_baseline(
        monitored_readings(messages), ("metric_name",), "metric_value", END_MARK, length, slide, delay,
        sigma).select("partition", "offset", "timestamp", "device_id", "metric_name", "metric_value",
                      "win_start", "win_end", "moving_avg", "moving_stddev", "sample_count", "ucl", "lcl")
    return with_z_score(with_spc_flag(restored, "metric_value"), "metric_value", threshold)


def spc_monitor_stream(messages: DataFrame, **params) -> DataFrame:
    """The monitor's output rows: spc_flags columns, in append mode."""
    return monitor_rows(messages, **params).select(*MONITOR_COLUMNS)


def control_limit_stream(messages: DataFrame, length: str = config.WINDOW_LENGTH,
                         slide: str = config.WINDOW_SLIDE, delay: str = config.WATERMARK_DELAY,
                         sigma: float = config.SIGMA) -> DataFrame:
    """Per-metric window baselines and limits, one row per closed window, in append mode."""
    expanded = in_open_windows(monitored_readings(messages).drop("device_id"), ["metric_name"],
                               END_MARK, length, slide, delay)
    return streaming_baseline(expanded, sigma).select(
        *window_bounds(length), "metric_name", "moving_avg", "moving_stddev", "sample_count", "lcl",
        "ucl")


def monitored_messages(messages: DataFrame, length: str = config.WINDOW_LENGTH,
                       slide: str = config.WINDOW_SLIDE, delay: str = config.WATERMARK_DELAY
                       ) -> DataFrame:
    """An account of every message the monitor reads, as it reads it: the reading, the ``watermark`` it
    met (null before the first), how many ``windows`` hold it and how many of those were closed
    (``late_windows``). ``usable`` is false for messages without a time or metric."""
    audit = message_audit(monitored_readings(messages, "received_at"), ["metric_name"], END_MARK,
                          length, slide, delay)
    mark = F.timestamp_millis(F.when(F.col("watermark_ms") > 0, F.col("watermark_ms")))
    return audit.where(~F.col("metric_name").eqNullSafe(F.lit(END_OF_INPUT_METRIC))).select(
        "partition", "offset", F.timestamp_micros("ts_us").alias("timestamp"), "device_id",
        "metric_name", "metric_value", "received_at", "usable", "windows", "late_windows",
        mark.alias("watermark"))
