"""Replay-stable alert identifiers and detector codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector names of the alerts table and their integer codes.
ANOMALY_CODES = {"SPC_3SIGMA": 1, "Z_SCORE_OUTLIER": 2, "ISOLATION_FOREST": 3}


def anomaly_code(anomaly_type: Column) -> Column:
    """The integer code of a detector name (null for an unknown name)."""
    expr = None
    for name, code in ANOMALY_CODES.items():
        expr = (F.when(anomaly_type == name, F.lit(code)) if expr is None
                else expr.when(anomaly_type == name, F.lit(code)))
    return expr.cast("int")


def alert_id(metric: Column, device: Column, event_time: Column, window_start: Column,
             anomaly_type: Column) -> Column:
    """UUID-formatted text (8-4-4-4-12, lower-case hex) of an MD5 over the alert's identity.

    The identity is serialised as a JSON object (nulls omitted, times as epoch microseconds),
    which is unambiguous for any text, so equal inputs give equal ids, different inputs
    different ids (up to MD5 collisions), and a replay gives the same ids.
    """
    identity = F.to_json(F.struct(
        metric.alias("m"), device.alias("d"), F.unix_micros(event_time).alias("t"),
        F.unix_micros(window_start).alias("w"), anomaly_type.alias("a"),
    ))
    h = F.md5(identity)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))
