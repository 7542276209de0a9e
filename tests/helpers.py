"""Builders of small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from spcflow.sources.messages import MESSAGE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def messages(spark, payloads, topic="t", key=None, start=T0):
    """A message table: one row per payload (text, dict or None), offsets 0.., broker times
    one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, dict) else p
        value = None if text is None else bytearray(text.encode())
        k = None if key is None else bytearray(key.encode())
        rows.append((k, value, topic, 0, i, start + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def reading(value, seconds=0, metric="m", device="d1", start=T0):
    """A telemetry payload at ``start + seconds``."""
    return {"timestamp": (start + dt.timedelta(seconds=seconds)).isoformat(),
            "device_id": device, "metric_name": metric, "metric_value": value}
