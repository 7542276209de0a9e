"""Parsing and validation of payloads, on small rows built here (including malformed ones)."""

from __future__ import annotations

import datetime as dt

from spcflow.functions.payloads import land_readings, land_telemetry
from tests.helpers import messages

UTC = dt.timezone.utc


def test_telemetry_parse_rules(spark):
    payloads = [
        '{"timestamp": "2024-01-01T00:00:00.123456+02:00", "device_id": 55, '
        '"metric_name": " Temp ", "metric_value": 1.5, "extra": 1}',
        '{"timestamp": "2024-01-01T00:00:00Z", "device_id": "d", "metric_name": "m", '
        '"metric_value": "2.5"}',
        '{"timestamp": 1704067200, "device_id": "d", "metric_name": "m", "metric_value": NaN}',
        '{"timestamp": "24-03-2024 10:16", "device_id": "d", "metric_name": "m", '
        '"metric_value": 1, "metric_value": 2}',
        '{"timestamp": "2024-01-01T00:00:00Z", "device_id": "d", "metr',
        '', 'null', '[{"device_id": "d"}]', None,
        '{"timestamp": "2024-01-01T00:00:00Z", "Device_id": "d", "metric_name": "m", '
        '"metric_value": Infinity}',
    ]
    rows = land_telemetry(messages(spark, payloads)).orderBy("offset").collect()
    assert len(rows) == len(payloads)
    first = rows[0]
    assert first.timestamp == dt.datetime(2023, 12, 31, 22, 0, 0, 123456)
    assert first.device_id == "55" and first.metric_name == " Temp " and first.metric_value == 1.5
    assert rows[1].metric_value is None and rows[1].device_id == "d"
    assert rows[2].timestamp == dt.datetime(2024, 1, 1) and rows[2].metric_value is None
    assert rows[3].timestamp is None and rows[3].metric_value == 2.0
    for r in rows[4:9]:
        assert (r.timestamp, r.device_id, r.metric_name, r.metric_value) == (None,) * 4
    assert rows[8].json_payload is None
    assert rows[9].device_id is None and rows[9].metric_value is None


def test_times_without_date_fractions_and_quoted_infinity(spark):
    def sent(time, reading="1"):
        return (f'{{"sensor_id": "s", "timestamp": {time}, "reading": {reading}, '
                '"metric_type": "m"}')

    payloads = [sent('"10:15"'), sent("1704067200.25"), sent("1704067200.25")[:-1],
                sent('"2024-01-01T00:00:00Z"', '"Infinity"'), sent('"2024-01-01"', "Infinity"),
                '{"timestamp": "2024-01-01T00:00:00Z", "sensor_id": "s", '
                '"note": {"timestamp": "10:15"}}']
    day = dt.datetime(2024, 1, 1)
    rows = land_readings(messages(spark, payloads)).orderBy("offset").collect()
    assert [r.timestamp for r in rows] == [
        None, day.replace(microsecond=250000), None, day, day, day]
    assert [r.reading for r in rows] == [1.0, 1.0, None, None, float("inf"), None]
    telemetry = land_telemetry(messages(spark, payloads)).orderBy("offset").collect()
    assert [r.timestamp for r in telemetry] == [r.timestamp for r in rows]
