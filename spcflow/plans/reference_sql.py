"""Reference SQL (DuckDB, input tables registered as views under their names) for the
telemetry and sensor jobs, used by the tests to check the Spark jobs against an independent
engine and JSON parser.

Each constant is a shared prelude followed by the query of one job. ``sql/landed_telemetry.sql``
parses telemetry, keeps one row per message, expands five 1-minute-sliding 5-minute windows,
and computes baselines and flags; ``sql/landed_readings.sql`` does the same for sensor readings,
with strict validation and per-sensor baselines.
"""

from __future__ import annotations

import os

_PRELUDE = open(os.path.join(os.path.dirname(__file__), "sql", "landed_telemetry.sql"),
                encoding="utf-8").read()

TELEMETRY_LANDING_SQL = _PRELUDE + """
SELECT "partition", "offset", received_at, message_key, json_payload, "timestamp", device_id,
       metric_name, metric_value FROM landed
"""

BASELINE_BY_METRIC_SQL = _PRELUDE + """
SELECT win_start, win_end, metric_name, moving_avg, moving_stddev, sample_count,
       moving_avg - 3 * moving_stddev AS lcl, moving_avg + 3 * moving_stddev AS ucl
FROM baseline
"""

Z_SCORE_FLAGS_SQL = _PRELUDE + """
SELECT "partition", "offset", "timestamp", device_id, metric_name, metric_value, win_start,
       win_end, moving_avg, moving_stddev, ucl, lcl, is_spc_anomaly, z_score, is_z_score_outlier
FROM flagged
"""

SPC_FLAGS_SQL = _PRELUDE + """
SELECT "partition", "offset", "timestamp", device_id, metric_name, metric_value, win_start,
       win_end, moving_avg, moving_stddev, ucl, lcl, is_spc_anomaly
FROM flagged
"""

FLAGGED_READINGS_SQL = _PRELUDE + """
SELECT "partition", "offset", "timestamp", device_id, metric_name, metric_value, win_start,
       win_end, ucl, lcl,
       CASE WHEN metric_value > ucl THEN 'upper' ELSE 'lower' END AS side,
       CASE WHEN metric_value > ucl THEN metric_value - ucl ELSE lcl - metric_value END
         AS excess,
       z_score
FROM flagged WHERE is_spc_anomaly = 1
"""

UNDERPOWERED_WINDOWS_SQL = _PRELUDE + """
SELECT metric_name, count(*) AS windows,
       count(*) FILTER (WHERE sample_count < 11) AS below_11,
       count(*) FILTER (WHERE sample_count < 15) AS below_15,
       count(*) FILTER (WHERE sample_count < 11) / count(*) AS share_below_11
FROM baseline GROUP BY metric_name
"""

DETECTOR_AGREEMENT_SQL = _PRELUDE + """
SELECT metric_name, is_spc_anomaly, is_z_score_outlier, count(*) AS row_count,
       count(DISTINCT ("partition", "offset")) AS reading_count
FROM flagged GROUP BY metric_name, is_spc_anomaly, is_z_score_outlier
"""

DEVICE_ANOMALY_RATE_SQL = _PRELUDE + """
SELECT device_id, metric_name, count(*) AS readings, sum(spc) AS flagged,
       sum(z) AS z_flagged, sum(spc) / count(*) AS rate
FROM (SELECT "partition", "offset", device_id, metric_name, max(is_spc_anomaly) AS spc,
             max(is_z_score_outlier) AS z
      FROM flagged GROUP BY "partition", "offset", device_id, metric_name)
GROUP BY device_id, metric_name
"""

MIXED_VERDICT_EVENTS_SQL = _PRELUDE + """
SELECT * FROM (
  SELECT "partition", "offset", "timestamp", device_id, metric_name, metric_value,
         count(*) AS windows, sum(is_spc_anomaly) AS spc_windows,
         sum(is_z_score_outlier) AS z_windows,
         min(win_start) FILTER (WHERE is_spc_anomaly = 1 OR is_z_score_outlier = 1)
           AS first_flagged_start
  FROM flagged
  GROUP BY "partition", "offset", "timestamp", device_id, metric_name, metric_value)
WHERE (spc_windows > 0 AND spc_windows < windows) OR (z_windows > 0 AND z_windows < windows)
"""

EVENT_FINAL_VERDICT_SQL = _PRELUDE + """
SELECT "partition", "offset", "timestamp", device_id, metric_name, metric_value, win_start,
       win_end, moving_avg, moving_stddev, z_score, is_spc_anomaly, is_z_score_outlier, any_spc
FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY win_start DESC) AS rn,
         max(is_spc_anomaly) OVER (PARTITION BY "partition", "offset") AS any_spc
  FROM flagged)
WHERE rn = 1
"""

HOURLY_METRIC_ROLLUP_SQL = _PRELUDE + """
SELECT date_trunc('hour', "timestamp") AS hour_start, device_id, metric_name,
       count(*) AS readings, count(metric_value) AS value_count, min(metric_value) AS min_value,
       max(metric_value) AS max_value, avg(metric_value) AS avg_value,
       stddev_samp(metric_value) AS stddev_value
FROM readings GROUP BY 1, device_id, metric_name
"""

LATENESS_REPORT_SQL = _PRELUDE + """
SELECT device_id, count(*) AS messages,
       count(*) FILTER (WHERE lateness > 600) AS late_over_10m,
       count(*) FILTER (WHERE lateness < 0) AS ahead,
       max(lateness) AS max_lateness_s, avg(lateness) AS avg_lateness_s
FROM (SELECT device_id, (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS lateness
      FROM landed WHERE "timestamp" IS NOT NULL)
GROUP BY device_id
"""

METRIC_SPELLING_REPORT_SQL = _PRELUDE + """
SELECT metric_name, count(*) AS messages,
       lower(regexp_replace(metric_name, '^\\s+|\\s+$', '', 'g')) AS folded,
       metric_name <> lower(regexp_replace(metric_name, '^\\s+|\\s+$', '', 'g')) AS variant
FROM landed WHERE metric_name IS NOT NULL GROUP BY metric_name
"""


_READINGS = open(os.path.join(os.path.dirname(__file__), "sql", "landed_readings.sql"),
                 encoding="utf-8").read()

READING_LANDING_SQL = _READINGS + """
SELECT "partition", "offset", sensor_id, "timestamp", reading, metric_type, json_payload,
       kafka_received_at FROM landed
"""

CORRUPT_READING_QUARANTINE_SQL = _READINGS + """
SELECT "partition", "offset", json_payload AS "value" FROM landed
WHERE sensor_id IS NULL OR reading IS NULL
"""

VALID_READINGS_SQL = _READINGS + """
SELECT "partition", "offset", sensor_id, "timestamp", reading, metric_type, json_payload,
       kafka_received_at FROM landed
WHERE sensor_id IS NOT NULL AND reading IS NOT NULL
"""

STRICT_READING_VALIDATION_SQL = _READINGS + """
SELECT "partition", "offset",
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason,
       sensor_id, "timestamp", reading, metric_type, json_payload
FROM validated
"""

CORRUPT_REASON_COUNTS_SQL = _READINGS + """
SELECT day, reason, messages, messages / sum(messages) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(timezone('UTC', kafka_received_at) AS DATE) AS day,
             coalesce(reason, 'valid') AS reason, count(*) AS messages
      FROM validated GROUP BY 1, 2)
"""

BASELINE_BY_SENSOR_SQL = _READINGS + """
SELECT win_start, win_end, sensor_id, metric_type, moving_avg, moving_stddev, sample_count,
       moving_avg - 3 * moving_stddev AS lcl, moving_avg + 3 * moving_stddev AS ucl
FROM baseline
"""

SENSOR_BASELINE_JOIN_SQL = _READINGS + """
SELECT "partition", "offset", sensor_id, "timestamp", reading, metric_type, json_payload,
       kafka_received_at, win_start, win_end, moving_avg, moving_stddev, ucl, lcl
FROM flagged
"""

SENSOR_CURRENT_LIMITS_SQL = _READINGS + """
SELECT sensor_id, metric_type, win_start, win_end, moving_avg, moving_stddev, sample_count,
       moving_avg - 3 * moving_stddev AS lcl, moving_avg + 3 * moving_stddev AS ucl
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, metric_type
                                   ORDER BY win_start DESC) AS rn FROM baseline)
WHERE rn = 1
"""

SENSOR_DAILY_FLAG_COUNTS_SQL = _READINGS + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, sensor_id, metric_type,
       count(*) AS readings, sum(spc_rows) AS spc_rows, sum(z_rows) AS z_rows,
       sum(flagged) AS flagged_readings
FROM (SELECT "partition", "offset", "timestamp", sensor_id, metric_type,
             sum(is_spc_anomaly) AS spc_rows, sum(is_z_score_outlier) AS z_rows,
             max(greatest(is_spc_anomaly, is_z_score_outlier)) AS flagged
      FROM flagged GROUP BY "partition", "offset", "timestamp", sensor_id, metric_type)
GROUP BY 1, sensor_id, metric_type
"""


_DEAD_LETTERS = open(os.path.join(os.path.dirname(__file__), "sql", "dead_letters.sql"),
                     encoding="utf-8").read()

ARCHIVABLE_DEAD_LETTERS_SQL = _DEAD_LETTERS + """
SELECT "topic", "partition", "offset", received_at, device_id, metric_name, payload
FROM fields WHERE archivable
"""

REJECTED_DEAD_LETTERS_SQL = _DEAD_LETTERS + """
SELECT "topic", "partition", "offset", received_at, payload AS "value"
FROM fields WHERE NOT archivable
"""

DEAD_LETTER_TRIAGE_SQL = _DEAD_LETTERS + """
SELECT "topic",
       CASE WHEN scored THEN 'scored' WHEN archivable THEN 'object' ELSE 'rejected' END AS kind,
       count(*) AS messages, count(DISTINCT device_id) AS devices,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM fields GROUP BY 1, 2
"""

ANOMALY_DEAD_LETTER_PARSE_SQL = _DEAD_LETTERS + """
SELECT "partition", "offset", key_text AS message_key,
       try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS "timestamp",
       CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN json_extract_string(j, '$.device_id')
            WHEN json_type(j, '$.device_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.device_id') AS VARCHAR) END AS device_id,
       CASE WHEN json_type(j, '$.metric_name') = 'VARCHAR'
            THEN json_extract_string(j, '$.metric_name') END AS metric_name,
       try_cast(json_extract(j, '$.metric_value') AS DOUBLE) AS metric_value,
       try_cast(json_extract(j, '$.moving_avg') AS DOUBLE) AS moving_avg,
       try_cast(json_extract(j, '$.moving_stddev') AS DOUBLE) AS moving_stddev,
       try_cast(json_extract(j, '$.z_score') AS DOUBLE) AS z_score,
       CASE WHEN json_type(j, '$.is_spc_anomaly') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.is_spc_anomaly') AS BIGINT) END AS is_spc_anomaly,
       CASE WHEN json_type(j, '$.is_z_score_outlier') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.is_z_score_outlier') AS BIGINT) END
         AS is_z_score_outlier,
       CASE WHEN json_type(j, '$.is_iforest_anomaly') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.is_iforest_anomaly') AS BIGINT) END
         AS is_iforest_anomaly
FROM fields WHERE "topic" = 'dead-letter-queue' AND scored
"""


def _alert_id_sql(metric: str, device: str, event_time: str, window_start: str,
                  anomaly: str) -> str:
    """The alert id in SQL: MD5 of the identity as a JSON object (null fields omitted, times as
    epoch microseconds), formatted 8-4-4-4-12."""
    identity = (
        "'{' || concat_ws(',', "
        f"CASE WHEN {metric} IS NOT NULL THEN '\"m\":' || to_json({metric}) END, "
        f"CASE WHEN {device} IS NOT NULL THEN '\"d\":' || to_json({device}) END, "
        f"'\"t\":' || epoch_us({event_time}), "
        f"'\"w\":' || epoch_us({window_start}), "
        f"'\"a\":' || to_json({anomaly})) || '}}'"
    )
    h = f"md5({identity})"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) "
            f"|| '-' || substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


WINDOW_ASSIGNMENT_SQL = _PRELUDE + """
SELECT "partition", "offset", "timestamp", win_start, win_start + INTERVAL 5 MINUTE AS win_end
FROM (SELECT *, to_timestamp((epoch_us("timestamp") // 60000000 - k) * 60) AS win_start
      FROM (SELECT *, unnest(range(5)) AS k FROM landed WHERE "timestamp" IS NOT NULL))
"""

METRIC_BASELINE_JOIN_SQL = _PRELUDE + """
SELECT "partition", "offset", "timestamp", device_id, metric_name, metric_value, win_start,
       win_end, moving_avg, moving_stddev, sample_count, ucl, lcl
FROM flagged
"""

DEVICE_SPC_FLAGS_SQL = _PRELUDE + """,
dev_expanded AS (SELECT * FROM expanded WHERE device_id IS NOT NULL),
dev_baseline AS (
  SELECT win_start, device_id, metric_name, avg(metric_value) AS moving_avg,
         coalesce(stddev_samp(metric_value), 0.0) AS moving_stddev,
         count(metric_value) AS sample_count
  FROM dev_expanded GROUP BY win_start, device_id, metric_name),
dev_scored AS (
  SELECT e."partition", e."offset", e."timestamp", e.device_id, e.metric_name, e.metric_value,
         e.win_start, e.win_start + INTERVAL 5 MINUTE AS win_end, b.moving_avg, b.moving_stddev,
         b.sample_count, b.moving_avg + 3 * b.moving_stddev AS ucl,
         b.moving_avg - 3 * b.moving_stddev AS lcl,
         CASE WHEN b.moving_stddev > 0
                   AND (e.metric_value > b.moving_avg + 3 * b.moving_stddev
                        OR e.metric_value < b.moving_avg - 3 * b.moving_stddev)
              THEN 1 ELSE 0 END::BIGINT AS is_spc_anomaly,
         CASE WHEN e.metric_value IS NULL THEN NULL WHEN b.moving_stddev = 0 THEN 0.0
              ELSE abs(e.metric_value - b.moving_avg) / b.moving_stddev END AS z_score
  FROM dev_expanded e JOIN dev_baseline b USING (win_start, device_id, metric_name))
SELECT *, CASE WHEN z_score > 3.5 THEN 1 ELSE 0 END::BIGINT AS is_z_score_outlier
FROM dev_scored
"""

ALERT_RECORDS_SQL = _PRELUDE + """,
alerts AS (
  SELECT *, 'SPC_3SIGMA' AS anomaly_type, 1 AS anomaly_code FROM flagged
  WHERE is_spc_anomaly = 1
  UNION ALL
  SELECT *, 'Z_SCORE_OUTLIER', 2 FROM flagged WHERE is_z_score_outlier = 1)
SELECT "partition", "offset", win_start, anomaly_type,
       """ + _alert_id_sql("metric_name", "device_id", '"timestamp"', "win_start",
                           "anomaly_type") + """ AS alert_id,
       date_trunc('millisecond', "timestamp") AS "timestamp", device_id, metric_name,
       metric_value AS observed_value, ucl, lcl, CAST(anomaly_code AS INTEGER) AS anomaly_code
FROM alerts
"""

ALERTS_BY_DETECTOR_DAY_SQL = _PRELUDE + """,
alerts AS (
  SELECT *, 'SPC_3SIGMA' AS anomaly_type FROM flagged WHERE is_spc_anomaly = 1
  UNION ALL
  SELECT *, 'Z_SCORE_OUTLIER' FROM flagged WHERE is_z_score_outlier = 1)
SELECT CAST(timezone('UTC', date_trunc('millisecond', "timestamp")) AS DATE) AS day,
       anomaly_type, metric_name, count(*) AS alerts,
       count(DISTINCT ("partition", "offset")) AS readings,
       count(DISTINCT device_id) AS devices
FROM alerts GROUP BY 1, anomaly_type, metric_name
"""

TOP_ANOMALOUS_DEVICES_SQL = _PRELUDE + """,
per_message AS (
  SELECT "partition", "offset", device_id, max(is_spc_anomaly) AS spc
  FROM flagged WHERE device_id IS NOT NULL GROUP BY "partition", "offset", device_id),
per_device AS (
  SELECT device_id, sum(spc) AS flagged, count(*) AS readings
  FROM per_message GROUP BY device_id HAVING sum(spc) > 0)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, device_id ASC) AS INTEGER)
         AS device_rank, device_id, flagged, readings
FROM per_device ORDER BY flagged DESC, device_id ASC LIMIT 10
"""

DETECTOR_RECALL_BY_FAULT_SQL = _PRELUDE + """,
per_reading AS (
  SELECT device_id, metric_name, "timestamp" AS injected_at,
         max(CASE WHEN metric_value IS NOT NULL THEN 1 ELSE 0 END) AS delivered,
         max(is_spc_anomaly) AS spc, max(is_z_score_outlier) AS z
  FROM flagged GROUP BY device_id, metric_name, "timestamp"),
matched AS (
  SELECT f.fault_type, p.delivered, p.spc, p.z
  FROM fault_injections f
  LEFT JOIN per_reading p
    ON f.device_id = p.device_id AND f.metric_name = p.metric_name
   AND f.injected_at = p.injected_at),
per_type AS (
  SELECT fault_type, count(*) AS faults,
         count(*) FILTER (WHERE delivered = 1) AS delivered,
         count(*) FILTER (WHERE spc = 1) AS caught_spc,
         count(*) FILTER (WHERE z = 1) AS caught_z
  FROM matched GROUP BY fault_type)
SELECT fault_type, 'SPC_3SIGMA' AS detector, faults, delivered, caught_spc AS caught,
       caught_spc / faults AS recall FROM per_type
UNION ALL
SELECT fault_type, 'Z_SCORE_OUTLIER', faults, delivered, caught_z, caught_z / faults
FROM per_type
"""

REDELIVERY_DEDUP_SQL = _PRELUDE + """
SELECT "partition", "offset", received_at, message_key, json_payload, "timestamp", device_id,
       metric_name, metric_value
FROM (SELECT *, row_number() OVER (
        PARTITION BY message_key, json_payload
        ORDER BY received_at, "partition", "offset") AS rn
      FROM landed WHERE json_payload IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT "partition", "offset", received_at, message_key, json_payload, "timestamp", device_id,
       metric_name, metric_value
FROM landed WHERE json_payload IS NULL
"""

REDELIVERY_REPORT_SQL = _PRELUDE + """,
raw AS (
  SELECT "topic", "partition", "offset", "key", "value", count(*) AS raw_rows
  FROM telemetry_messages GROUP BY ALL),
per_message AS (
  SELECT r.raw_rows, r."key", r."value", l.device_id
  FROM raw r JOIN landed l USING ("partition", "offset")),
pairs AS (
  SELECT device_id, "key", "value", sum(raw_rows) AS raw_rows, count(*) AS copies
  FROM per_message GROUP BY device_id, "key", "value")
SELECT device_id, sum(raw_rows) AS raw_rows, sum(copies) AS messages,
       count(*) FILTER (WHERE "value" IS NOT NULL) AS payloads,
       coalesce(sum(copies - 1) FILTER (WHERE "value" IS NOT NULL), 0) AS retried,
       coalesce(max(copies) FILTER (WHERE "value" IS NOT NULL), 0) AS max_copies
FROM pairs GROUP BY device_id
"""


def _alert_backfill_sql() -> str:
    from spcflow.plans.history import LATEST_PER_READING_SQL
    return """
WITH latest AS (""" + LATEST_PER_READING_SQL + """),
alerts AS (
  SELECT *, 'SPC_3SIGMA' AS anomaly_type, 1 AS anomaly_code FROM latest
  WHERE is_spc_anomaly = 1
  UNION ALL
  SELECT *, 'Z_SCORE_OUTLIER', 2 FROM latest
  WHERE lower(CAST(z_score AS VARCHAR)) NOT IN ('nan', '-nan') AND z_score > 3.5)
SELECT metric_name, device_id, "timestamp", anomaly_type,
       """ + _alert_id_sql("metric_name", "device_id", '"timestamp"',
                           "(win_end - INTERVAL 5 MINUTE)", "anomaly_type") + """ AS alert_id,
       metric_value AS observed_value, moving_avg + 3 * moving_stddev AS ucl,
       moving_avg - 3 * moving_stddev AS lcl, CAST(anomaly_code AS INTEGER) AS anomaly_code
FROM alerts
"""


ALERT_BACKFILL_SQL = _alert_backfill_sql()


SCORED_METRICS_LOAD_SQL = _PRELUDE + """
SELECT date_trunc('millisecond', "timestamp") AS "timestamp", device_id, metric_name,
       metric_value, moving_avg, moving_stddev, z_score, is_spc_anomaly, win_end,
       CAST(year(timezone('UTC', date_trunc('millisecond', "timestamp"))) * 100
            + month(timezone('UTC', date_trunc('millisecond', "timestamp"))) AS INTEGER)
         AS yyyymm
FROM flagged
"""

CORRUPT_TOPIC_MESSAGES_SQL = _READINGS + """
SELECT "partition", "offset", CAST(NULL AS VARCHAR) AS "key", json_payload AS "value"
FROM validated WHERE reason IS NOT NULL
"""

DEAD_LETTER_REPLAY_SQL = _DEAD_LETTERS + """
SELECT "topic", "partition", "offset", received_at, key_text, payload AS value_text FROM fields
"""

DEAD_LETTER_ARCHIVE_SQL = _DEAD_LETTERS + """
SELECT "topic", "partition", "offset",
       strftime(timezone('UTC', received_at), '%Y') AS "year",
       strftime(timezone('UTC', received_at), '%m') AS "month",
       strftime(timezone('UTC', received_at), '%d') AS "day",
       device_id, metric_name,
       'year=' || strftime(timezone('UTC', received_at), '%Y')
         || '/month=' || strftime(timezone('UTC', received_at), '%m')
         || '/day=' || strftime(timezone('UTC', received_at), '%d')
         || '/' || device_id || '/' || metric_name || '_alert_'
         || strftime(timezone('UTC', received_at), '%Y%m%d-%H%M%S') || '-'
         || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') || '.json'
         AS archive_key,
       payload
FROM fields WHERE archivable
"""

DEVICE_SILENCES_SQL = f"""
WITH landed AS ({TELEMETRY_LANDING_SQL}),
gaps AS (
  SELECT device_id, received_at AS silent_from,
         lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at
  FROM landed WHERE device_id IS NOT NULL),
silences AS (
  SELECT * FROM gaps WHERE coalesce(resumed_at, (SELECT max(received_at) FROM landed))
    > silent_from + INTERVAL 10 MINUTE)
SELECT device_id, silent_from, resumed_at,
       (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silence_s,
       (SELECT count(*) FROM landed l WHERE l.device_id = s.device_id AND l.received_at >= s.resumed_at
          AND l."timestamp" > s.silent_from AND l."timestamp" < s.resumed_at) AS recovered
FROM silences s
"""
