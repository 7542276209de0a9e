-- Landed telemetry: one row per message identity, payload parsed as the jobs parse it
-- (bare NaN / Infinity values count as null, numbers in device_id become text, an integer
-- timestamp is epoch seconds, wrongly typed fields are null).
WITH msg AS (
  SELECT DISTINCT "topic", "partition", "offset", "key", "value", "timestamp" AS received_at
  FROM telemetry_messages),
doc AS (
  SELECT *, decode("value") AS json_payload,
         try_cast(regexp_replace(decode("value"), ':\s*-?(NaN|Infinity)\b', ': null', 'g')
                  AS JSON) AS j
  FROM msg),
landed AS (
  SELECT "partition", "offset", received_at, decode("key") AS message_key, json_payload,
    CASE json_type(j, '$.timestamp')
      WHEN 'VARCHAR' THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)
      WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT))
      WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT))
    END AS "timestamp",
    CASE WHEN json_type(j, '$.device_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.device_id') END AS device_id,
    CASE WHEN json_type(j, '$.metric_name') = 'VARCHAR'
         THEN json_extract_string(j, '$.metric_name') END AS metric_name,
    CASE WHEN json_type(j, '$.metric_value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(j, '$.metric_value') AS DOUBLE) END AS metric_value
  FROM doc),
readings AS (
  SELECT "partition", "offset", "timestamp", device_id, metric_name, metric_value
  FROM landed WHERE "timestamp" IS NOT NULL AND metric_name IS NOT NULL),
expanded AS (
  SELECT *, to_timestamp((epoch_us("timestamp") // 60000000 - k) * 60) AS win_start
  FROM (SELECT *, unnest(range(5)) AS k FROM readings)),
baseline AS (
  SELECT win_start, win_start + INTERVAL 5 MINUTE AS win_end, metric_name,
         avg(metric_value) AS moving_avg,
         coalesce(stddev_samp(metric_value), 0.0) AS moving_stddev,
         count(metric_value) AS sample_count
  FROM expanded GROUP BY win_start, metric_name),
scored AS (
  SELECT e."partition", e."offset", e."timestamp", e.device_id, e.metric_name, e.metric_value,
         b.win_start, b.win_end, b.moving_avg, b.moving_stddev, b.sample_count,
         b.moving_avg + 3 * b.moving_stddev AS ucl, b.moving_avg - 3 * b.moving_stddev AS lcl,
         CASE WHEN b.moving_stddev > 0
                   AND (e.metric_value > b.moving_avg + 3 * b.moving_stddev
                        OR e.metric_value < b.moving_avg - 3 * b.moving_stddev)
              THEN 1 ELSE 0 END::BIGINT AS is_spc_anomaly,
         CASE WHEN e.metric_value IS NULL THEN NULL
              WHEN b.moving_stddev = 0 THEN 0.0
              ELSE abs(e.metric_value - b.moving_avg) / b.moving_stddev END AS z_score
  FROM expanded e JOIN baseline b USING (win_start, metric_name)),
flagged AS (
  SELECT *, CASE WHEN z_score > 3.5 THEN 1 ELSE 0 END::BIGINT AS is_z_score_outlier
  FROM scored)
