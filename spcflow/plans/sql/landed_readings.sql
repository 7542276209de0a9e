-- Landed sensor readings: one row per message identity, parsed as the jobs parse them (the
-- last of a repeated field wins, numbers in text fields become their text, an integer
-- timestamp is epoch seconds, a quoted reading is null except the non-finite words, which
-- like bare NaN / Infinity give non-finite doubles), then strict validation, windows,
-- per-sensor baselines and flags.
WITH msg AS (
  SELECT DISTINCT "topic", "partition", "offset", "value", "timestamp" AS kafka_received_at
  FROM reading_messages),
doc AS (
  SELECT *, decode("value") AS json_payload,
         try_cast(regexp_replace(decode("value"), ':(\s*)(-?)(NaN|Infinity)\b', ':\1"\2\3"',
                                 'g') AS JSON) AS j
  FROM msg),
fields AS (
  SELECT d.*,
    (SELECT arg_max(e.type, e.id) FROM json_each(d.j) e WHERE e.key = 'sensor_id') AS s_type,
    (SELECT arg_max(e.value, e.id) FROM json_each(d.j) e WHERE e.key = 'sensor_id') AS s_val,
    (SELECT arg_max(e.type, e.id) FROM json_each(d.j) e WHERE e.key = 'timestamp') AS t_type,
    (SELECT arg_max(e.value, e.id) FROM json_each(d.j) e WHERE e.key = 'timestamp') AS t_val,
    (SELECT arg_max(e.type, e.id) FROM json_each(d.j) e WHERE e.key = 'reading') AS r_type,
    (SELECT arg_max(e.value, e.id) FROM json_each(d.j) e WHERE e.key = 'reading') AS r_val,
    (SELECT arg_max(e.type, e.id) FROM json_each(d.j) e WHERE e.key = 'metric_type') AS m_type,
    (SELECT arg_max(e.value, e.id) FROM json_each(d.j) e WHERE e.key = 'metric_type') AS m_val
  FROM doc d WHERE json_type(d.j) = 'OBJECT'
  UNION ALL
  SELECT d.*, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM doc d WHERE d.j IS NULL OR json_type(d.j) <> 'OBJECT'),
landed AS (
  SELECT "partition", "offset",
    CASE WHEN s_type = 'VARCHAR' THEN s_val ->> '$'
         WHEN s_type IS NULL OR s_type = 'NULL' THEN NULL ELSE CAST(s_val AS VARCHAR) END
      AS sensor_id,
    CASE WHEN t_type = 'VARCHAR' THEN try_cast(t_val ->> '$' AS TIMESTAMPTZ)
         WHEN t_type IN ('UBIGINT', 'BIGINT') THEN to_timestamp(CAST(t_val AS BIGINT)) END
      AS "timestamp",
    CASE WHEN r_type IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(r_val AS DOUBLE)
         WHEN r_type = 'VARCHAR' AND (r_val ->> '$') IN ('NaN', '+NaN', '-NaN')
           THEN 'NaN'::DOUBLE
         WHEN r_type = 'VARCHAR' AND (r_val ->> '$') IN ('Infinity', '+Infinity', '+INF', 'INF')
           THEN 'Infinity'::DOUBLE
         WHEN r_type = 'VARCHAR' AND (r_val ->> '$') IN ('-Infinity', '-INF')
           THEN '-Infinity'::DOUBLE END AS reading,
    CASE WHEN m_type = 'VARCHAR' THEN m_val ->> '$'
         WHEN m_type IS NULL OR m_type = 'NULL' THEN NULL ELSE CAST(m_val AS VARCHAR) END
      AS metric_type,
    json_payload, kafka_received_at
  FROM fields),
validated AS (
  SELECT *,
    CASE WHEN sensor_id IS NULL AND "timestamp" IS NULL AND reading IS NULL
              AND metric_type IS NULL THEN 'unparseable'
         WHEN sensor_id IS NULL THEN 'sensor_missing'
         WHEN reading IS NULL THEN 'reading_missing'
         WHEN lower(CAST(reading AS VARCHAR)) IN ('nan', '-nan', 'inf', '-inf', 'infinity',
                                                   '-infinity') THEN 'reading_not_finite'
         WHEN "timestamp" IS NULL THEN 'time_missing'
         WHEN metric_type IS NULL THEN 'metric_missing'
    END AS reason
  FROM landed),
valid AS (SELECT * FROM validated WHERE reason IS NULL),
expanded AS (
  SELECT *, to_timestamp((epoch_us("timestamp") // 60000000 - k) * 60) AS win_start
  FROM (SELECT *, unnest(range(5)) AS k FROM valid)),
baseline AS (
  SELECT win_start, win_start + INTERVAL 5 MINUTE AS win_end, sensor_id, metric_type,
         avg(reading) AS moving_avg, coalesce(stddev_samp(reading), 0.0) AS moving_stddev,
         count(*) AS sample_count
  FROM expanded GROUP BY win_start, sensor_id, metric_type),
scored AS (
  SELECT e."partition", e."offset", e.sensor_id, e."timestamp", e.reading, e.metric_type,
         e.json_payload, e.kafka_received_at, b.win_start, b.win_end, b.moving_avg,
         b.moving_stddev, b.moving_avg + 3 * b.moving_stddev AS ucl,
         b.moving_avg - 3 * b.moving_stddev AS lcl,
         CASE WHEN b.moving_stddev > 0
                   AND (e.reading > b.moving_avg + 3 * b.moving_stddev
                        OR e.reading < b.moving_avg - 3 * b.moving_stddev)
              THEN 1 ELSE 0 END::BIGINT AS is_spc_anomaly,
         CASE WHEN b.moving_stddev = 0 THEN 0.0
              ELSE abs(e.reading - b.moving_avg) / b.moving_stddev END AS z_score
  FROM expanded e JOIN baseline b USING (win_start, sensor_id, metric_type)),
flagged AS (
  SELECT *, CASE WHEN z_score > 3.5 THEN 1 ELSE 0 END::BIGINT AS is_z_score_outlier
  FROM scored)
