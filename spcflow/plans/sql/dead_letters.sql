-- Dead letters: one row per message identity; archivable when the text is strict JSON with an
-- object at the top and no repeated key; device and metric as text (other JSON values as their
-- JSON text) with defaults when missing or null.
WITH msg AS (
  SELECT DISTINCT "topic", "partition", "offset", "key", "value", "timestamp" AS received_at
  FROM dead_letter_messages),
doc AS (
  SELECT *, decode("key") AS key_text, decode("value") AS payload,
         try_cast(decode("value") AS JSON) AS j
  FROM msg),
classified AS (
  SELECT *,
    coalesce(json_type(j) = 'OBJECT'
             AND len(json_keys(j)) = len(list_distinct(json_keys(j))), false) AS archivable
  FROM doc),
fields AS (
  SELECT *,
    CASE WHEN NOT archivable THEN NULL
         WHEN json_type(j, '$.device_id') IS NULL OR json_type(j, '$.device_id') = 'NULL'
           THEN 'unknown_device'
         WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN json_extract_string(j, '$.device_id')
         ELSE CAST(json_extract(j, '$.device_id') AS VARCHAR) END AS device_id,
    CASE WHEN NOT archivable THEN NULL
         WHEN json_type(j, '$.metric_name') IS NULL OR json_type(j, '$.metric_name') = 'NULL'
           THEN 'unknown_metric'
         WHEN json_type(j, '$.metric_name') = 'VARCHAR'
           THEN json_extract_string(j, '$.metric_name')
         ELSE CAST(json_extract(j, '$.metric_name') AS VARCHAR) END AS metric_name,
    archivable AND list_contains(json_keys(j), 'z_score') AS scored
  FROM classified)
