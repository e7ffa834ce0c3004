WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS txt
  FROM alert_records WHERE value IS NOT NULL AND octet_length(value) > 0
), alerts AS (
  SELECT "partition", "offset", "timestamp" AS alert_time,
         CASE WHEN json_type(txt, '$.company') = 'VARCHAR' THEN json_extract_string(txt, '$.company')
              ELSE CAST(json_extract(txt, '$.company') AS VARCHAR) END AS company
  FROM rec
  WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_extract(txt, '$.company') IS NOT NULL AND json_type(txt, '$.company') <> 'NULL'
)
SELECT "partition", "offset", company, 'Public pulse for your company ' || company AS subject FROM alerts
