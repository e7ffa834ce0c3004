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
SELECT a."partition", a."offset", a.company, c.id AS subscriber_id, c.email AS recipient
FROM alerts a LEFT JOIN (
  SELECT s.name, s.id, s.email FROM subscribers s
  JOIN (SELECT name, max(id) AS id FROM subscribers WHERE name IS NOT NULL GROUP BY name) m ON s.name = m.name AND s.id = m.id
) c ON a.company = c.name
