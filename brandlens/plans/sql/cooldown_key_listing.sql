WITH log AS (SELECT DISTINCT * FROM cache_log),
w AS (
  SELECT key, set_time, value, ttl_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY key, set_time ORDER BY value DESC, ttl_ms DESC NULLS LAST) AS rn FROM log)
  WHERE rn = 1
),
pts AS (SELECT DISTINCT set_time AS as_of FROM log),
cur AS (
  SELECT p.as_of, w.key, w.value, w.set_time, w.ttl_ms,
         row_number() OVER (PARTITION BY p.as_of, w.key ORDER BY w.set_time DESC) AS rn
  FROM pts p JOIN w ON w.set_time <= p.as_of
)
SELECT as_of, key, value, set_time,
       CASE WHEN ttl_ms IS NULL THEN NULL ELSE set_time + to_milliseconds(ttl_ms) END AS expires_at
FROM cur
WHERE rn = 1 AND (ttl_ms IS NULL OR set_time + to_milliseconds(ttl_ms) > as_of)
