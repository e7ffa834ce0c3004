WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM mention_records
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp" FROM alert_records)
), l AS (
  SELECT topic, "partition", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM r
)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE ahead > "timestamp") AS late_records,
       coalesce(max(epoch_us(ahead) - epoch_us("timestamp")) FILTER (WHERE ahead > "timestamp"), 0) / 1e6 AS max_lag_seconds
FROM l
GROUP BY topic, "partition"
