SELECT DISTINCT "partition", "offset", value, "timestamp"
FROM mention_records
WHERE topic = 'mentions'
