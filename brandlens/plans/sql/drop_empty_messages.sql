SELECT DISTINCT "partition", "offset", value, "timestamp"
FROM mention_records
WHERE topic = 'mentions' AND value IS NOT NULL AND octet_length(value) > 0
