SELECT sheet_id, range_name, row_no, fetched_at, cells
FROM (SELECT *, rank() OVER (PARTITION BY sheet_id, range_name, fetched_at ORDER BY row_no) AS r FROM sheet_rows)
WHERE r <= 10
