SELECT sheet_id, range_name, row_no, fetched_at, cells[1] AS tweet, cells[2] AS company,
       CAST(len(cells) AS INTEGER) AS cell_count
FROM sheet_rows
