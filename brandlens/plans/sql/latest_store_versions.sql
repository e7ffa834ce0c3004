SELECT row_key, family, qualifier,
       arg_max(value, cell_time) AS value,
       max(cell_time) AS cell_time,
       count(DISTINCT cell_time) AS versions
FROM store_cells
GROUP BY row_key, family, qualifier
