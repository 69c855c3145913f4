-- Rows, distinct lines and files per store and UTC day received.
SELECT store_code, CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*) AS n_rows, count(DISTINCT line_id) AS n_lines, count(DISTINCT file_name) AS n_files
FROM basket_lines
GROUP BY 1, 2
