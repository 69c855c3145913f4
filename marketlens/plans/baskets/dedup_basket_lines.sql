-- Each line_id once, from its earliest load.
SELECT line_id, store_code, file_name, line_no, written_at, received_at, line
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM basket_lines)
WHERE rn = 1
