-- Files whose lines were loaded more than once.
SELECT file_name, count(*) AS n_rows, count(DISTINCT line_id) AS n_lines, count(DISTINCT received_at) AS n_loads,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM basket_lines
GROUP BY file_name
HAVING count(*) > count(DISTINCT line_id)
