-- Every item with the earliest received_at of a line holding it and the smallest line_id then.
WITH split AS (
    SELECT received_at, line_id,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
),
occ AS (SELECT unnest(items) AS item, received_at, line_id FROM split)
SELECT item, min(received_at) AS first_received_at,
       min(line_id) FILTER (WHERE received_at = first) AS first_line_id
FROM (SELECT *, min(received_at) OVER (PARTITION BY item) AS first FROM occ)
GROUP BY item
