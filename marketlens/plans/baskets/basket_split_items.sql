-- Each line with its ordered item list.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
)
SELECT line_id, received_at, line, items FROM split
