-- Top five items over the deduplicated lines after the refresh runs.
WITH once AS (
    SELECT line FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM basket_lines) WHERE rn = 1
),
split AS (
    SELECT CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM once
)
SELECT item, count(*) AS n
FROM (SELECT unnest(items) AS item FROM split)
GROUP BY item
ORDER BY n DESC, item ASC
LIMIT 5
