-- Top five items per UTC day written, over distinct lines.
WITH once AS (
    SELECT line, written_at FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM basket_lines) WHERE rn = 1
),
split AS (
    SELECT CAST(timezone('UTC', written_at) AS DATE) AS day,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM once
),
counts AS (SELECT day, item, count(*) AS n FROM (SELECT day, unnest(items) AS item FROM split) GROUP BY day, item)
SELECT day, CAST(rank AS INTEGER) AS rank, item, n
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, item ASC) AS rank FROM counts)
WHERE rank <= 5
