-- Item occurrences per UTC day written.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
)
SELECT day, item, count(*) AS n
FROM (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, unnest(items) AS item FROM split)
GROUP BY day, item
