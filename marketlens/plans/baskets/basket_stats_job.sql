-- Top five items of the whole basket job, ties by item ascending.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
)
SELECT item, count(*) AS n
FROM (SELECT unnest(items) AS item FROM split)
GROUP BY item
ORDER BY n DESC, item ASC
LIMIT 5
