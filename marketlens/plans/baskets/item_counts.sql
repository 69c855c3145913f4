-- Occurrences of every item with its place in the top-k order.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
)
SELECT item, n, row_number() OVER (ORDER BY n DESC, item ASC) AS rank
FROM (SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM split) GROUP BY item)
