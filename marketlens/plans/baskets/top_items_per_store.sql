-- The five most frequent items of each store.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
),
counts AS (
    SELECT store_code, item, count(*) AS n
    FROM (SELECT store_code, unnest(items) AS item FROM split)
    GROUP BY store_code, item
)
SELECT store_code, CAST(rank AS INTEGER) AS rank, item, n
FROM (SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY n DESC, item ASC) AS rank FROM counts)
WHERE rank <= 5
