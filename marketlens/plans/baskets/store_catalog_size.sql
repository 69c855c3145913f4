-- Rows and distinct items per store.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
),
r AS (SELECT store_code, count(*) AS n_rows FROM basket_lines GROUP BY store_code),
i AS (SELECT store_code, count(DISTINCT item) AS n_items FROM (SELECT store_code, unnest(items) AS item FROM split) GROUP BY store_code)
SELECT r.store_code, r.n_rows, coalesce(i.n_items, 0) AS n_items
FROM r LEFT JOIN i ON r.store_code IS NOT DISTINCT FROM i.store_code
