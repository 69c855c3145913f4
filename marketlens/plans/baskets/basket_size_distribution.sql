-- Number of lines per basket size.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
)
SELECT CAST(len(items) AS BIGINT) AS basket_size, count(*) AS n_baskets FROM split GROUP BY 1
