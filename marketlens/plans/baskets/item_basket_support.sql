-- Baskets containing each item, its occurrences and its basket share.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
),
occ AS (SELECT item, count(*) AS n_occurrences FROM (SELECT unnest(items) AS item FROM split) GROUP BY item),
sup AS (SELECT item, count(*) AS n_baskets FROM (SELECT unnest(list_distinct(items)) AS item FROM split) GROUP BY item)
SELECT occ.item, sup.n_baskets, occ.n_occurrences,
       CAST(sup.n_baskets AS DOUBLE) / (SELECT count(*) FROM basket_lines) AS share
FROM occ JOIN sup ON occ.item = sup.item
