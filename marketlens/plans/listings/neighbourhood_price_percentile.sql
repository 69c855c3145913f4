-- Each row's price percentile within its neighbourhood.
WITH p AS (
    SELECT neighbourhood, price,
           rank() OVER (PARTITION BY neighbourhood ORDER BY price) AS rank,
           count(*) OVER (PARTITION BY neighbourhood) AS m
    FROM (SELECT neighbourhood, price FROM listings WHERE price IS NOT NULL)
),
d AS (SELECT DISTINCT neighbourhood, price, rank, m FROM p)
SELECT l.listing_id, l.scraped_at, l.neighbourhood, l.price, d.rank,
       CASE WHEN d.rank IS NULL THEN NULL WHEN d.m = 1 THEN 0.0 ELSE CAST(d.rank - 1 AS DOUBLE) / (d.m - 1) END AS pct
FROM listings l
LEFT JOIN d ON l.neighbourhood IS NOT DISTINCT FROM d.neighbourhood AND l.price = d.price
