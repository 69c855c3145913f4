-- Per neighbourhood: price changes between consecutive snapshots of a listing.
WITH snaps AS (
    SELECT DISTINCT ON (listing_id, scraped_at) listing_id, scraped_at, neighbourhood, price FROM listings
),
c AS (
    SELECT neighbourhood, price - lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS price_change FROM snaps
)
SELECT neighbourhood, count(*) AS n_changes,
       count(*) FILTER (WHERE price_change > 0) AS n_up,
       count(*) FILTER (WHERE price_change < 0) AS n_down,
       count(*) FILTER (WHERE price_change = 0) AS n_same,
       avg(price_change) AS mean_change
FROM c WHERE price_change IS NOT NULL GROUP BY neighbourhood
