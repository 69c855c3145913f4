-- Listings, rows and prices per host.
SELECT host_id, count(DISTINCT listing_id) AS n_listings, count(*) AS n_rows,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM listings GROUP BY host_id
