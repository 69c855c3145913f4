-- Current listings for which no better one exists.
WITH cur AS (
    SELECT DISTINCT listing_id, price, review_scores_rating AS rating, accommodates AS size
    FROM (SELECT *, max(scraped_at) OVER (PARTITION BY listing_id) AS newest FROM listings)
    WHERE scraped_at = newest AND price > 0 AND NOT isnan(price) AND NOT isnan(review_scores_rating) AND NOT isnan(accommodates)
)
SELECT listing_id, price, rating AS review_scores_rating, size AS accommodates
FROM cur a
WHERE NOT EXISTS (
    SELECT 1 FROM cur b
    WHERE b.price <= a.price AND b.rating >= a.rating AND b.size >= a.size AND (b.price < a.price OR b.rating > a.rating OR b.size > a.size)
)
