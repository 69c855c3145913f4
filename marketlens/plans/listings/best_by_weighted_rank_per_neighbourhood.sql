-- The best-scored rows of every neighbourhood, ranks taken within it.
WITH r AS (
    SELECT neighbourhood, listing_id, scraped_at, accommodates,
           rank() OVER (PARTITION BY neighbourhood ORDER BY price DESC NULLS LAST)
             + rank() OVER (PARTITION BY neighbourhood ORDER BY review_scores_rating ASC NULLS FIRST) / 2 AS weighted_result
    FROM listings
)
SELECT neighbourhood, listing_id, scraped_at, accommodates, weighted_result
FROM (SELECT *, max(weighted_result) OVER (PARTITION BY neighbourhood) AS best FROM r)
WHERE weighted_result = best
