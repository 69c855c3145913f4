-- The first 20 rows of the listing ranking.
WITH r AS (
    SELECT listing_id, scraped_at, price, review_scores_rating, accommodates, neighbourhood,
           rank() OVER (ORDER BY price DESC NULLS LAST) AS weighted_price,
           rank() OVER (ORDER BY review_scores_rating ASC NULLS FIRST) AS weighted_review_scores_rating
    FROM listings
),
s AS (SELECT *, weighted_price + weighted_review_scores_rating / 2 AS weighted_result FROM r)
SELECT CAST(row_number() OVER (ORDER BY weighted_price, weighted_review_scores_rating, listing_id, scraped_at) AS INTEGER) AS position,
       listing_id, scraped_at, price, review_scores_rating, accommodates,
       weighted_price, weighted_review_scores_rating, weighted_result
FROM s
ORDER BY position
LIMIT 20
