-- Capacity of the rows with the best weighted score.
WITH r AS (
    SELECT listing_id, scraped_at, price, review_scores_rating, accommodates, neighbourhood,
           rank() OVER (ORDER BY price DESC NULLS LAST) AS weighted_price,
           rank() OVER (ORDER BY review_scores_rating ASC NULLS FIRST) AS weighted_review_scores_rating
    FROM listings
),
s AS (SELECT *, weighted_price + weighted_review_scores_rating / 2 AS weighted_result FROM r)
SELECT accommodates, weighted_result FROM s WHERE weighted_result = (SELECT max(weighted_result) FROM s)
