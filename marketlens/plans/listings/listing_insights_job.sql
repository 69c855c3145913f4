-- Capacity of the best-scored rows, as the listing job's third output.
WITH r AS (
    SELECT accommodates,
           rank() OVER (ORDER BY price DESC NULLS LAST)
             + rank() OVER (ORDER BY review_scores_rating ASC NULLS FIRST) / 2 AS weighted_result
    FROM listings
)
SELECT accommodates FROM r WHERE weighted_result = (SELECT max(weighted_result) FROM r)
