-- The newest snapshot of every listing.
SELECT listing_id, scraped_at, host_id, neighbourhood, room_type, accommodates, bathrooms, bedrooms,
       number_of_reviews, review_scores_rating, review_scores_value, price
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) AS rn FROM listings)
WHERE rn = 1
