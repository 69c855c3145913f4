-- Changes between consecutive snapshots of each listing.
WITH snaps AS (
    SELECT DISTINCT ON (listing_id, scraped_at) listing_id, scraped_at, price, number_of_reviews FROM listings
),
l AS (
    SELECT listing_id, scraped_at,
           lag(scraped_at) OVER w AS previous_scraped_at,
           lag(price) OVER w AS previous_price,
           price,
           lag(number_of_reviews) OVER w AS previous_reviews,
           number_of_reviews
    FROM snaps
    WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)
)
SELECT listing_id, scraped_at, previous_scraped_at, previous_price, price, price - previous_price AS price_change,
       previous_reviews, number_of_reviews
FROM l WHERE previous_scraped_at IS NOT NULL
