-- Nulls per listing column and flag disagreements.
SELECT 'listing_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE listing_id IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'scraped_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE scraped_at IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'host_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE host_id IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'name' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE name IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE description IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'host_is_superhost' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE host_is_superhost IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'cancellation_policy' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE cancellation_policy IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'instant_bookable' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE instant_bookable IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'host_total_listings_count' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE host_total_listings_count IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'neighbourhood' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE neighbourhood IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE latitude IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE longitude IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'property_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE property_type IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'room_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE room_type IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'accommodates' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE accommodates IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'bathrooms' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE bathrooms IS NULL) AS n_null, count(*) FILTER (WHERE bathrooms_na = 1.0) AS n_flagged, count(*) FILTER (WHERE bathrooms IS NULL AND bathrooms_na IS DISTINCT FROM 1.0) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'bedrooms' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE bedrooms IS NULL) AS n_null, count(*) FILTER (WHERE bedrooms_na = 1.0) AS n_flagged, count(*) FILTER (WHERE bedrooms IS NULL AND bedrooms_na IS DISTINCT FROM 1.0) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'beds' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE beds IS NULL) AS n_null, count(*) FILTER (WHERE beds_na = 1.0) AS n_flagged, count(*) FILTER (WHERE beds IS NULL AND beds_na IS DISTINCT FROM 1.0) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'bed_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE bed_type IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'minimum_nights' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE minimum_nights IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'number_of_reviews' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE number_of_reviews IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_rating' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_rating IS NULL) AS n_null, count(*) FILTER (WHERE review_scores_rating_na = 1.0) AS n_flagged, count(*) FILTER (WHERE review_scores_rating IS NULL AND review_scores_rating_na IS DISTINCT FROM 1.0) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_accuracy' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_accuracy IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_cleanliness' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_cleanliness IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_checkin' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_checkin IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_communication' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_communication IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_location' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_location IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_value' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_value IS NULL) AS n_null, count(*) FILTER (WHERE review_scores_value_na = 1.0) AS n_flagged, count(*) FILTER (WHERE review_scores_value IS NULL AND review_scores_value_na IS DISTINCT FROM 1.0) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'price' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE price IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'bathrooms_na' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE bathrooms_na IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'bedrooms_na' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE bedrooms_na IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'beds_na' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE beds_na IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_rating_na' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_rating_na IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
UNION ALL
SELECT 'review_scores_value_na' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_scores_value_na IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_flagged, CAST(NULL AS BIGINT) AS n_null_unflagged FROM listings
