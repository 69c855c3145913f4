-- Count, mean, sample stddev, min and max of every DOUBLE listing column.
SELECT 'host_total_listings_count' AS column_name, count(host_total_listings_count) AS n, avg(host_total_listings_count) AS mean, stddev_samp(host_total_listings_count) AS stddev, min(host_total_listings_count) AS min, max(host_total_listings_count) AS max FROM listings
UNION ALL
SELECT 'latitude' AS column_name, count(latitude) AS n, avg(latitude) AS mean, stddev_samp(latitude) AS stddev, min(latitude) AS min, max(latitude) AS max FROM listings
UNION ALL
SELECT 'longitude' AS column_name, count(longitude) AS n, avg(longitude) AS mean, stddev_samp(longitude) AS stddev, min(longitude) AS min, max(longitude) AS max FROM listings
UNION ALL
SELECT 'accommodates' AS column_name, count(accommodates) AS n, avg(accommodates) AS mean, stddev_samp(accommodates) AS stddev, min(accommodates) AS min, max(accommodates) AS max FROM listings
UNION ALL
SELECT 'bathrooms' AS column_name, count(bathrooms) AS n, avg(bathrooms) AS mean, stddev_samp(bathrooms) AS stddev, min(bathrooms) AS min, max(bathrooms) AS max FROM listings
UNION ALL
SELECT 'bedrooms' AS column_name, count(bedrooms) AS n, avg(bedrooms) AS mean, stddev_samp(bedrooms) AS stddev, min(bedrooms) AS min, max(bedrooms) AS max FROM listings
UNION ALL
SELECT 'beds' AS column_name, count(beds) AS n, avg(beds) AS mean, stddev_samp(beds) AS stddev, min(beds) AS min, max(beds) AS max FROM listings
UNION ALL
SELECT 'minimum_nights' AS column_name, count(minimum_nights) AS n, avg(minimum_nights) AS mean, stddev_samp(minimum_nights) AS stddev, min(minimum_nights) AS min, max(minimum_nights) AS max FROM listings
UNION ALL
SELECT 'number_of_reviews' AS column_name, count(number_of_reviews) AS n, avg(number_of_reviews) AS mean, stddev_samp(number_of_reviews) AS stddev, min(number_of_reviews) AS min, max(number_of_reviews) AS max FROM listings
UNION ALL
SELECT 'review_scores_rating' AS column_name, count(review_scores_rating) AS n, avg(review_scores_rating) AS mean, stddev_samp(review_scores_rating) AS stddev, min(review_scores_rating) AS min, max(review_scores_rating) AS max FROM listings
UNION ALL
SELECT 'review_scores_accuracy' AS column_name, count(review_scores_accuracy) AS n, avg(review_scores_accuracy) AS mean, stddev_samp(review_scores_accuracy) AS stddev, min(review_scores_accuracy) AS min, max(review_scores_accuracy) AS max FROM listings
UNION ALL
SELECT 'review_scores_cleanliness' AS column_name, count(review_scores_cleanliness) AS n, avg(review_scores_cleanliness) AS mean, stddev_samp(review_scores_cleanliness) AS stddev, min(review_scores_cleanliness) AS min, max(review_scores_cleanliness) AS max FROM listings
UNION ALL
SELECT 'review_scores_checkin' AS column_name, count(review_scores_checkin) AS n, avg(review_scores_checkin) AS mean, stddev_samp(review_scores_checkin) AS stddev, min(review_scores_checkin) AS min, max(review_scores_checkin) AS max FROM listings
UNION ALL
SELECT 'review_scores_communication' AS column_name, count(review_scores_communication) AS n, avg(review_scores_communication) AS mean, stddev_samp(review_scores_communication) AS stddev, min(review_scores_communication) AS min, max(review_scores_communication) AS max FROM listings
UNION ALL
SELECT 'review_scores_location' AS column_name, count(review_scores_location) AS n, avg(review_scores_location) AS mean, stddev_samp(review_scores_location) AS stddev, min(review_scores_location) AS min, max(review_scores_location) AS max FROM listings
UNION ALL
SELECT 'review_scores_value' AS column_name, count(review_scores_value) AS n, avg(review_scores_value) AS mean, stddev_samp(review_scores_value) AS stddev, min(review_scores_value) AS min, max(review_scores_value) AS max FROM listings
UNION ALL
SELECT 'price' AS column_name, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS stddev, min(price) AS min, max(price) AS max FROM listings
UNION ALL
SELECT 'bathrooms_na' AS column_name, count(bathrooms_na) AS n, avg(bathrooms_na) AS mean, stddev_samp(bathrooms_na) AS stddev, min(bathrooms_na) AS min, max(bathrooms_na) AS max FROM listings
UNION ALL
SELECT 'bedrooms_na' AS column_name, count(bedrooms_na) AS n, avg(bedrooms_na) AS mean, stddev_samp(bedrooms_na) AS stddev, min(bedrooms_na) AS min, max(bedrooms_na) AS max FROM listings
UNION ALL
SELECT 'beds_na' AS column_name, count(beds_na) AS n, avg(beds_na) AS mean, stddev_samp(beds_na) AS stddev, min(beds_na) AS min, max(beds_na) AS max FROM listings
UNION ALL
SELECT 'review_scores_rating_na' AS column_name, count(review_scores_rating_na) AS n, avg(review_scores_rating_na) AS mean, stddev_samp(review_scores_rating_na) AS stddev, min(review_scores_rating_na) AS min, max(review_scores_rating_na) AS max FROM listings
UNION ALL
SELECT 'review_scores_value_na' AS column_name, count(review_scores_value_na) AS n, avg(review_scores_value_na) AS mean, stddev_samp(review_scores_value_na) AS stddev, min(review_scores_value_na) AS min, max(review_scores_value_na) AS max FROM listings
