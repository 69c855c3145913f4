-- Mean rooms of listings priced above 500 with a value score of 10.
SELECT avg(bathrooms) AS avg_bathrooms, avg(bedrooms) AS avg_bedrooms
FROM listings WHERE price > 500 AND review_scores_value = 10
