-- Mean rooms of pricey top-value listings per room type.
SELECT room_type, count(*) AS n_rows, avg(bathrooms) AS avg_bathrooms, avg(bedrooms) AS avg_bedrooms
FROM listings WHERE price > 500 AND review_scores_value = 10
GROUP BY room_type
