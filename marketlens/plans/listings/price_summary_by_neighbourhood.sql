-- Price range, priced rows and rows per neighbourhood.
SELECT neighbourhood, min(price) AS min_price, max(price) AS max_price, count(price) AS row_count, count(*) AS n_rows
FROM listings GROUP BY neighbourhood
