-- Price range and number of priced rows.
SELECT min(price) AS min_price, max(price) AS max_price, count(price) AS row_count FROM listings
