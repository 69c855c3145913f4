-- Products of each line, named by their most frequent spelling.
WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS load FROM basket_lines) WHERE load = 1
),
items AS (
    SELECT line_id, store_code, written_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS items FROM once)
),
spelt AS (SELECT *, trim(nfc_normalize(item), ' ' || chr(9) || chr(13) || chr(10)) AS spelling FROM items),
names AS (
    SELECT lower(spelling) AS normal, spelling AS product
    FROM spelt WHERE spelling <> '' GROUP BY lower(spelling), spelling
    QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT line_id, any_value(store_code) AS store_code, any_value(written_at) AS written_at, list(product ORDER BY position) AS products
FROM spelt JOIN names ON lower(spelling) = normal
WHERE spelling <> ''
GROUP BY line_id
