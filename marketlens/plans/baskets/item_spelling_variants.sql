-- Raw spellings of items whose normal form has several spellings.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
),
counts AS (SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM split) GROUP BY item),
normal AS (
    SELECT lower(trim(nfc_normalize(item), ' ' || chr(9) || chr(13) || chr(10))) AS normal_item, item AS spelling, n
    FROM counts
)
SELECT normal_item, spelling, n
FROM (SELECT *, count(*) OVER (PARTITION BY normal_item) AS k FROM normal WHERE normal_item <> '')
WHERE k >= 2
