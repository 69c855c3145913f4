-- Lines of the three text exports: catalogue (numbered in top-k order), size and top five.
WITH split AS (
    SELECT CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
),
counts AS (SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM split) GROUP BY item),
ranked AS (SELECT item, n, row_number() OVER (ORDER BY n DESC, item ASC) AS rank FROM counts)
SELECT 'catalog' AS output, rank AS line_no, item AS text FROM ranked
UNION ALL
SELECT 'size', 1, CAST(count(*) AS VARCHAR) FROM counts
UNION ALL
SELECT 'top', rank, '(' || item || ',' || CAST(n AS VARCHAR) || ')' FROM ranked WHERE rank <= 5
