-- One row per item occurrence with its 1-based position.
WITH split AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM basket_lines
)
SELECT line_id, received_at, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS item
FROM split
