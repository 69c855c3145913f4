-- Each item's share of the week's baskets, each line once from its earliest load.
WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM basket_lines) WHERE rn = 1
),
w AS (
    SELECT CAST(date_trunc('week', CAST(timezone('UTC', written_at) AS DATE)) AS DATE) AS week_start,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ','), ',') END AS items
    FROM once
),
per_week AS (SELECT week_start, count(*) AS n_week_baskets FROM w GROUP BY week_start),
holding AS (SELECT week_start, item, count(*) AS n_baskets FROM (SELECT week_start, unnest(list_distinct(items)) AS item FROM w) GROUP BY week_start, item)
SELECT h.week_start, h.item, h.n_baskets, p.n_week_baskets, CAST(h.n_baskets AS DOUBLE) / p.n_week_baskets AS share
FROM holding h JOIN per_week p ON h.week_start IS NOT DISTINCT FROM p.week_start
