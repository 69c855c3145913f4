-- Per store: distinct lines, lines first loaded more than 48 hours after writing, and the share.
WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM basket_lines) WHERE rn = 1
)
SELECT store_code, count(*) AS n_lines,
       count(*) FILTER (WHERE written_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(written_at)) / 3600000000.0 > 48) AS n_late,
       CAST(count(*) FILTER (WHERE written_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(written_at)) / 3600000000.0 > 48) AS DOUBLE) / count(*) AS late_share
FROM once GROUP BY store_code
