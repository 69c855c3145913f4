-- Lines received more than 48 hours after they were written.
SELECT DISTINCT ON (line_id, received_at)
       line_id, received_at, store_code, file_name, written_at,
       (epoch_us(received_at) - epoch_us(written_at)) / 3600000000.0 AS lateness_hours
FROM basket_lines
WHERE written_at IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(written_at)) / 3600000000.0 > 48
