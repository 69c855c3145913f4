-- Typed measurement records of the CSV lines (header on).
WITH l AS (
    SELECT *, regexp_full_match(line, '\s*') AS blank FROM measurement_lines
),
firsts AS (SELECT file_name AS f, min(line_no) AS first FROM l WHERE NOT blank GROUP BY file_name),
c AS (
    SELECT l.*, (NOT blank AND line_no = first) AS is_header,
           list_transform(string_split(line, ','),
               lambda x: CASE WHEN length(x) >= 2 AND regexp_full_match(x, '".*"') THEN x[2:length(x) - 1] ELSE x END) AS fields
    FROM l LEFT JOIN firsts ON l.file_name = firsts.f
),
s AS (
    SELECT *,
           CASE WHEN blank THEN 'blank'
                WHEN is_header THEN 'header'
                WHEN len(fields) = 5
                 AND (fields[1] = '' OR regexp_full_match(fields[1], ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *'))
                 AND (fields[2] = '' OR regexp_full_match(fields[2], ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *'))
                 AND (fields[3] = '' OR regexp_full_match(fields[3], ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *'))
                 AND (fields[4] = '' OR regexp_full_match(fields[4], ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *'))
                THEN 'kept' ELSE 'malformed' END AS status
    FROM c
),
parsed AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN fields[1] = '' THEN NULL ELSE CAST(trim(fields[1]) AS DOUBLE) END AS sepal_length,
           CASE WHEN fields[2] = '' THEN NULL ELSE CAST(trim(fields[2]) AS DOUBLE) END AS sepal_width,
           CASE WHEN fields[3] = '' THEN NULL ELSE CAST(trim(fields[3]) AS DOUBLE) END AS petal_length,
           CASE WHEN fields[4] = '' THEN NULL ELSE CAST(trim(fields[4]) AS DOUBLE) END AS petal_width,
           CASE WHEN fields[5] = '' THEN NULL ELSE fields[5] END AS class
    FROM s WHERE status = 'kept'
),
complete AS (
    SELECT * FROM parsed
    WHERE class IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
      AND petal_length IS NOT NULL AND petal_width IS NOT NULL
)
SELECT * FROM parsed
