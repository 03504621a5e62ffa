WITH split AS (
    SELECT line_id, file_name, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    ) AS f
    FROM bulk_lines
    WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),)+')
),
good_performers AS (
    SELECT * FROM split
    WHERE file_name = 'performers.csv' AND len(f) = 7 AND f[1] IS NOT NULL
        AND regexp_full_match(coalesce(f[7], '[]'), $$\[('([^']|'')*'(, *'([^']|'')*')*)?\]$$)
)
SELECT f[1] AS name, f[2] AS country, f[3] AS gender, f[4] AS type, f[5] AS born, f[6] AS died,
    list_transform(
        regexp_extract_all(f[7], $$'(?:[^']|'')*'$$), lambda x: replace(x[2:-2], $$''$$, $$'$$)
    ) AS styles
FROM good_performers
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1
