WITH split AS (
    SELECT line_id, file_name, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    ) AS f
    FROM bulk_lines
    WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),)+')
),
good_albums AS (
    SELECT * FROM split
    WHERE file_name = 'albums.csv' AND len(f) = 6 AND f[2] IS NOT NULL
        AND regexp_full_match(coalesce(f[3], '0'), '-?[0-9]{1,9}')
)
SELECT f[2] AS title, f[1] AS performer, f[3]::INTEGER AS year, f[4] AS country,
    f[5] AS quality, f[6] AS status
FROM good_albums
QUALIFY row_number() OVER (PARTITION BY f[2] ORDER BY line_id DESC) = 1
