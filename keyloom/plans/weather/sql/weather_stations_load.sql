WITH split AS (
    SELECT line_id, file_name, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    ) AS f
    FROM bulk_lines
    WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),)+')
)
SELECT f[1] AS id, f[2] AS name, f[3] AS country_code, f[4] AS state_code, f[5] AS call_sign,
    f[6]::FLOAT AS lat, f[7]::FLOAT AS long, f[8]::FLOAT AS elevation
FROM split
WHERE file_name = 'stations.csv' AND len(f) = 8 AND f[1] IS NOT NULL
    AND len(list_filter(f[6:8], lambda x: NOT regexp_full_match(x, '-?[0-9]{1,6}(\.[0-9]+)?'))) = 0
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1
