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
),
good_albums AS (
    SELECT * FROM split
    WHERE file_name = 'albums.csv' AND len(f) = 6 AND f[2] IS NOT NULL
        AND regexp_full_match(coalesce(f[3], '0'), '-?[0-9]{1,9}')
),
good AS (
    SELECT 'performers' AS target, f[1] AS key FROM good_performers
    UNION ALL SELECT 'albums', f[2] FROM good_albums
    UNION ALL SELECT 'countries', f[1] FROM split
    WHERE file_name = 'countries.csv' AND len(f) = 1 AND f[1] IS NOT NULL
),
kept AS (
    SELECT * FROM good UNION SELECT 'countries', name FROM countries
)
SELECT
    table_name,
    (SELECT count(*) FROM bulk_lines WHERE file_name = table_name || '.csv') AS lines,
    (SELECT count(*) FROM bulk_lines WHERE file_name = table_name || '.csv')
        - (SELECT count(*) FROM good WHERE target = table_name) AS rejected,
    (SELECT count(*) - count(DISTINCT key) FROM good WHERE target = table_name) AS replaced,
    (SELECT count(*) FROM kept WHERE target = table_name) AS stored
FROM (VALUES ('performers'), ('albums'), ('countries')) AS targets(table_name)
