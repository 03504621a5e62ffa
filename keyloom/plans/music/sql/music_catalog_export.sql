WITH listed AS (
    SELECT *, ['''' || replace(s, '''', '''''') || '''' FOR s IN styles IF s IS NOT NULL] AS entries
    FROM performers
),
records AS (
    SELECT 'performers.csv' AS file_name, name AS row_key, [
        name, country, gender, type, born, died,
        if(styles IS NULL, NULL, '[' || coalesce(array_to_string(entries, ', '), '') || ']')
    ] AS fields
    FROM listed
    UNION ALL
    SELECT 'albums.csv', title, [performer, title, year::VARCHAR, country, quality, status]
    FROM albums
    UNION ALL
    SELECT 'countries.csv', name, [name] FROM countries
)
SELECT file_name, row_key, array_to_string([
    CASE
        WHEN f IS NULL THEN ''
        WHEN f = '' OR contains(f, ',') OR contains(f, '"') THEN '"' || replace(f, '"', '""') || '"'
        ELSE f
    END
    FOR f IN fields
], ',') AS line
FROM records
WHERE NOT contains(line, chr(10)) AND NOT contains(line, chr(13))
