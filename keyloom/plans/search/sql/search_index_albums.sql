WITH entries AS (
    SELECT 'title' AS field, unnest(regexp_extract_all(title, '[\pL\pN]+')) AS term, title
    FROM albums
    UNION SELECT 'performer', unnest(regexp_extract_all(performer, '[\pL\pN]+')), title FROM albums
    UNION SELECT 'country', country, title FROM albums
    UNION SELECT 'status', status, title FROM albums
    UNION SELECT 'year', year::VARCHAR, title FROM albums
)
SELECT field, term, count(*) AS album_count, min(title) AS first_title
FROM entries
WHERE term IS NOT NULL
GROUP BY ALL
