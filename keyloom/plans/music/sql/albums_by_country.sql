SELECT country, year, title, performer, quality, status
FROM albums
WHERE country IS NOT NULL AND year IS NOT NULL
