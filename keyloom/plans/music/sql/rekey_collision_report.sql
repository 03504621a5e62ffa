SELECT performer, year, count(*) AS album_count, max(title) AS kept_title, count(*) - 1 AS lost,
    count(DISTINCT country) AS countries
FROM albums
WHERE performer IS NOT NULL AND year IS NOT NULL
GROUP BY performer, year
HAVING count(*) > 1
