WITH credited AS (
    SELECT (a.year::BIGINT // 10 * 10) || '-' || (a.year::BIGINT // 10 * 10 + 10) AS decade,
        a.performer, p.country
    FROM albums a JOIN performers p ON a.performer = p.name
    WHERE a.year >= 1900
)
SELECT decade, country, count(*) AS album_count
FROM credited
WHERE country <> 'Unknown'
GROUP BY ALL
