WITH credited AS (
    SELECT (a.year::BIGINT // 10 * 10) || '-' || (a.year::BIGINT // 10 * 10 + 10) AS decade,
        a.performer, p.country
    FROM albums a JOIN performers p ON a.performer = p.name
    WHERE a.year >= 1900
),
listed AS (
    SELECT DISTINCT name, style
    FROM (SELECT name, unnest(styles) AS style FROM performers)
    WHERE style <> 'Unknown'
),
ranked AS (
    SELECT decade, style, count(*) AS album_count,
        row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, style)::INTEGER AS rank
    FROM credited JOIN listed ON performer = name
    GROUP BY decade, style
)
SELECT decade, rank, style, album_count FROM ranked WHERE rank <= 10
UNION ALL
SELECT decade, 11, 'Others', coalesce(sum(album_count) FILTER (rank > 10), 0)::BIGINT
FROM ranked
GROUP BY decade
