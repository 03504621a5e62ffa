WITH distribution AS (
    SELECT CASE type WHEN 'Person' THEN 'artist' ELSE 'group' END AS type, style, count(*) AS count
    FROM (SELECT type, unnest(styles) AS style FROM performers WHERE type IN ('Person', 'Group'))
    WHERE style IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY type ORDER BY count DESC, style)::INTEGER AS rank
    FROM distribution
    WHERE style <> 'Unknown'
)
SELECT type, rank, style, count FROM ranked WHERE rank <= 10
UNION ALL
SELECT type, 11, 'Others', coalesce(sum(count) FILTER (rank > 10), 0)::BIGINT
FROM (VALUES ('artist'), ('group')) AS types(type) LEFT JOIN ranked USING (type)
GROUP BY type
