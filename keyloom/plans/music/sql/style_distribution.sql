WITH distribution AS (
    SELECT CASE type WHEN 'Person' THEN 'artist' ELSE 'group' END AS type, style, count(*) AS count
    FROM (SELECT type, unnest(styles) AS style FROM performers WHERE type IN ('Person', 'Group'))
    WHERE style IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM distribution
