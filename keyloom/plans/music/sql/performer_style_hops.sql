WITH RECURSIVE listed AS (
    SELECT DISTINCT name, style
    FROM (SELECT name, unnest(styles) AS style FROM performers)
    WHERE style <> 'Unknown'
),
source AS (
    SELECT name
    FROM performers LEFT JOIN albums ON performer = name
    GROUP BY name
    ORDER BY count(title) DESC, name
    LIMIT 1
),
links AS (
    SELECT DISTINCT a.style, b.style AS next_style FROM listed a JOIN listed b USING (name)
),
reached(style, hops) USING KEY (style) AS (
    SELECT style, 1 FROM listed JOIN source USING (name)
    UNION ALL
    SELECT DISTINCT next_style, hops + 1
    FROM reached JOIN links USING (style)
    WHERE next_style NOT IN (SELECT style FROM recurring.reached)
)
SELECT name, CASE WHEN name = (SELECT name FROM source) THEN 0 ELSE min(hops) END AS hops
FROM performers LEFT JOIN listed USING (name) LEFT JOIN reached USING (style)
GROUP BY name
