WITH listed AS (
    SELECT DISTINCT name, style
    FROM (SELECT name, unnest(styles) AS style FROM performers)
    WHERE style <> 'Unknown'
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY style) AS performers FROM listed
)
SELECT a.style AS style_a, b.style AS style_b, count(*) AS together,
    count(*) * (SELECT count(DISTINCT name) FROM listed) / (a.performers * b.performers) AS lift
FROM counted a JOIN counted b ON a.name = b.name AND a.style < b.style
GROUP BY a.style, b.style, a.performers, b.performers
