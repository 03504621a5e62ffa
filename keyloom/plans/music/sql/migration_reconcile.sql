WITH written AS (
    SELECT DISTINCT name, country, gender, type, born, died, styles
    FROM performer_writes
    WHERE name IS NOT NULL
        AND write_id IN (SELECT max(write_id) FROM performer_writes GROUP BY name)
    UNION ALL
    SELECT * FROM performers ANTI JOIN performer_writes USING (name)
),
compared AS (
    SELECT s.name, c.name IS NULL AS missing, concat_ws(
        ',',
        CASE WHEN s.country IS DISTINCT FROM c.country THEN 'country' END,
        CASE WHEN s.gender IS DISTINCT FROM c.gender THEN 'gender' END,
        CASE WHEN s.type IS DISTINCT FROM c.type THEN 'type' END,
        CASE WHEN s.born IS DISTINCT FROM c.born THEN 'born' END,
        CASE WHEN s.died IS DISTINCT FROM c.died THEN 'died' END,
        CASE WHEN list_sort(list_distinct(coalesce(s.styles, [])))
            <> list_sort(list_distinct(coalesce(c.styles, []))) THEN 'styles' END
    ) AS unequal
    FROM written s LEFT JOIN performers c ON s.name = c.name
)
SELECT name, if(missing, 'missing', 'different') AS status, if(missing, '', unequal) AS differing
FROM compared
WHERE missing OR unequal <> ''
